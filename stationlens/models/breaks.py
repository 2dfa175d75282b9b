"""Detection of persistent level shifts (breaks) by comparing each station with its neighbours.

The pairwise comparison follows Menne and Williams (Journal of Climate, 2009): a shift at the station appears against
all its neighbours at once, whereas a shift at one neighbour appears in only one pair and is rejected.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    ceil,
    col,
    collect_list,
    conv,
    date_from_unix_date,
    explode,
    floor,
    hour,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stationlens.functions.clock import epoch_days
from stationlens.functions.weather import has_valid_temperature
from stationlens.models.step_search import RESULT_SCHEMA, StepSearch
from stationlens.operators.gathering import PARTITION_COLUMN, repartition_by_keys
from stationlens.operators.lookup import Lookup
from stationlens.operators.nearest import find_nearest_neighbours
from stationlens.operators.numbering import add_row_number
from stationlens.operators.series import current_readings, gather_blocks
from stationlens.sources.scratch import checkpoint, materialize

# Number of nearby stations processed as one group, so they can share their neighbours' time series.
_STATIONS_PER_REGION = 256


class BreakDetectionResult(NamedTuple):
    """Detected breaks and skipped stations. A station in neither DataFrame was examined and has no break."""

    breaks: DataFrame
    unexamined: DataFrame


def detect_breaks(
    readings: DataFrame,
    positions: DataFrame,
    k: int = 8,
    search: StepSearch = StepSearch(),
) -> BreakDetectionResult:
    """Detect level shifts in each station relative to its ``k`` nearest neighbours.

    Returns one row per break and one per station that cannot be examined. ``break_date`` is the start of the first
    week at the new level, ``shift`` is the change in kelvin, and ``score`` is its median t statistic over
    ``n_neighbours`` pairs. An annual harmonic is fitted jointly to avoid false positives from neighbours with a
    different seasonal amplitude. An unexamined station's ``reason`` is ``no_position``, ``too_short``, or
    ``few_neighbours`` if too few neighbours overlap with it in time.
    """
    series = current_readings(
        gather_blocks(readings.drop("city", "description"), "station_id")
    )
    weeks = materialize(
        _compute_weekly_anomalies(
            series.where(has_valid_temperature()), readings.count()
        )
    )
    all_stations = (
        readings.select("station_id")
        .distinct()
        .join(_get_primary_cities(readings, positions), "station_id", "left")
    )
    all_stations = checkpoint(
        all_stations.join(weeks.groupBy("station_id").count(), "station_id", "left")
    )
    has_position = col("lat").isNotNull()
    has_enough_weeks = zeroifnull("count") >= 2 * search.min_weeks
    eligible_stations = all_stations.where(has_position & has_enough_weeks)
    examined = materialize(_search_by_region(weeks, eligible_stations, k, search))

    steps = examined.select("station_id", inline("steps"))
    break_date = date_from_unix_date(col("week") * 7).alias("break_date")
    steps_with_city = steps.join(eligible_stations, "station_id")
    breaks = steps_with_city.select(
        "station_id", "city", break_date, "shift", "score", "n_neighbours"
    )

    reason = (
        when(~has_position, "no_position")
        .when(~has_enough_weeks, "too_short")
        .otherwise("few_neighbours")
        .alias("reason")
    )
    return BreakDetectionResult(
        breaks,
        all_stations.join(examined, "station_id", "left_anti").select(
            "station_id", "city", reason
        ),
    )


def remove_breaks(readings: DataFrame, breaks: DataFrame) -> DataFrame:
    """Return the valid readings, with temperatures before each break adjusted to the station's current level."""
    steps_by_station = breaks.groupBy("station_id").agg(
        collect_list(struct("break_date", "shift")).alias("steps")
    )
    later_steps = F.filter(
        "steps", lambda step: step.break_date > to_date("observed_at")
    )
    correction = zeroifnull(
        aggregate(later_steps, lit(0.0), lambda acc, step: acc + step.shift)
    )
    with_steps = Lookup(steps_by_station, "station_id").attach(
        readings.where(has_valid_temperature()), "left"
    )
    return with_steps.withColumn("temperature", col("temperature") + correction).select(
        *readings.columns
    )


def _compute_weekly_anomalies(series: DataFrame, n_readings: int) -> DataFrame:
    """Compute seven daily anomalies (``days``) per station and week, relative to the station's hour-of-day means."""
    time_keys = epoch_days("observed_at").alias("day"), hour("observed_at").alias(
        "hour"
    )
    hourly = (
        series.groupBy("station_id", *time_keys, PARTITION_COLUMN)
        .agg(avg("temperature").alias("mean"))
        .drop(PARTITION_COLUMN)
    )
    # After hourly aggregation, rows per station are bounded by the time span, regardless of the number of readings.
    baseline = avg("mean").over(
        Window.partitionBy("station_id", "hour", PARTITION_COLUMN)
    )
    anomalies = repartition_by_keys(hourly, "station_id", n_rows=n_readings).withColumn(
        "anomaly", col("mean") - baseline
    )
    daily_anomalies = [
        avg(when(pmod("day", lit(7)) == day, col("anomaly"))) for day in range(7)
    ]
    weeks = anomalies.groupBy(
        "station_id", floor(col("day") / 7).alias("week"), PARTITION_COLUMN
    )
    return weeks.agg(array(*daily_anomalies).alias("days")).drop(PARTITION_COLUMN)


def _get_primary_cities(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each station's most frequently reported city among those with a known position."""
    city_counts = Lookup(positions, "city").attach(
        readings.groupBy("station_id", "city").count()
    )
    primary_city = min_by(struct("city", "lat", "lon"), struct(-col("count"), "city"))
    return (
        city_counts.groupBy("station_id")
        .agg(primary_city.alias("home"))
        .select("station_id", "home.*")
    )


def _z_order() -> Column:
    """Return the Z-order (Morton) index of a position, which preserves spatial locality at any station density."""
    axes = (floor(pmod(name, lit(360.0)) / 360 * 2**24) for name in ("lat", "lon"))
    # Parsing binary digits as base 4 spreads the bits so the two axes can be interleaved.
    lat_bits, lon_bits = (conv(F.bin(axis), 4, 10).cast("long") for axis in axes)
    return 2 * lat_bits + lon_bits


def _search_by_region(
    weeks: DataFrame, stations: DataFrame, k: int, search: StepSearch
) -> DataFrame:
    """Search for breaks by region, replicating each series once per region that needs it instead of per neighbour."""
    cells = stations.select("station_id", _z_order().alias("cell"))
    ranked = add_row_number(cells, [], [col("cell"), col("station_id")], "place")
    regions = ranked.select(
        "station_id", ceil(col("place") / _STATIONS_PER_REGION).alias("region")
    )
    nearest = find_nearest_neighbours(stations, "station_id", k).groupBy("station_id")
    adjacency = checkpoint(
        nearest.agg(collect_list("neighbour").alias("neighbours")).join(
            regions, "station_id"
        )
    )
    member_id = explode(array_append("neighbours", col("station_id"))).alias(
        "station_id"
    )
    region_members = adjacency.select(
        col("region").alias("wanted_by"), member_id
    ).distinct()
    # Weeks per station are bounded by the time span, and a region needs at most k + 1 series per station.
    replicated_weeks = Lookup(region_members, "station_id").attach(
        weeks, n_facts=lit(1)
    )
    cogrouped = replicated_weeks.groupBy("wanted_by").cogroup(
        adjacency.groupBy("region")
    )
    return cogrouped.applyInArrow(
        lambda series, region: search.examine(series, region),
        from_arrow_schema(RESULT_SCHEMA),
    )
