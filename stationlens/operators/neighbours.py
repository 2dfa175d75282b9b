"""Comparison and spatial interpolation of city temperatures using neighbouring cities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    greatest,
    inline,
    lit,
    month,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    year,
)

from stationlens.functions.clock import epoch_periods
from stationlens.functions.parsing import with_column_computed_once
from stationlens.operators.climate import compute_daily_means
from stationlens.operators.gathering import PARTITION_COLUMN, repartition_by_keys
from stationlens.operators.lookup import Lookup
from stationlens.operators.nearest import (
    NearestSearch,
    nearest_join,
    find_nearest_neighbours,
)
from stationlens.operators.numbering import add_row_number
from stationlens.rules import COMPARED_DECIMALS
from stationlens.sources.scratch import checkpoint, materialize

# Distances are clamped to this minimum, in degrees, for inverse distance weighting.
_SAME_PLACE_DEGREES = 0.01
# Spacing of months on the time axis. Larger than any spatial distance.
_DEGREES_PER_MONTH = 1e9
# Number of days of a city's series packed into one row for the neighbour join.
_DAYS_PER_ROW = 56


def compare_with_neighbours(
    readings: DataFrame, positions: DataFrame, k: int = 5
) -> DataFrame:
    """Return each city's daily mean with the median daily mean of its ``k`` nearest reporting cities."""
    means = compute_daily_means(readings).withColumn(
        "block", epoch_periods("utc_date", _DAYS_PER_ROW)
    )
    partitioned = repartition_by_keys(means, "city", "block", n_rows=readings.count())
    sorted_days = sort_array(collect_list(struct("utc_date", "t_mean"))).alias("days")
    series = struct(
        col("days.utc_date").alias("dates"), col("days.t_mean").alias("means")
    ).alias("own")
    blocks = (
        partitioned.groupBy("city", "block", PARTITION_COLUMN)
        .agg(sorted_days)
        .select("city", "block", series)
    )
    # The number of blocks per city is bounded by the date range, so no city is a hot key.
    blocks = materialize(
        Lookup(positions.select("city"), "city").attach(blocks, "left_semi", lit(1))
    )
    neighbours = find_nearest_neighbours(
        checkpoint(positions.join(blocks.select("city").distinct(), "city")), "city", k
    )
    neighbour_keys = Lookup(neighbours.select("city", "neighbour"), "city").attach(
        blocks.drop("own"), n_facts=lit(1)
    )
    neighbour_blocks = Lookup(
        blocks.toDF("neighbour", "block", "other"), "neighbour", "block"
    ).attach(neighbour_keys)

    combined = blocks.unionByName(
        neighbour_blocks.drop("neighbour"), allowMissingColumns=True
    ).repartition("city", "block")
    series_by_block = combined.groupBy("city", "block").agg(
        first("own", ignorenulls=True).alias("own"),
        collect_list("other").alias("others"),
    )
    daily = series_by_block.select(
        "city",
        "others",
        inline(arrays_zip("own.dates", "own.means")).alias("utc_date", "t_mean"),
    )
    neighbour_means = transform(
        "others",
        lambda neighbour: get(
            neighbour.means,
            array_position(neighbour.dates, col("utc_date")).cast("int") - 1,
        ),
    )
    with_neighbour_means = with_column_computed_once(
        daily, "means", sort_array(array_compact(neighbour_means))
    )
    upper_median, lower_median = (
        get("means", ((size("means") - offset) / 2).cast("int")) for offset in (0, 1)
    )
    median = ((upper_median + lower_median) / 2).alias("neighbour_median")
    return with_neighbour_means.select(
        "city", "utc_date", "t_mean", size("means").alias("n_neighbours"), median
    )


def interpolate_monthly_means(
    readings: DataFrame, positions: DataFrame, k: int = 5
) -> DataFrame:
    """Interpolate monthly means for non-reporting cities with coordinates from their ``k`` nearest reporting cities.

    A source's monthly mean is the average of its daily means, and sources are weighted by inverse squared distance.
    If none of the ``k`` has data for a month, the ``k`` nearest sources that do are used instead, so every city gets a
    value for every month covered by any source.
    """
    by_city_month = compute_daily_means(readings).groupBy(
        "city", trunc("utc_date", "month").alias("start")
    )
    means = (
        by_city_month.agg(avg("t_mean").alias("t_mean"))
        .join(positions, "city")
        .withColumnRenamed("city", "source")
    )
    means = checkpoint(means)
    sources = means.select("source", "lat", "lon").distinct()
    non_reporting = checkpoint(
        positions.join(sources.select(col("source").alias("city")), "city", "left_anti")
    )
    nearest = nearest_join(
        non_reporting, sources, ["city"], "source", k, COMPARED_DECIMALS
    )
    interpolated = materialize(
        _aggregate_weighted_means(
            Lookup(means.drop("lat", "lon"), "source").attach(nearest)
        )
    )

    month_starts = [row.start for row in means.select("start").distinct().collect()]
    city_months = non_reporting.withColumn(
        "start", explode(lit(month_starts).cast("array<date>"))
    )
    missing = city_months.join(interpolated, ["city", "start"], "left_anti")
    # Use the month as a third dimension, so that a single search finds the nearest sources for all months.
    month_index = year("start") * 12 + month("start")
    coords_3d = array("lat", "lon", month_index * _DEGREES_PER_MONTH).alias("_at")
    targets = add_row_number(means, [], [col("source"), col("start")], "_id").select(
        "_id", coords_3d, "t_mean"
    )
    search = NearestSearch(["city", "start"], k, COMPARED_DECIMALS, dimensions=3)
    fallback_matches = search.join(
        missing.select("city", "start", coords_3d), targets
    ).filter(col("distance") < _DEGREES_PER_MONTH)
    return interpolated.union(_aggregate_weighted_means(fallback_matches)).select(
        "city",
        year("start").alias("year"),
        month("start").alias("month"),
        "t_mean",
        "n_sources",
        "distance",
    )


def _aggregate_weighted_means(sources: DataFrame) -> DataFrame:
    weight = greatest("distance", lit(_SAME_PLACE_DEGREES)) ** -2
    return sources.groupBy("city", "start").agg(
        (F.sum(weight * col("t_mean")) / F.sum(weight)).alias("t_mean"),
        count("*").alias("n_sources"),
        F.min("distance").alias("distance"),
    )
