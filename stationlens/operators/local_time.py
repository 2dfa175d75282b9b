"""Conversion of reading timestamps from UTC to each city's local time."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lead,
    lit,
    month,
    pmod,
    sequence,
    when,
    year,
)

from stationlens.functions.clock import (
    from_epoch_hours,
    time_literal,
    epoch_seconds,
    seconds_between,
)
from stationlens.functions.parsing import with_column_computed_once
from stationlens.functions.zones import normalize_zone, to_local, zone_index
from stationlens.operators.lookup import Lookup

# UTC offsets are precomputed for this range of years. Other timestamps use a slower but equally exact fallback.
PRECOMPUTED_YEARS = (2010, 2030)

_HOUR = 3600
_DAY = 24 * 3600
_WEEK = 7 * 24 * 3600
_OFFSET_PARTITIONS = 4


class LocalClock:
    """Local time converter for a table with ``city``, ``time_zone`` and any other columns to add to readings.

    Spark re-parses the zone ID for every value it converts, which costs several times as much as the rest of a
    typical job. To avoid this, UTC offsets are precomputed per zone and week, and per-row conversion is needed only
    for weeks with an offset transition.

    The join is skipped for readings that already have the columns of ``cities``, such as enriched wide-file cells.
    """

    def __init__(
        self, cities: DataFrame, precomputed_years: tuple[int, int] = PRECOMPUTED_YEARS
    ) -> None:
        zone = col("time_zone")
        self.cities = Lookup(
            cities.withColumns(
                {"clock_zone": normalize_zone(zone), "_zone": zone_index(zone)}
            ),
            "city",
        )
        self._offsets = _build_weekly_offsets(
            self.cities.rows.select("_zone", "clock_zone").distinct(),
            *precomputed_years,
        )

    def annotate(self, readings: DataFrame) -> DataFrame:
        """Add the city's columns, ``ts_local``, ``local_date`` and ``local_hour``; null where they are unknown."""
        return self._with_local_time(self._placed(readings, "left"))

    def localize(
        self, readings: DataFrame, months: Sequence[int] = (), years: Sequence[int] = ()
    ) -> DataFrame:
        """Like :meth:`annotate`, but keep only readings with a local time, in ``months`` and ``years`` if given."""
        enriched = self._placed(
            readings.filter(utc_period_prefilter(months, years)), "inner"
        ).filter(col("_zone").isNotNull())
        return self._with_local_time(enriched).filter(is_in_local_period(months, years))

    def _placed(self, readings: DataFrame, how: str) -> DataFrame:
        return (
            readings
            if "_zone" in readings.columns
            else self.cities.attach(readings, how)
        )

    def _with_local_time(self, readings: DataFrame) -> DataFrame:
        utc_ts = col("observed_at")
        utc_seconds = col("_second")
        with_week = with_column_computed_once(
            readings, "_second", epoch_seconds(utc_ts)
        ).withColumn("_week", _floor_div(utc_seconds, _WEEK))
        # Safe to broadcast: with about 600 time zones, the offsets stay below 32,000 rows per precomputed year.
        joined = with_week.join(broadcast(self._offsets), ["_zone", "_week"], "left")
        with_offset = with_column_computed_once(
            joined, "_shift", coalesce("_offset", _offset_at(utc_ts))
        )
        local_seconds = utc_seconds + col("_shift")
        return with_offset.withColumns(
            {
                "ts_local": utc_ts + col("_shift").cast("interval second"),
                "local_date": date_from_unix_date(_floor_div(local_seconds, _DAY)),
                "local_hour": pmod(_floor_div(local_seconds, _HOUR), lit(24)),
            }
        ).drop("_zone", "_second", "_week", "_offset", "_shift")


def _build_weekly_offsets(
    zones: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return the UTC offset per zone and week, or null if it differs between the start and end of the week."""
    week_bounds = [
        lit((day - date(1970, 1, 1)).days // 7)
        for day in (date(first_year, 1, 1), date(last_year + 1, 1, 7))
    ]
    weeks = zones.repartition(_OFFSET_PARTITIONS, "_zone").withColumn(
        "_week", explode(sequence(*week_bounds))
    )
    start_offsets = weeks.select(
        "_zone",
        "_week",
        _offset_at(from_epoch_hours(col("_week") * (7 * 24))).alias("_offset"),
    )
    end_offset = lead("_offset").over(Window.partitionBy("_zone").orderBy("_week"))
    return start_offsets.withColumn(
        "_offset", when(col("_offset") == end_offset, col("_offset"))
    )


def _offset_at(utc_ts: Column) -> Column:
    return seconds_between(utc_ts, to_local(utc_ts, col("clock_zone")))


def _floor_div(seconds: Column, divisor: int) -> Column:
    return floor(seconds / divisor).cast("int")


def is_in_local_period(months: Sequence[int], years: Sequence[int] = ()) -> Column:
    """Check whether ``local_date`` is in the given months and years. An empty sequence matches any value."""
    in_months = month("local_date").isin(*months) if months else lit(True)
    return in_months & year("local_date").isin(*years) if years else in_months


def utc_period_prefilter(months: Sequence[int], years: Sequence[int] = ()) -> Column:
    """Build a UTC predicate for the local period, padded by a day, to prune scans and skip lines before splitting."""
    utc_ts = col("observed_at")
    predicate = utc_ts.isNotNull()
    if years:
        predicate &= utc_ts.between(
            time_literal(date(min(years) - 1, 12, 31)),
            time_literal(date(max(years) + 1, 1, 2)),
        )
    if months:
        leap_and_common_year = [
            date(2016, 1, 1) + timedelta(days) for days in range(366 + 365)
        ]
        candidate_days = {
            day.timetuple().tm_yday
            for day in leap_and_common_year
            if (day - timedelta(1)).month in months
            or (day + timedelta(1)).month in months
        }
        predicate &= expr(f"dayofyear(observed_at) IN {tuple(sorted(candidate_days))}")
    return predicate
