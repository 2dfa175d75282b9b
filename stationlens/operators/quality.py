"""Data quality checks for the station feed and the archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    lit,
    min_by,
    month,
    sequence,
    size,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
    year,
)

from stationlens.functions.clock import (
    from_epoch_hours,
    hours,
    epoch_seconds,
    seconds_between,
)
from stationlens.functions.weather import has_valid_temperature, is_late_arrival
from stationlens.functions.zones import to_local
from stationlens.operators.climate import filter_valid_temperatures
from stationlens.operators.gathering import PARTITION_COLUMN
from stationlens.operators.local_time import LocalClock
from stationlens.operators.lookup import Lookup
from stationlens.operators.series import (
    LONG_BLOCK_DAYS,
    constant_runs,
    current_readings,
    gather_blocks,
    with_neighbours,
)
from stationlens.sources.scratch import checkpoint, materialize


def profile_feed(readings: DataFrame, late_hours: float = 1) -> DataFrame:
    """Count each station's rows, distinct messages, and messages that are incomplete, invalid, late or corrections."""
    flags = {
        "n_no_city": coalesce(col("city") == "", lit(True)),
        "n_no_time": col("observed_at").isNull(),
        "n_missing": col("temperature").isNull(),
        "n_invalid": ~has_valid_temperature(),
        "n_late": is_late_arrival(late_hours),
    }
    messages = (
        readings.withColumns(flags)
        .groupBy("reading_id", "station_id", "observed_at", *flags)
        .count()
    )
    return messages.groupBy("station_id").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_messages"),
        *[count_if(name).alias(name) for name in flags],
        (count("observed_at") - count_distinct("observed_at")).alias("n_corrections"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )


def find_reporting_gaps(readings: DataFrame, factor: int = 3) -> DataFrame:
    """Find gaps longer than ``factor`` times a station's most frequent reporting interval (the shortest if tied)."""
    timestamps = readings.select("station_id", "observed_at").dropna().distinct()
    with_previous = with_neighbours(timestamps, col("observed_at")).dropna(
        subset="previous"
    )
    intervals = materialize(
        with_previous.select(
            "station_id",
            col("previous").alias("last_seen"),
            col("observed_at").alias("next_seen"),
            seconds_between(col("previous"), col("observed_at")).alias("gap_seconds"),
        )
    )
    interval_counts = intervals.groupBy("station_id", "gap_seconds").count()
    modal_interval = min_by("gap_seconds", struct(-col("count"), "gap_seconds"))
    interval_lookup = Lookup(
        interval_counts.groupBy("station_id").agg(
            modal_interval.alias("usual_seconds")
        ),
        "station_id",
    )
    return interval_lookup.attach(intervals).filter(
        col("gap_seconds") > factor * col("usual_seconds")
    )


def detect_spikes(
    readings: DataFrame, min_kelvin: float = 8, within_hours: float = 3
) -> DataFrame:
    """Find valid readings that are at least ``min_kelvin`` above both adjacent readings, or as far below both."""
    series = _get_temperature_series(readings).select(
        "station_id", "observed_at", "reading_id", "temperature"
    )
    with_adjacent = with_neighbours(
        series, struct("observed_at", "reading_id", "temperature")
    )
    previous_reading = col("previous")
    next_reading = col("next")
    within_window = [
        F.abs(neighbour.observed_at - col("observed_at")) <= hours(within_hours)
        for neighbour in (previous_reading, next_reading)
    ]
    deltas = [
        col("temperature") - neighbour.temperature
        for neighbour in (previous_reading, next_reading)
    ]
    is_spike = F.round(greatest(least(*deltas), -greatest(*deltas)), 2) >= min_kelvin
    return with_adjacent.filter(within_window[0] & within_window[1] & is_spike).select(
        *series.columns,
        previous_reading.temperature.alias("previous_temperature"),
        next_reading.temperature.alias("next_temperature"),
    )


def detect_flatlines(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find each station's runs of at least ``min_readings`` valid readings with a constant temperature."""
    series = _get_temperature_series(readings).select(
        "station_id", "observed_at", "temperature"
    )
    return constant_runs(series, "temperature", min_readings).withColumnRenamed(
        "n_rows", "n_readings"
    )


def reconcile_sources(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Count each city's timestamps found in both sources or in only one, and report the largest temperature discrepancy."""
    sources = [
        filter_valid_temperatures(readings).select(
            "city", "observed_at", col("temperature").alias(name)
        )
        for name, readings in (("archive", archive), ("feed", feed))
    ]
    combined = sources[0].unionByName(sources[1], allowMissingColumns=True)
    by_timestamp = gather_blocks(combined, "city", LONG_BLOCK_DAYS).groupBy(
        "city", "observed_at", PARTITION_COLUMN
    )
    compared = by_timestamp.agg(
        F.max("archive").isNotNull().alias("in_archive"),
        F.max("feed").isNotNull().alias("in_feed"),
        greatest(
            F.max("archive") - F.min("feed"), F.max("feed") - F.min("archive")
        ).alias("gap"),
    )
    return compared.groupBy("city").agg(
        count("gap").alias("n_both"),
        count_if(~col("in_feed")).alias("n_archive_only"),
        count_if(~col("in_archive")).alias("n_feed_only"),
        F.max("gap").alias("max_gap"),
    )


def compute_hour_coverage(
    readings: DataFrame, clock: LocalClock, full_day_hours: int = 18
) -> DataFrame:
    """Count covered and expected UTC hours per city and local month. Only on-the-hour readings count as coverage."""
    localized = clock.localize(readings).withColumn(
        "second", epoch_seconds(col("observed_at"))
    )
    # A local day spans far fewer than 64 hours, so its distinct hours fit in a 64-bit bitmask.
    hour_bit = when(
        col("second") % 3600 == 0, expr("shiftleft(1L, pmod(second div 3600, 64))")
    )
    daily_coverage = localized.groupBy("city", "clock_zone", "local_date").agg(
        count("*").alias("n_readings"),
        bit_count(bit_or(hour_bit.otherwise(0))).alias("covered"),
    )
    monthly_coverage = checkpoint(
        daily_coverage.groupBy(
            "city", "clock_zone", trunc("local_date", "month").alias("start")
        ).agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("covered").cast("int").alias("covered_hours"),
            count_if(col("covered") >= full_day_hours).cast("int").alias("full_days"),
        )
    )
    expected_hours = _epoch_hours_before(add_months("start", 1)) - _epoch_hours_before(
        col("start")
    )
    month_lengths = (
        monthly_coverage.select("clock_zone", "start")
        .distinct()
        .withColumn("expected_hours", expected_hours)
    )
    return (
        Lookup(month_lengths, "clock_zone", "start")
        .attach(monthly_coverage)
        .withColumns({"year": year("start"), "month": month("start")})
        .select(
            "city",
            "year",
            "month",
            "n_readings",
            "covered_hours",
            "expected_hours",
            "full_days",
        )
    )


def _epoch_hours_before(local_date: Column) -> Column:
    """Count whole UTC hours from the Unix epoch to a local date. Only hours within a day of it depend on the zone."""
    base_hours = (unix_date(local_date) - 1) * 24
    candidate_hours = sequence(base_hours, base_hours + 47)
    preceding_hours = F.filter(
        candidate_hours,
        lambda hour: to_date(to_local(from_epoch_hours(hour), col("clock_zone")))
        < local_date,
    )
    return base_hours + size(preceding_hours)


def _get_temperature_series(readings: DataFrame) -> DataFrame:
    """Return the current valid readings. Corrections apply first, so an invalid correction removes a valid reading."""
    return current_readings(readings).filter(has_valid_temperature())
