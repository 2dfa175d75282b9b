"""Descriptive statistics of temperature and conditions. Duplicates and corrections are included unless noted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    month,
    row_number,
    sequence,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
    year,
)

from stationlens.functions.clock import (
    epoch_hours,
    from_epoch_hours,
    hours,
    epoch_periods,
)
from stationlens.functions.weather import (
    round_for_ordering,
    has_city_and_time,
    has_description,
    has_valid_temperature,
    is_midday,
    season,
)
from stationlens.operators.gathering import (
    COPIES_COLUMN,
    PARTITION_COLUMN,
    repartition_by_period,
)
from stationlens.operators.local_time import LocalClock
from stationlens.operators.lookup import Lookup
from stationlens.operators.series import (
    BLOCK_DAYS,
    current_readings,
    date_runs,
    gather_blocks,
)
from stationlens.rules import FREEZING_KELVIN, SeasonRule
from stationlens.sources.scratch import checkpoint

# An archive has one series per city rather than per station, so it can use longer blocks.
_ARCHIVE_BLOCK_DAYS = 91


def filter_valid_temperatures(readings: DataFrame) -> DataFrame:
    """Keep readings that have a city, a timestamp and a valid temperature."""
    return readings.filter(has_city_and_time() & has_valid_temperature())


def compute_daily_means(readings: DataFrame) -> DataFrame:
    """Compute ``t_mean`` per city and ``utc_date``."""
    by_day = filter_valid_temperatures(readings).groupBy(
        "city", to_date("observed_at").alias("utc_date")
    )
    return by_day.agg(avg("temperature").alias("t_mean"))


def temperature_aggregates() -> list[Column]:
    """Return the ``t_mean``, ``t_min`` and ``t_max`` aggregate expressions."""
    temperature = col("temperature")
    return [
        avg(temperature).alias("t_mean"),
        F.min(temperature).alias("t_min"),
        F.max(temperature).alias("t_max"),
    ]


def compute_daily_summary(readings: DataFrame, clock: LocalClock) -> DataFrame:
    """Compute the min, max and mean temperature and the most frequent description per city and local day."""
    valid_temperature = when(has_valid_temperature(), col("temperature"))
    by_description = (
        clock.localize(readings)
        .groupBy("city", "local_date", "description")
        .agg(count("*").alias("n_rows"), *_partial_aggregates(valid_temperature))
    )
    frequency_sort_key = when(has_description(), struct(-col("n_rows"), "description"))
    return by_description.groupBy("city", "local_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n").alias("n_valid"),
        F.min("low").alias("t_min"),
        F.max("high").alias("t_max"),
        try_divide(F.sum("total"), F.sum("n")).alias("t_mean"),
        min_by("description", frequency_sort_key).alias("prevailing"),
    )


def compute_nation_rollup(readings: DataFrame, clock: LocalClock) -> DataFrame:
    """Roll up temperature statistics by nation, local year and month, including subtotals and a grand total."""
    localized = _get_national_temperatures(readings, clock).withColumn(
        "celsius", col("temperature") - FREEZING_KELVIN
    )
    # Pre-aggregate by month so that the rollup does not expand every reading into four rows.
    monthly_stats = localized.groupBy(
        "nation", year("local_date").alias("year"), month("local_date").alias("month")
    ).agg(
        *_partial_aggregates(col("temperature")),
        F.sum("celsius").alias("celsius"),
        F.sum(col("celsius") * col("celsius")).alias("squares"),
    )
    n = F.sum("n")
    t_min = F.min("low")
    t_max = F.max("high")
    sum_squared_deviations = when(t_min == t_max, 0.0).otherwise(
        F.abs(F.sum("squares") - F.sum("celsius") ** 2 / n)
    )
    return monthly_stats.rollup("nation", "year", "month").agg(
        n.alias("n"),
        (F.sum("total") / n).alias("t_mean"),
        sqrt(try_divide(sum_squared_deviations, n - 1)).alias("t_stddev"),
        t_min.alias("t_min"),
        t_max.alias("t_max"),
    )


def find_yearly_extremes(readings: DataFrame, clock: LocalClock) -> DataFrame:
    """Find the highest and lowest temperature reading per nation and local year, breaking ties by earliest time."""

    def select_extreme(kind: str, sort_key: Column) -> Column:
        record = struct(
            lit(kind).alias("kind"), "temperature", "reading_id", "city", "ts_local"
        )
        return min_by(record, struct(sort_key, "observed_at", "reading_id"))

    extremes = array(
        select_extreme("highest", -col("temperature")),
        select_extreme("lowest", col("temperature")),
    )
    by_year = _get_national_temperatures(readings, clock).groupBy(
        "nation", year("local_date").alias("year")
    )
    return by_year.agg(extremes.alias("records")).select(
        "nation", "year", inline("records")
    )


def compute_diurnal_profile(
    readings: DataFrame, clock: LocalClock, rule: SeasonRule = SeasonRule()
) -> DataFrame:
    """Compute each city's mean temperature by season and local hour, and flag the warmest hour."""
    localized = clock.localize(
        readings.filter(has_valid_temperature(rule.valid_range)), rule.months
    )
    profile = localized.groupBy(
        "city", season(rule).alias("season"), col("local_hour").alias("hour")
    ).agg(count("*").alias("n"), avg("temperature").alias("t_mean"))
    rank_window = Window.partitionBy("city", "season").orderBy(
        round_for_ordering("t_mean").desc(), "hour"
    )
    return profile.withColumn("is_peak", row_number().over(rank_window) == 1)


def compare_year_over_year(
    readings: DataFrame, clock: LocalClock, rule: SeasonRule = SeasonRule()
) -> DataFrame:
    """Compare each city's monthly midday mean with the previous year's and with its nation's unweighted mean."""
    midday = clock.localize(
        readings.filter(has_valid_temperature(rule.valid_range))
    ).filter(is_midday(rule))
    by_month = midday.groupBy(
        "city",
        year("local_date").alias("year"),
        month("local_date").alias("month"),
        "nation",
    )
    city_means = checkpoint(by_month.agg(avg("temperature").alias("t_mean")))
    nation_means = city_means.groupBy("nation", "year", "month").agg(
        avg("t_mean").alias("nation_mean")
    )
    previous_year_window = (
        Window.partitionBy("city", "month").orderBy("year").rangeBetween(-1, -1)
    )
    joined = Lookup(nation_means, "nation", "year", "month").attach(city_means, "left")
    return joined.select(
        *city_means.columns,
        F.max("t_mean").over(previous_year_window).alias("previous_mean"),
        "nation_mean",
    )


def find_warm_spells(
    readings: DataFrame, clock: LocalClock, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive local days whose high exceeds the given percentile of the city's daily highs."""
    localized = clock.localize(readings.filter(has_valid_temperature()))
    daily_highs = localized.groupBy("city", "local_date").agg(
        F.max("temperature").alias("high")
    )
    rank_window = Window.partitionBy("city").orderBy("high")
    city_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_percentile = row_number().over(rank_window) <= ceil(
        count("*").over(city_window) * percentile / 100
    )
    flagged = daily_highs.withColumn(
        "ordinary_high", when(within_percentile, col("high"))
    )
    warm_days = flagged.withColumn(
        "threshold", F.max("ordinary_high").over(city_window)
    ).filter("high > threshold")
    runs = date_runs(
        warm_days, F.max("high").alias("peak"), F.max("threshold").alias("threshold")
    )
    return runs.filter(col("n_days") >= min_days)


def compute_degree_days(
    readings: DataFrame, clock: LocalClock, base_kelvin: float = FREEZING_KELVIN + 18
) -> DataFrame:
    """Compute observed days, frost days, and heating and cooling degree days per city and local month."""
    localized = clock.localize(readings.filter(has_valid_temperature()))
    daily_stats = localized.groupBy("city", "local_date").agg(*temperature_aggregates())
    deviation = col("t_mean") - base_kelvin
    return daily_stats.groupBy(
        "city", year("local_date").alias("year"), month("local_date").alias("month")
    ).agg(
        count("*").alias("n_days"),
        count_if(col("t_min") < FREEZING_KELVIN).alias("frost_days"),
        F.sum(greatest(-deviation, lit(0.0))).alias("heating"),
        F.sum(greatest(deviation, lit(0.0))).alias("cooling"),
    )


def compute_rolling_24h_stats(readings: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour temperature count, mean, min and max per city and observation time.

    A sliding frame would rescan a whole day for every row. Instead, each row is duplicated 24 hours later and flagged
    as ``carried``. The frame is then the date's original rows up to the current time plus its later carried rows: two
    running aggregates over one city-day. Readings are shuffled once, in multi-day blocks that include the preceding day.
    """
    is_carried = col("carried")
    time = col("observed_at")
    temperature = col("temperature")
    block_ids = sequence(
        epoch_periods(time, BLOCK_DAYS), epoch_periods(time + hours(24), BLOCK_DAYS)
    )
    block_readings = filter_valid_temperatures(readings).select(
        "city", time, temperature, explode(block_ids).alias("block")
    )
    timestamp_stats = (
        repartition_by_period(block_readings, col("block"), "city")
        .groupBy("city", time, "block", PARTITION_COLUMN)
        .agg(
            F.sum(COPIES_COLUMN).alias("n"),
            F.sum(temperature * col(COPIES_COLUMN)).alias("total"),
            F.min(temperature).alias("low"),
            F.max(temperature).alias("high"),
        )
    )
    duplicated = timestamp_stats.withColumn("carried", explode(lit([False, True])))
    shifted = duplicated.withColumn(
        "observed_at", when(is_carried, time + hours(24)).otherwise(time)
    )
    shifted = shifted.filter(epoch_periods(time, BLOCK_DAYS) == col("block"))

    day_window = Window.partitionBy("date", "city", PARTITION_COLUMN)
    forward_window = day_window.orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    # Original rows sort first on ties, which excludes the carried row that is exactly 24 hours old.
    reverse_window = day_window.orderBy(time.desc(), is_carried).rowsBetween(
        Window.unboundedPreceding, 0
    )

    def build_running_aggregates(
        agg_func, name: str, default: int | None = None
    ) -> tuple[Column, Column]:
        current_day, previous_day = (
            when(condition, col(name)).otherwise(default)
            for condition in (~is_carried, is_carried)
        )
        return agg_func(current_day).over(forward_window), agg_func(previous_day).over(
            reverse_window
        )

    rolling_stats = shifted.withColumn("date", to_date(time)).select(
        "city",
        time,
        is_carried,
        sum(build_running_aggregates(F.sum, "n", 0)).alias("n"),
        sum(build_running_aggregates(F.sum, "total", 0)).alias("total"),
        least(*build_running_aggregates(F.min, "low")).alias("t_min"),
        greatest(*build_running_aggregates(F.max, "high")).alias("t_max"),
    )
    mean = col("total") / col("n")
    return rolling_stats.filter(~is_carried).select(
        "city", time, "n", mean.alias("t_mean"), "t_min", "t_max"
    )


def resample_hourly(readings: DataFrame, max_gap_hours: int = 5) -> DataFrame:
    """Resample to a mean per city and UTC hour, linearly interpolating short gaps and flagging them as ``filled``."""
    by_hour = filter_valid_temperatures(readings).groupBy(
        "city", epoch_hours("observed_at").alias("hour")
    )
    hourly_means = by_hour.agg(avg("temperature").alias("mean"))
    # With one row per hour, each window partition is bounded by the time range regardless of the number of readings.
    city_window = Window.partitionBy("city").orderBy("hour")
    with_deltas = hourly_means.withColumns(
        {
            "span": lead("hour").over(city_window) - col("hour"),
            "rise": lead("mean").over(city_window) - col("mean"),
        }
    )
    missing_hours = col("span") - 1
    step = col("step")
    steps = sequence(
        lit(0), when(missing_hours <= max_gap_hours, missing_hours).otherwise(0)
    )
    return with_deltas.withColumn("step", explode(steps)).select(
        "city",
        from_epoch_hours(col("hour") + step).alias("hour_start"),
        (
            col("mean")
            + when(step > 0, col("rise") * step / col("span")).otherwise(0.0)
        ).alias("temperature"),
        (step > 0).alias("filled"),
    )


def count_condition_transitions(readings: DataFrame) -> DataFrame:
    """Count description transitions between a station's readings exactly one hour apart, after applying corrections."""
    time = col("observed_at")
    described = (
        current_readings(readings)
        .filter(has_description())
        .withColumn("hour", epoch_hours(time))
    )
    # Readings one hour apart share the same offset within the hour. Partitioning by it gives at most one row per hour.
    with_offset = described.withColumn("phase", time - from_epoch_hours(col("hour")))
    offset_window = Window.partitionBy("station_id", "phase").orderBy("hour")
    next_condition = when(
        lead("hour").over(offset_window) == col("hour") + 1,
        lead("description").over(offset_window),
    )
    transitions = with_offset.select(
        col("description").alias("from_condition"), next_condition.alias("to_condition")
    ).dropna()
    counts = checkpoint(
        transitions.groupBy("from_condition", "to_condition").agg(count("*").alias("n"))
    )
    totals = Lookup(
        counts.groupBy("from_condition").agg(F.sum("n").alias("total")),
        "from_condition",
    )
    return totals.attach(counts).select(
        *counts.columns, (col("n") / col("total")).alias("share")
    )


def temperature_by_condition(
    temperatures: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Compute temperature statistics per city and description, counting each distinct timestamp once."""
    match_keys = ["city", "observed_at"]
    temperature = col("temperature")
    measured = temperatures.filter(
        has_city_and_time() & temperature.isNotNull()
    ).select(*match_keys, temperature)
    combined = measured.unionByName(
        descriptions.select(*match_keys, "description"), allowMissingColumns=True
    )
    partitioned = gather_blocks(combined, "city", _ARCHIVE_BLOCK_DAYS)
    deduplicated = partitioned.groupBy(
        *match_keys,
        PARTITION_COLUMN,
        "description",
        temperature.isNull().alias("described"),
    ).agg(
        (F.sum(temperature * col(COPIES_COLUMN)) / F.sum(COPIES_COLUMN)).alias("mean")
    )
    matched = deduplicated.withColumn(
        "temperature",
        F.max("mean").over(Window.partitionBy(*match_keys, PARTITION_COLUMN)),
    )
    return (
        matched.filter("described")
        .groupBy("city", "description")
        .agg(
            count("*").alias("n_moments"),
            count("temperature").alias("n_matched"),
            *temperature_aggregates(),
        )
    )


def _get_national_temperatures(readings: DataFrame, clock: LocalClock) -> DataFrame:
    return clock.localize(readings.filter(has_valid_temperature())).filter(
        col("nation").isNotNull()
    )


def _partial_aggregates(value: Column) -> list[Column]:
    agg_funcs = {"n": count, "total": F.sum, "low": F.min, "high": F.max}
    return [agg_func(value).alias(name) for name, agg_func in agg_funcs.items()]
