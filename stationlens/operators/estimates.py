"""Approximate aggregations using sketches and samples whose size does not grow with the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    left,
    length,
    lit,
    month,
    percentile_approx,
    shiftrightunsigned,
    spark_partition_id,
    split,
    struct,
    substr,
    xxhash64,
    year,
    zeroifnull,
)

from stationlens.functions.clock import epoch_hours
from stationlens.functions.weather import has_city_and_time, has_description
from stationlens.operators.climate import filter_valid_temperatures
from stationlens.operators.lookup import Lookup
from stationlens.operators.numbering import top_k_per_group
from stationlens.sources.scratch import checkpoint

# Sketches are merged with a two-level tree aggregation, so that no single task has to merge them all.
_MERGE_FAN_OUT = 512


def approx_yearly_quantiles(
    readings: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per city and UTC year, within ``rank_error``."""
    quantiles = percentile_approx(
        "temperature", [0.05, 0.5, 0.95], round(1 / rank_error)
    )
    by_city_year = filter_valid_temperatures(readings).groupBy(
        "city", year("observed_at").alias("year")
    )
    return by_city_year.agg(
        count("*").alias("n"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(("p05", "p50", "p95"))
        ],
    )


def build_coverage_sketches(readings: DataFrame, log2_registers: int = 15) -> DataFrame:
    """Return row counts and HyperLogLog sketches of cities and city-hours per UTC month, with about 0.6% error."""
    bucketed = readings.filter(has_city_and_time()).withColumn(
        "branch", spark_partition_id() % _MERGE_FAN_OUT
    )
    partials = bucketed.groupBy(
        year("observed_at").alias("year"), month("observed_at").alias("month"), "branch"
    ).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("city"), log2_registers).alias("cities"),
        hll_sketch_agg(
            xxhash64("city", epoch_hours("observed_at")), log2_registers
        ).alias("city_hours"),
    )
    merged_sketches = [
        hll_union_agg(name).alias(name) for name in ("cities", "city_hours")
    ]
    return partials.groupBy("year", "month").agg(
        F.sum("n_rows").alias("n_rows"), *merged_sketches
    )


def roll_up_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and overall distinct counts from the output of :func:`build_coverage_sketches`."""
    return sketches.rollup("year", "month").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("cities")).alias("approx_cities"),
        hll_sketch_estimate(hll_union_agg("city_hours")).alias("approx_city_hours"),
    )


def find_frequent_conditions(
    readings: DataFrame, min_support: float = 0.003, max_error: float = 0.001
) -> DataFrame:
    """Return (city, description) pairs with an estimated frequency of at least ``min_support``.

    Estimates are accurate to within ``max_error``. Both parameters are fractions of the row count.
    """
    valid_readings = readings.filter(col("city").isNotNull() & has_description())
    # The sketch takes a single string, so length-prefix the city name to allow splitting the pair later.
    pairs = valid_readings.select(
        concat(length("city"), lit(":"), "city", "description").alias("pair")
    )
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
    n_counters = int(4 / max_error)
    max_pairs = int(1 / (min_support - max_error)) + 1
    by_bucket = pairs.withColumn(
        "branch", spark_partition_id() % _MERGE_FAN_OUT
    ).groupBy("branch")
    sketches = by_bucket.agg(
        expr(f"approx_top_k_accumulate(pair, {n_counters}) AS sketch"),
        count("*").alias("n"),
    )
    top_k_estimate = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {max_pairs})"
    )
    # Spark cannot combine zero sketches. Unlike a global aggregate, grouping by a constant skips empty input.
    merged = sketches.groupBy(lit(True)).agg(
        top_k_estimate.alias("top"), F.sum("n").alias("n")
    )
    top_pairs = merged.select("n", inline("top"))
    city_length, pair_text = (split("item", ":", 2)[index] for index in (0, 1))
    return top_pairs.filter(col("count") >= min_support * col("n")).select(
        left(pair_text, city_length.cast("int")).alias("city"),
        substr(pair_text, city_length.cast("int") + 1).alias("description"),
        col("count").alias("approx_count"),
    )


def compute_sample_means(
    midday_readings: DataFrame,
    sample_size: int = 500,
    seed: int = 0,
    margin: float = 1.4,
) -> DataFrame:
    """Average ``sample_size`` readings per nation, year and season, sampled uniformly without replacement.

    Uses bottom-k sampling on a hash of ``row_id``, which is unique even across duplicate rows. Rows are prefiltered
    by a threshold derived from the group size, so only about ``margin`` times the sample is shuffled. If a group is
    undersampled, sampling is retried with double the margin. Neither retries nor partitioning affect the sample.
    """
    group_key = struct("nation", "year", "season").alias("group")
    random_score = (
        shiftrightunsigned(xxhash64("row_id", lit(seed)), 11) / 2.0**53
    ).alias("chance")
    group_sizes = Lookup(
        midday_readings.groupBy(group_key).agg(count("*").alias("n")), "group"
    )
    scored = group_sizes.attach(
        midday_readings.select(group_key, random_score, "temperature"), n_facts=col("n")
    )
    while True:
        candidates = scored.filter(col("chance") * col("n") < margin * sample_size)
        samples = top_k_per_group(
            candidates, ["group"], ["chance", "temperature"], sample_size
        ).groupBy("group")
        means = samples.agg(
            count("*").alias("n_sampled"), avg("temperature").alias("approx_mean")
        )
        means = checkpoint(group_sizes.rows.join(means, "group", "left"))
        if means.filter(
            zeroifnull("n_sampled") < least("n", lit(sample_size))
        ).isEmpty():
            return means.select("group.*", "n", "n_sampled", "approx_mean")
        margin *= 2
