"""Compute summer-winter differences in midday temperature and rank them within each nation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    first,
    hypot,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    year,
    zeroifnull,
)

from stationlens.functions.clock import epoch_periods
from stationlens.functions.weather import (
    round_for_ordering,
    has_valid_temperature,
    is_midday,
    season,
)
from stationlens.operators.local_time import LocalClock
from stationlens.operators.numbering import add_row_number
from stationlens.rules import SeasonRule

TOTAL_COLUMNS = ("summer_sum", "summer_count", "winter_sum", "winter_count")


def filter_midday_readings(
    readings: DataFrame,
    clock: LocalClock,
    rule: SeasonRule = SeasonRule(),
    years: Sequence[int] = (),
) -> DataFrame:
    """Return the valid midday readings of both seasons, with local ``year`` and ``season``. Defaults to all years."""
    localized = clock.localize(
        readings.filter(has_valid_temperature(rule.valid_range)), rule.months, years
    )
    midday_readings = localized.filter(is_midday(rule))
    return midday_readings.withColumns(
        {"year": year("local_date"), "season": season(rule)}
    )


def seasonal_totals(midday_readings: DataFrame) -> DataFrame:
    """Compute each season's sum and count per city and year, keeping ``nation`` if present. The totals are additive."""
    return midday_readings.groupBy(*_get_city_year_keys(midday_readings)).agg(
        *seasonal_agg_exprs()
    )


def seasonal_agg_exprs() -> list[Column]:
    """Return the aggregate expressions used by :func:`seasonal_totals`."""
    agg_exprs = []
    for name in ("summer", "winter"):
        in_season = col("season") == name
        agg_exprs.append(
            F.sum(when(in_season, col("temperature")).otherwise(0.0)).alias(
                f"{name}_sum"
            )
        )
        agg_exprs.append(count_if(in_season).alias(f"{name}_count"))
    return agg_exprs


def add_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    """Merge two results of :func:`seasonal_totals` by adding their sums and counts."""
    return (
        totals.unionByName(more)
        .groupBy(*_get_city_year_keys(totals))
        .agg(*[F.sum(name).alias(name) for name in TOTAL_COLUMNS])
    )


def compute_seasonal_differences(totals: DataFrame) -> DataFrame:
    """Compute the pooled means and their signed ``difference`` (summer minus winter), null if either season is empty."""
    means = totals.select(
        *_get_city_year_keys(totals),
        "summer_count",
        try_divide("summer_sum", "summer_count").alias("summer_mean"),
        "winter_count",
        try_divide("winter_sum", "winter_count").alias("winter_mean"),
    )
    return means.withColumn("difference", col("summer_mean") - col("winter_mean"))


def rank_in_nation(differences: DataFrame, *extra_cols: str) -> DataFrame:
    """Rank cities from 1 per nation and year, by descending difference, then name.

    Cities with a null difference or nation are dropped. Columns in ``extra_cols`` are passed through.
    """
    rankable = differences.select(
        "nation", "year", "city", "difference", *extra_cols
    ).dropna(subset=["nation", "difference"])
    ranked = add_row_number(
        rankable,
        ["nation", "year"],
        [round_for_ordering("difference").desc(), col("city")],
        "rank",
    )
    return ranked.select(
        "nation", "year", col("rank").cast("int"), "city", "difference", *extra_cols
    )


def rank_overall(differences: DataFrame) -> DataFrame:
    """Assign each city-year a global ``position``, by descending difference, then name, then year."""
    rankable = differences.select("city", "year", "nation", "difference").dropna(
        subset="difference"
    )
    order_by = [round_for_ordering("difference").desc(), col("city"), col("year")]
    return add_row_number(rankable, [], order_by, "position").select(
        "position", *rankable.columns
    )


def compare_years(ranked: DataFrame, rule: SeasonRule = SeasonRule()) -> DataFrame:
    """Return ``rank``, ``difference`` and ``previous_rank`` for each city ranked in either of the rule's years."""
    is_current_year = col("year") == rule.year
    is_previous_year = col("year") == rule.previous_year
    by_city = ranked.filter(is_current_year | is_previous_year).groupBy(
        "nation", "city"
    )
    return by_city.agg(
        F.max(when(is_current_year, col("rank"))).alias("rank"),
        F.max(when(is_current_year, col("difference"))).alias("difference"),
        F.max(when(is_previous_year, col("rank"))).alias("previous_rank"),
    )


def get_top_cities(totals: DataFrame, rule: SeasonRule = SeasonRule()) -> DataFrame:
    """Return each nation's top cities, with their rank in the previous year's full ranking if they had one."""
    compared = compare_years(rank_in_nation(compute_seasonal_differences(totals)), rule)
    return compared.filter(col("rank") <= rule.top).select(
        "nation", "rank", "city", "difference", "previous_rank"
    )


def compute_exclusion_reasons(
    cities: DataFrame, totals: DataFrame, rule: SeasonRule = SeasonRule()
) -> DataFrame:
    """Return each city's seasonal reading counts and any ``reasons`` it is unranked, for each of the rule's years."""
    city_years = cities.withColumn("year", explode(lit(sorted(rule.years)))).join(
        totals, ["city", "year"], "left"
    )
    has_coordinates = col("lat").isNotNull()
    counts = {
        name: when(has_coordinates, zeroifnull(f"{name}_count"))
        for name in ("summer", "winter")
    }
    missing_flags = {"position": ~has_coordinates, "nation": col("nation").isNull()} | {
        name: n == 0 for name, n in counts.items()
    }
    return city_years.select(
        "city",
        "year",
        "nation",
        coalesce("nation_source", lit("unresolved")).alias("nation_source"),
        *[count.alias(f"{name}_count") for name, count in counts.items()],
        array_compact(
            array(
                *[
                    when(is_missing, f"no_{name}")
                    for name, is_missing in missing_flags.items()
                ]
            )
        ).alias("reasons"),
    )


def compute_ranking_confidence(
    midday_readings: DataFrame, min_standard_errors: float = 2
) -> DataFrame:
    """Rank cities, adding each difference's ``standard_error`` and its ``margin`` over the next city.

    Readings a few days apart are autocorrelated, so the standard error is clustered by week. It is null if a season
    has only one week. A margin ``is_decisive`` if it exceeds ``min_standard_errors`` times the combined standard
    error of the two cities.
    """
    season_keys = ["city", "year", "nation", "season"]
    weekly_totals = midday_readings.groupBy(
        *season_keys, epoch_periods("local_date", 7)
    ).agg(F.sum("temperature").alias("total"), F.count("*").alias("n"))
    season_window = Window.partitionBy(*season_keys)
    with_season_mean = weekly_totals.withColumn(
        "mean", F.sum("total").over(season_window) / F.sum("n").over(season_window)
    )
    variance = (
        F.count("*") * var_samp(col("total") - col("n") * col("mean")) / F.sum("n") ** 2
    )
    season_stats = with_season_mean.groupBy(*season_keys).agg(
        first("mean").alias("mean"), variance.alias("variance")
    )

    def get_season_stat(season_name: str, column: str) -> Column:
        return F.max(when(col("season") == season_name, col(column)))

    differences = season_stats.groupBy("city", "year", "nation").agg(
        (get_season_stat("summer", "mean") - get_season_stat("winter", "mean")).alias(
            "difference"
        ),
        sqrt(
            get_season_stat("summer", "variance")
            + get_season_stat("winter", "variance")
        ).alias("standard_error"),
    )
    ranked = rank_in_nation(differences, "standard_error")
    next_ranked = ranked.selectExpr(
        "nation",
        "year",
        "rank - 1 AS rank",
        "struct(difference, standard_error) AS next",
    )
    margin = col("difference") - col("next.difference")
    is_decisive = margin > min_standard_errors * hypot(
        "standard_error", "next.standard_error"
    )
    with_next = ranked.join(next_ranked, ["nation", "year", "rank"], "left")
    return with_next.select(
        *ranked.columns, margin.alias("margin"), is_decisive.alias("is_decisive")
    )


def collect_ranked_lists(ranked: DataFrame) -> DataFrame:
    """Collect each ranking into its published format: parallel ``cities`` and ``differences`` arrays in rank order."""
    entries = sort_array(collect_list(struct("rank", "city", "difference")))
    rankings = ranked.groupBy("nation", "year").agg(entries.alias("entries"))
    return rankings.select(
        "nation",
        "year",
        col("entries.city").alias("cities"),
        col("entries.difference").alias("differences"),
    )


def compare_by_clear_spring(differences: DataFrame, springs: DataFrame) -> DataFrame:
    """Compute each year's mean difference, grouped by whether a city's spring ``qualifies`` as clear."""
    joined = differences.dropna(subset="difference").join(springs, ["city", "year"])
    return joined.groupBy("year", col("qualifies").alias("clear_spring")).agg(
        F.count("*").alias("n_cities"), avg("difference").alias("mean_difference")
    )


def _get_city_year_keys(df: DataFrame) -> list[str]:
    return [name for name in ("city", "year", "nation") if name in df.columns]
