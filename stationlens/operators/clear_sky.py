"""Aggregation of weather descriptions into clear days, months and years.

Counts are of readings rather than hours: duplicates are included, all stations in a city are combined, and 23- and
25-hour days use the same threshold as any other day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    when,
    year,
)

from stationlens.functions.weather import has_description
from stationlens.operators.local_time import LocalClock
from stationlens.operators.numbering import add_row_number
from stationlens.rules import ClearSkyRule

_MONTH_NAMES = "january february march april may june july august september october november december".split()


def count_condition_readings(
    readings: DataFrame,
    clock: LocalClock,
    rule: ClearSkyRule = ClearSkyRule(),
    all_year: bool = False,
) -> DataFrame:
    """Count matching readings as ``n_clear`` per city and ``local_date``, in the rule's months unless ``all_year``."""
    localized = clock.localize(
        readings.filter(is_clear(rule)), () if all_year else rule.months
    )
    return localized.groupBy("city", "local_date").agg(count("*").alias("n_clear"))


def find_clear_days(
    readings: DataFrame,
    clock: LocalClock,
    rule: ClearSkyRule = ClearSkyRule(),
    all_year: bool = False,
) -> DataFrame:
    """Return the rows of :func:`count_condition_readings` that meet the daily threshold."""
    return count_condition_readings(readings, clock, rule, all_year).filter(
        col("n_clear") >= rule.min_readings
    )


def summarise_observed_days(
    readings: DataFrame,
    clock: LocalClock,
    rule: ClearSkyRule = ClearSkyRule(),
    all_year: bool = False,
) -> DataFrame:
    """Return ``n_described`` and ``n_clear`` for each city and ``local_date`` with at least one description."""
    localized = clock.localize(
        readings.filter(has_description()), () if all_year else rule.months
    )
    return localized.groupBy("city", "local_date").agg(
        count("*").alias("n_described"), count_if(is_clear(rule)).alias("n_clear")
    )


def count_days_per_month(
    days: DataFrame, rule: ClearSkyRule = ClearSkyRule()
) -> DataFrame:
    """Count well-observed and clear days per month from :func:`summarise_observed_days`, and flag qualifying months."""
    monthly_counts = days.groupBy(
        "city", year("local_date").alias("year"), F.month("local_date").alias("month")
    ).agg(
        _count_days(col("n_described") >= rule.min_readings).alias("observed_days"),
        _count_days(col("n_clear") >= rule.min_readings).alias("clear_days"),
    )
    return monthly_counts.withColumn("qualifies", col("clear_days") >= rule.min_days)


def count_days_per_year(
    days: DataFrame, rule: ClearSkyRule = ClearSkyRule()
) -> DataFrame:
    """Count each city-year's clear days per required month (``march_days``, ...) and flag whether all qualify."""
    yearly_counts = _pivot_days_by_month(
        days, ["city"], rule.months, col("n_clear") >= rule.min_readings
    )
    return yearly_counts.withColumn(
        "qualifies", col("fewest_days") >= rule.min_days
    ).drop("fewest_days")


def merge_yearly_counts(
    counts: DataFrame, new_counts: DataFrame, rule: ClearSkyRule = ClearSkyRule()
) -> DataFrame:
    """Merge two :func:`count_days_per_year` results computed from disjoint sets of days."""
    month_columns = [name for name in counts.columns if name.endswith("_days")]
    totals = (
        counts.unionByName(new_counts)
        .groupBy("year", "city")
        .agg(*[F.sum(name).cast("int").alias(name) for name in month_columns])
    )
    return totals.withColumn(
        "qualifies", array_min(array(*month_columns)) >= rule.min_days
    )


def qualifying_years(days: DataFrame, rule: ClearSkyRule = ClearSkyRule()) -> DataFrame:
    """Return the qualifying city-years from :func:`count_days_per_year`."""
    return count_days_per_year(days, rule).filter("qualifies").drop("qualifies")


def collect_cities_per_year(city_years: DataFrame) -> DataFrame:
    """Collect the output of :func:`qualifying_years` into one sorted city list per year for the report."""
    return city_years.groupBy("year").agg(
        sort_array(collect_list("city")).alias("cities")
    )


def collect_chunked_city_lists(
    city_years: DataFrame, part_size: int = 10_000
) -> DataFrame:
    """Like :func:`collect_cities_per_year`, but split each list into bounded chunks with a 1-based ``part_no``."""
    numbered = add_row_number(
        city_years.select("year", "city"), ["year"], [col("city")], "place"
    )
    chunks = numbered.groupBy(
        "year", ceil(col("place") / part_size).cast("int").alias("part_no")
    )
    return chunks.agg(sort_array(collect_list("city")).alias("cities"))


def sort_for_report(city_years: DataFrame) -> DataFrame:
    """Sort by year and then city, adding a 1-based ``position``."""
    numbered = add_row_number(
        city_years.select("year", "city"), [], [col("year"), col("city")], "position"
    )
    return numbered.select("position", "year", "city").orderBy("position")


def find_persistent_conditions(
    readings: DataFrame, clock: LocalClock, rule: ClearSkyRule = ClearSkyRule()
) -> DataFrame:
    """For every description, find the city-years in which it occurred on enough days of each required month."""
    localized = clock.localize(readings.filter(has_description()), rule.months)
    # Count distinct days with a day-of-month bitmask to avoid shuffling one row per day.
    day_bit = F.expr("shiftleft(1L, dayofmonth(local_date))")
    day_counts = [
        bit_count(bit_or(when(F.month("local_date") == month, day_bit).otherwise(0)))
        for month in rule.months
    ]
    by_year = localized.groupBy("description", year("local_date").alias("year"), "city")
    return by_year.agg(array_min(array(*day_counts)).alias("min_days")).filter(
        col("min_days") >= rule.min_days
    )


def sweep_thresholds(
    counts: DataFrame,
    min_readings: Sequence[int] = (12, 15, 18, 21, 24),
    min_days: Sequence[int] = (10, 15, 20, 25),
    rule: ClearSkyRule = ClearSkyRule(),
) -> DataFrame:
    """Count qualifying cities per year and threshold pair, given the output of :func:`count_condition_readings`."""
    days = counts.withColumn("min_readings", explode(lit(list(min_readings))))
    yearly_counts = _pivot_days_by_month(
        days,
        ["city", "min_readings"],
        rule.months,
        col("n_clear") >= col("min_readings"),
    )
    return (
        yearly_counts.withColumn("min_days", explode(lit(list(min_days))))
        .groupBy("year", "min_readings", "min_days")
        .agg(count_if(col("fewest_days") >= col("min_days")).alias("n_cities"))
    )


def is_clear(rule: ClearSkyRule = ClearSkyRule()) -> Column:
    """Check whether the description exactly matches the rule's condition, including case and whitespace."""
    return col("description") == rule.condition


def _pivot_days_by_month(
    days: DataFrame, keys: Sequence[str], months: Sequence[int], condition: Column
) -> DataFrame:
    """Count matching days per year in a single aggregation, with one column per month and zero for missing months."""
    count_exprs = {
        f"{_MONTH_NAMES[month - 1]}_days": _count_days(
            condition & (F.month("local_date") == month)
        )
        for month in months
    }
    by_year = days.groupBy(year("local_date").alias("year"), *keys)
    pivoted = by_year.agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    return pivoted.withColumn("fewest_days", array_min(array(*count_exprs)))


def _count_days(condition: Column) -> Column:
    return count_if(condition).cast("int")
