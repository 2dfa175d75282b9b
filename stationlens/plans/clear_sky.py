"""Queries about clear days and clear springs."""

from pyspark.sql import DataFrame, SparkSession

from stationlens.jobs import analyses
from stationlens.operators import clear_sky, series
from stationlens.plans.dataset import Dataset
from stationlens.sources.outputs import Outputs
from stationlens.sources.scratch import new_scratch_path


def clear_sky_cities(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """List archive cities per year with at least 15 clear days in each of March, April and May, and write the report."""
    output = output or new_scratch_path(spark, "clear-sky")
    dataset = Dataset(spark, folder)
    outputs = analyses.find_clear_sky_cities(
        dataset.description_files(),
        *dataset.tables("city_attributes", "zone_anchors"),
        output,
        strict=strict
    )
    return clear_sky.collect_cities_per_year(outputs.read("cities")).orderBy("year")


def report_cities_by_year(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the clear-spring report for the station feed, and return its lines."""
    output = output or new_scratch_path(spark, "clear-sky-report")
    with Outputs(spark, output) as outputs:
        return analyses.write_clear_sky_report(outputs, qualifying_years(spark, folder))


def qualifying_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the local days on which the feed reported a clear sky for a city at least 18 times."""
    dataset = Dataset(spark, folder)
    return clear_sky.find_clear_days(dataset.feed(), dataset.clock(), all_year=True)


def qualifying_months(spark: SparkSession, folder: str) -> DataFrame:
    """Count observed and clear days per feed city and month, including months below the threshold."""
    dataset = Dataset(spark, folder)
    return clear_sky.count_days_per_month(
        clear_sky.summarise_observed_days(
            dataset.feed(), dataset.clock(), all_year=True
        )
    )


def qualifying_years(spark: SparkSession, folder: str) -> DataFrame:
    """Find the feed's city-years with a clear spring, with the clear-day count for each spring month."""
    dataset = Dataset(spark, folder)
    return clear_sky.qualifying_years(
        clear_sky.find_clear_days(dataset.feed(), dataset.clock())
    )


def cities_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the feed's clear-spring cities into a sorted list per year, in chunks of at most 10,000."""
    return clear_sky.collect_chunked_city_lists(qualifying_years(spark, folder))


def sort_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's clear-spring cities with their position in the report, ordered by year, then name."""
    return clear_sky.sort_for_report(qualifying_years(spark, folder))


def qualifying_years_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Find the city-years in which each weather condition was observed on at least 15 days of every spring month."""
    dataset = Dataset(spark, folder)
    return clear_sky.find_persistent_conditions(dataset.feed(), dataset.clock())


def clear_sky_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the archive cities that have a clear spring under stricter and looser thresholds."""
    dataset = Dataset(spark, folder)
    clock = dataset.clock()
    descriptions = dataset.description_files().placed_by(clock.cities).descriptions()
    return clear_sky.sweep_thresholds(
        clear_sky.count_condition_readings(descriptions, clock)
    )


def clear_day_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive clear days for each feed city."""
    return series.date_runs(qualifying_days(spark, folder))
