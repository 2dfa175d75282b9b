"""Exact and approximate climate queries for cities and nations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from stationlens.operators import climate, estimates, neighbours, robust, seasons
from stationlens.plans.dataset import Dataset
from stationlens.sources.outputs import Outputs
from stationlens.sources.scratch import new_scratch_path
from stationlens.sources.tables import with_row_id


def daily_city_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the temperature range, mean and prevailing condition per city and local date."""
    output = output or new_scratch_path(spark, "daily-weather")
    dataset = Dataset(spark, folder)
    with Outputs(spark, output) as outputs:
        outputs.replace(
            "days",
            climate.compute_daily_summary(dataset.feed(), dataset.clock()),
            trunc("local_date", "month"),
        )
    return outputs.read("days")


def nation_monthly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute temperature mean, spread and extremes per nation and month, with yearly and overall rollups."""
    dataset = Dataset(spark, folder)
    return climate.compute_nation_rollup(dataset.feed(), dataset.national_clock())


def temperature_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the location and time of the highest and lowest temperature per nation and year."""
    dataset = Dataset(spark, folder)
    return climate.find_yearly_extremes(dataset.feed(), dataset.national_clock())


def diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate temperature by city, season and local hour to show whether it peaks at midday."""
    dataset = Dataset(spark, folder)
    return climate.compute_diurnal_profile(dataset.feed(), dataset.clock())


def monthly_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each city's monthly midday temperature with the previous year and with its nation."""
    dataset = Dataset(spark, folder)
    return climate.compare_year_over_year(dataset.feed(), dataset.national_clock())


def warm_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of three or more consecutive days that are among a city's hottest 10%."""
    dataset = Dataset(spark, folder)
    return climate.find_warm_spells(dataset.feed(), dataset.clock())


def monthly_degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute heating and cooling degree days (base 18 degrees Celsius) and frost days per city and month."""
    dataset = Dataset(spark, folder)
    return climate.compute_degree_days(dataset.feed(), dataset.clock())


def stand_in_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate monthly temperatures from neighbours for listed cities that have no station."""
    dataset = Dataset(spark, folder)
    return neighbours.interpolate_monthly_means(dataset.feed(), dataset.positions())


def rolling_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing 24-hour mean, minimum and maximum temperature per city and observation time."""
    return climate.compute_rolling_24h_stats(Dataset(spark, folder).feed())


def hourly_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each city's temperature to hourly intervals, filling gaps of up to five hours."""
    return climate.resample_hourly(Dataset(spark, folder).feed())


def condition_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hour-to-hour transition probabilities between weather conditions."""
    return climate.count_condition_transitions(Dataset(spark, folder).feed())


def temperature_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Join the two archives on city and time, and summarise temperature per city and condition."""
    dataset = Dataset(spark, folder)
    archive_dfs = (
        dataset.temperature_files().temperatures(),
        dataset.description_files().descriptions(),
    )
    return climate.temperature_by_condition(*archive_dfs)


def sigma_clipped_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly city means, using sigma clipping to exclude outliers that pass the range check."""
    return robust.sigma_clipped_means(Dataset(spark, folder).feed())


def coverage_adjusted_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute station means adjusted for seasonal coverage, so they are comparable across stations."""
    dataset = Dataset(spark, folder)
    return robust.compute_coverage_adjusted_means(dataset.feed(), dataset.nations())


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lower-tail, median and upper-tail temperature quantiles per city and year."""
    return estimates.approx_yearly_quantiles(Dataset(spark, folder).feed())


def approx_city_hour_coverage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and roll them up to estimate distinct cities and city-hours per period."""
    output = output or new_scratch_path(spark, "coverage")
    with Outputs(spark, output) as outputs:
        outputs.replace(
            "sketches", estimates.build_coverage_sketches(Dataset(spark, folder).feed())
        )
    return estimates.roll_up_coverage(outputs.read("sketches"))


def approx_frequent_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent (city, condition) pairs in the feed without counting every pair."""
    return estimates.find_frequent_conditions(Dataset(spark, folder).feed())


def sampled_seasonal_means(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each nation's summer and winter midday mean from a deterministic sample of 500 readings."""
    dataset = Dataset(spark, folder)
    return estimates.compute_sample_means(
        seasons.filter_midday_readings(
            with_row_id(dataset.feed()), dataset.national_clock()
        )
    )
