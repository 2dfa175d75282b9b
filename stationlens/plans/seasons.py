"""Queries on the temperature difference between summer and winter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stationlens.jobs import analyses
from stationlens.operators import clear_sky, seasons
from stationlens.operators.local_time import LocalClock
from stationlens.plans.dataset import Dataset
from stationlens.rules import SeasonRule
from stationlens.sources.outputs import Outputs
from stationlens.sources.scratch import new_scratch_path


def seasonal_ranking(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write and return a report of each nation's top three archive cities by 2017 seasonal difference, with 2016 ranks."""
    output = output or new_scratch_path(spark, "ranking")
    dataset = Dataset(spark, folder)
    reference_dfs = dataset.tables(
        "city_attributes", "zone_anchors", "known_nations", "gazetteer"
    )
    outputs = analyses.rank_seasonal_differences(
        dataset.temperature_files(), *reference_dfs, output, strict=strict
    )
    return outputs.read("ranking")


def ranking_exclusions(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """List every archive city for 2016 and 2017 with the source of its nation and any ranking exclusion reasons."""
    output = output or new_scratch_path(spark, "exclusions")
    dataset = Dataset(spark, folder)
    reference_dfs = dataset.tables(
        "city_attributes", "zone_anchors", "known_nations", "gazetteer"
    )
    return analyses.explain_exclusions(
        dataset.temperature_files(), *reference_dfs, output, strict=strict
    ).read("cities")


def report_nation_ranking(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each nation's seasonal ranking for the station feed as a text table, and return the lines."""
    output = output or new_scratch_path(spark, "ranking-report")
    with Outputs(spark, output) as outputs:
        return analyses.write_ranking_report(outputs, top_k_per_nation(spark, folder))


def seasonal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sum and count of the feed's midday temperatures per city, year and season."""
    return _compute_feed_totals(Dataset(spark, folder), years=())


def seasonal_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the summer and winter midday means and their difference per archive city and year."""
    dataset = Dataset(spark, folder)
    return _compute_archive_differences(dataset, dataset.clock())


def rank_in_nation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank feed cities by seasonal difference within each nation for 2016 and 2017."""
    return seasons.rank_in_nation(
        seasons.compute_seasonal_differences(
            _compute_feed_totals(Dataset(spark, folder))
        )
    )


def top_k_per_nation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each nation's top three feed cities by 2017 seasonal difference, with their 2016 ranks."""
    return seasons.get_top_cities(_compute_feed_totals(Dataset(spark, folder)))


def sort_by_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the feed's 2016 and 2017 city-years in a single global order by seasonal difference."""
    return seasons.rank_overall(
        seasons.compute_seasonal_differences(
            _compute_feed_totals(Dataset(spark, folder))
        )
    )


def ranked_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the full ranking into one ordered list per nation and year."""
    return seasons.collect_ranked_lists(rank_in_nation(spark, folder))


def previous_year_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each feed city's national rank in 2016 and 2017, including cities ranked in only one year."""
    places_gained = (col("previous_rank") - col("rank")).alias("places_gained")
    comparison_df = seasons.compare_years(rank_in_nation(spark, folder))
    return comparison_df.select(
        "city", "nation", "rank", "previous_rank", places_gained
    )


def ranking_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Assess which leads in the feed's rankings exceed random weather variation."""
    dataset = Dataset(spark, folder)
    midday_df = seasons.filter_midday_readings(
        dataset.feed(), dataset.national_clock(), years=SeasonRule().years
    )
    return seasons.compute_ranking_confidence(midday_df)


def clear_spring_seasonal_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare seasonal differences between archive cities with and without a clear spring."""
    dataset = Dataset(spark, folder)
    clock = dataset.clock()
    descriptions_df = dataset.description_files().placed_by(clock.cities).descriptions()
    spring_counts_df = clear_sky.count_days_per_year(
        clear_sky.summarise_observed_days(descriptions_df, clock)
    )
    return seasons.compare_by_clear_spring(
        _compute_archive_differences(dataset, clock), spring_counts_df
    )


def _compute_feed_totals(
    dataset: Dataset, years: Sequence[int] = SeasonRule().years
) -> DataFrame:
    """Compute the feed's seasonal totals, joining only time zones before aggregation and nations after it."""
    clock = dataset.national_clock()
    totals_df = seasons.seasonal_totals(
        seasons.filter_midday_readings(dataset.feed(), clock, years=years).drop(
            "nation"
        )
    )
    return clock.cities.attach(totals_df, n_facts=lit(1)).select(
        "city", "year", "nation", *seasons.TOTAL_COLUMNS
    )


def _compute_archive_differences(dataset: Dataset, clock: LocalClock) -> DataFrame:
    midday_df = seasons.filter_midday_readings(
        dataset.temperature_files().placed_by(clock.cities).temperatures(), clock
    )
    return seasons.compute_seasonal_differences(seasons.seasonal_totals(midday_df))
