"""Data quality queries for missing, invalid and inconsistent readings."""

from pyspark.sql import DataFrame, SparkSession

from stationlens.operators import neighbours, quality, repairs
from stationlens.operators.copied_series import find_duplicate_series
from stationlens.plans.dataset import Dataset


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each station's redeliveries, corrections, missing and invalid values, and late messages."""
    return quality.profile_feed(Dataset(spark, folder).feed())


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find outages relative to each station's usual reporting interval."""
    return quality.find_reporting_gaps(Dataset(spark, folder).feed())


def temperature_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect in-range readings that spike from both the previous and next reading, using an 8 kelvin threshold."""
    return quality.detect_spikes(Dataset(spark, folder).feed())


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Detect runs of six or more identical temperatures from a station."""
    return quality.detect_flatlines(Dataset(spark, folder).feed())


def neighbour_temperature_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each city's daily mean with its neighbours' to detect faulty sensors and wrong coordinates."""
    dataset = Dataset(spark, folder)
    return neighbours.compare_with_neighbours(dataset.feed(), dataset.positions())


def archive_hour_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute description archive coverage per city and month to distinguish missing data from bad weather."""
    dataset = Dataset(spark, folder)
    clock = dataset.clock()
    return quality.compute_hour_coverage(
        dataset.description_files().placed_by(clock.cities).readings(), clock
    )


def archive_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the temperature archive with the feed, reporting unmatched readings and differences per city."""
    dataset = Dataset(spark, folder)
    return quality.reconcile_sources(
        dataset.temperature_files().temperatures(), dataset.feed()
    )


def recover_temperature_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Propose Celsius, decimal point or unit removal fixes for rejected cells and check them against nearby days."""
    return repairs.propose_repairs(
        Dataset(spark, folder).temperature_files().checked_temperatures()
    )


def copied_series_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Find archive city pairs with duplicate temperature series in a month, e.g. one sensor under two names."""
    return find_duplicate_series(
        Dataset(spark, folder).temperature_files().temperatures()
    )
