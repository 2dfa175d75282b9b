"""Individual steps of the two analyses, for tracing a reading or debugging why it was filtered out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationlens.functions import parsing, weather
from stationlens.operators.clear_sky import is_clear
from stationlens.plans.dataset import Dataset
from stationlens.rules import SeasonRule
from stationlens.sources.wide_files import LOCATION_COLUMNS


def drop_header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop header rows, including repeated headers, from the description archive."""
    body_df = Dataset(spark, folder).description_files().body()
    return body_df.filter(~col("fault").eqNullSafe("repeated_header")).select(
        "file_name", "line_no", "line"
    )


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Split each line of the temperature archive on commas."""
    fields = parsing.split_fields(col("line")).alias("fields")
    return (
        Dataset(spark, folder)
        .table("temperature_lines")
        .select("file_name", "line_no", fields)
    )


def parse_utc_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed timestamp and any validation error for each temperature line after the header."""
    return (
        Dataset(spark, folder)
        .temperature_files()
        .body()
        .select("file_name", "line_no", "observed_at", "fault")
    )


def unpivot_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the temperature archive to one row per cell, including empty cells."""
    return Dataset(spark, folder).temperature_files().cells()


def drop_empty_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the description archive, dropping cells with an empty value or column name."""
    return Dataset(spark, folder).description_files().descriptions()


def parse_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each archive temperature as a number, with a rejection reason for invalid readings."""
    checked_df = Dataset(spark, folder).temperature_files().checked_temperatures()
    return checked_df.select(*LOCATION_COLUMNS, "raw", "temperature", "reason")


def filter_valid_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed rows whose temperature is within the valid range."""
    return Dataset(spark, folder).feed().filter(weather.has_valid_temperature())


def filter_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed rows that exactly match the clear-sky condition."""
    return Dataset(spark, folder).feed().filter(is_clear())


def to_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return UTC and local timestamps for the feed rows that can be converted to local time."""
    return _read_localized_feed(spark, folder).select(
        "reading_id", "city", "observed_at", "time_zone", "ts_local"
    )


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the local year, month, day and hour of the feed rows."""
    calendar_cols = weather.calendar_parts()
    return (
        _read_localized_feed(spark, folder)
        .withColumns(calendar_cols)
        .select("reading_id", "city", *calendar_cols)
    )


def filter_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed rows in the local months and years used by the seasonal ranking."""
    dataset = Dataset(spark, folder)
    rule = SeasonRule()
    return (
        dataset.clock()
        .localize(dataset.feed(), rule.months, rule.years)
        .select("reading_id", "city", "ts_local")
    )


def filter_local_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed rows observed from 12:00:00 to 15:59:59 local time."""
    return (
        _read_localized_feed(spark, folder)
        .filter(weather.is_midday())
        .select("reading_id", "city", "ts_local")
    )


def label_season(spark: SparkSession, folder: str) -> DataFrame:
    """Label each feed row with its season, if any."""
    return _read_localized_feed(spark, folder).select(
        "reading_id", "city", "ts_local", weather.season().alias("season")
    )


def _read_localized_feed(spark: SparkSession, folder: str) -> DataFrame:
    dataset = Dataset(spark, folder)
    return dataset.clock().localize(dataset.feed())
