"""Input tables and their schemas. Timestamps are in UTC, temperatures in kelvin and coordinates in degrees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from stationlens.sources.coordinate_files import (
    get_anchor_entries,
    get_attribute_entries,
    parse_anchors,
    parse_attributes,
)
from stationlens.sources.text import read_lines

_LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "readings": (
        "reading_id bigint, station_id bigint, city string, observed_at timestamp_ntz, temperature double, "
        "description string, received_at timestamp_ntz"
    ),
    "temperature_lines": _LINES_SCHEMA,
    "description_lines": _LINES_SCHEMA,
    "attribute_lines": _LINES_SCHEMA,
    "city_attributes": "entry_no bigint, city string, lat double, lon double",
    "zone_anchors": "anchor_no bigint, time_zone string, lat double, lon double",
    "known_nations": "city string, nation string",
    "gazetteer": "place_id bigint, place_name string, nation string, lat double, lon double",
    "geocoder_responses": "response_id bigint, city string, fetched_at timestamp_ntz, xml string",
}


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a table in :data:`SCHEMAS` from Parquet if the path ends in ``.parquet``, otherwise from text files.

    The ``*_lines`` tables represent raw files, and the two coordinate tables have their own formats. Any other table
    is CSV with a header and its columns in schema order.
    """
    reader = spark.read.schema(SCHEMAS[name])
    if path.rstrip("/").endswith(".parquet"):
        return reader.parquet(path)
    if SCHEMAS[name] == _LINES_SCHEMA:
        return read_lines(spark, path)
    if name == "city_attributes":
        return get_attribute_entries(parse_attributes(read_lines(spark, path)))
    if name == "zone_anchors":
        return get_anchor_entries(parse_anchors(read_lines(spark, path)))
    return reader.csv(path, header=True, escape='"', mode="FAILFAST")


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` based on file position to distinguish duplicate rows. Call this directly after reading."""
    if "row_index" not in df.select("_metadata.*").columns:
        return df.withColumn("row_id", monotonically_increasing_id())
    return df.withColumn(
        "row_id", xxhash64(df.columns[0], "_metadata.file_name", "_metadata.row_index")
    )
