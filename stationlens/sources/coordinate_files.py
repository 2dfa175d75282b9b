"""Parsers for city and time zone coordinate files. In both formats, line order breaks ties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, get, lit, nullif, when

from stationlens.functions.parsing import parse_coordinate, split_fields
from stationlens.functions.zones import is_known_zone
from stationlens.operators.numbering import add_row_number
from stationlens.sources.text import build_header_lookup


def parse_attributes(lines_df: DataFrame) -> DataFrame:
    """Parse ``name,latitude,longitude`` by position, skipping empty lines and headers, including repeated ones.

    A line is ``accepted`` if all three fields are valid. Extra fields are ignored.
    """
    with_header_df = build_header_lookup(lines_df).attach(
        lines_df, n_facts=col("n_lines")
    )
    body_df = with_header_df.filter(
        (col("line") != "") & (col("line") != col("header"))
    )
    return _parse_named_points(body_df, ",", "city").withColumn(
        "accepted", _is_complete("city")
    )


def get_attribute_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as city attributes, numbered in order of file name and line number."""
    return _number_accepted_lines(parsed_df, "entry_no").select(
        "entry_no", "city", "lat", "lon"
    )


def parse_anchors(lines_df: DataFrame) -> DataFrame:
    """Parse headerless ``zone;latitude;longitude`` lines and validate their time zone IDs.

    A line is ``accepted`` if it has both coordinates; an unknown ID is kept and treated as UTC.
    """
    points_df = _parse_named_points(
        lines_df.filter(col("line") != ""), ";", "time_zone"
    ).fillna({"time_zone": ""})
    return points_df.withColumns(
        {
            "known_zone": is_known_zone(col("time_zone")),
            "accepted": _is_complete("time_zone"),
        }
    )


def get_anchor_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as a table of time zone anchors."""
    return _number_accepted_lines(parsed_df, "anchor_no").select(
        "anchor_no", "time_zone", "lat", "lon"
    )


def format_anchors(anchors_df: DataFrame) -> DataFrame:
    """Format anchors as file lines, numbered in ``anchor_no`` order."""
    numbered_df = add_row_number(anchors_df, [], [col("anchor_no")], "line_no")
    return numbered_df.select(
        "line_no", concat_ws(";", "time_zone", "lat", "lon").alias("line")
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines of either file format in the quarantine table schema."""
    reason = when(
        col("lat").isNull() | col("lon").isNull(), "bad_coordinate"
    ).otherwise("empty_name")
    return parsed_df.filter(~col("accepted")).select(
        "file_name",
        "line_no",
        lit(0).alias("column_no"),
        reason.alias("reason"),
        col("line").alias("raw"),
    )


def _parse_named_points(
    lines_df: DataFrame, separator: str, name_col: str
) -> DataFrame:
    fields = split_fields(col("line"), separator)
    return lines_df.select(
        "file_name",
        "line_no",
        "line",
        nullif(get(fields, 0), lit("")).alias(name_col),
        parse_coordinate(get(fields, 1)).alias("lat"),
        parse_coordinate(get(fields, 2)).alias("lon"),
    )


def _number_accepted_lines(parsed_df: DataFrame, row_number_col: str) -> DataFrame:
    return add_row_number(
        parsed_df.filter("accepted").drop("line"),
        [],
        [col("file_name"), col("line_no")],
        row_number_col,
    )


def _is_complete(name_col: str) -> Column:
    return col(name_col).isNotNull() & col("lat").isNotNull() & col("lon").isNotNull()
