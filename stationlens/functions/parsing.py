"""Strict field parsers for text files. Each parser returns null for invalid input."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    find_in_set,
    lit,
    split,
    substring_index,
    when,
)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_NUMBER_PATTERN = r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *"


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split on every separator, without quote handling or trimming. Trailing empty fields are preserved."""
    return split(line, re.escape(separator), -1)


def count_fields(line: Column) -> Column:
    """Count comma-separated fields without splitting the line, by finding the index of an appended sentinel field."""
    return find_in_set(lit("\n"), concat(line, lit(",\n"))) - 1


def parse_utc(text: Column) -> Column:
    """Parse a valid date and time in the exact format ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_leading_utc(line: Column) -> Column:
    """Apply :func:`parse_utc` to the first comma-separated field without splitting the line."""
    return parse_utc(substring_index(line, ",", 1))


def parse_number(text: Column) -> Column:
    """Parse a number with optional sign, decimal point, exponent and space padding. Unlike a cast, rejects ``NaN``."""
    return when(text.rlike(rf"\A{_NUMBER_PATTERN}\z"), text.try_cast("double"))


def has_non_number(line: Column) -> Column:
    """Check whether any comma-separated field after the first is non-empty and non-numeric."""
    return line.rlike(rf",(?!(?:{_NUMBER_PATTERN})?(?:,|\z))")


def parse_coordinate(text: Column) -> Column:
    """Parse a coordinate as a finite number. Latitude and longitude bounds are not validated."""
    number = parse_number(text)
    return when(is_finite(number), number)


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a single-element ``explode`` so that downstream filters do not recompute it."""
    return df.withColumn(name, explode(array(expr)))
