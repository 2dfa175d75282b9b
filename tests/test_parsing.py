"""Tests for the field parsers. The malformed values are synthetic."""

import math

import pytest
from pyspark.sql.functions import col

from stationlens.functions import parsing
from stationlens.rules import ClearSkyRule, SeasonRule
from tests.support import make_timestamp, make_df

VALID_NUMBERS = {
    " 280.5 ": 280.5,
    "+281.": 281.0,
    "2.8e2": 280.0,
    "-.5": -0.5,
    "1e999": math.inf,
}
INVALID_NUMBERS = [
    "abc",
    "NaN",
    "Infinity",
    "281.2K",
    "280d",
    "0x10",
    "1e",
    ".",
    "1.2.3",
    "\t280",
    "280\n",
    "２８０",
    " ",
]
INVALID_TIMESTAMPS = [
    "",
    "2017-02-30 00:00:00",
    "2017-2-3 1:00:00",
    "2017-01-01 24:00:00",
    "2017-01-01 00:00:00 UTC",
]


def apply_parser(spark, parser, texts) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", parser(col("text"))).collect())


def test_parse_number_accepts_only_decimal_literals(spark):
    expected = VALID_NUMBERS | dict.fromkeys([*INVALID_NUMBERS, "", None])
    assert apply_parser(spark, parsing.parse_number, expected) == expected


def test_line_validation_matches_cell_validation(spark):
    cells = dict.fromkeys([*VALID_NUMBERS, ""], False) | dict.fromkeys(
        INVALID_NUMBERS, True
    )
    templates = ("time,{}", "time,{},1", "time" + ",1" * 5000 + ",{}")
    expected = {
        template.format(cell): is_invalid
        for cell, is_invalid in cells.items()
        for template in templates
    }
    assert apply_parser(spark, parsing.has_non_number, expected) == expected


def test_timestamps_must_be_valid_and_match_exact_format(spark):
    valid_timestamps = ["2016-02-29 23:59:59", "2017-03-12 02:30:00"]
    expected = {
        text: make_timestamp(text) for text in valid_timestamps
    } | dict.fromkeys([*INVALID_TIMESTAMPS, "2017-01-01 00:00:00é"])
    assert apply_parser(spark, parsing.parse_utc, expected) == expected
    lines = expected | {
        f"{text},280": timestamp for text, timestamp in expected.items()
    }
    assert apply_parser(spark, parsing.parse_leading_utc, lines) == lines


def test_split_preserves_quotes_spaces_and_trailing_fields(spark):
    assert apply_parser(spark, parsing.split_fields, ['"a, b",,', ""]) == {
        '"a, b",,': ['"a', ' b"', "", ""],
        "": [""],
    }
    assert apply_parser(spark, parsing.count_fields, ['"é, b",,', ""]) == {
        '"é, b",,': 4,
        "": 1,
    }


@pytest.mark.parametrize(
    ("rule", "arguments"),
    [
        (ClearSkyRule, {"months": ()}),
        (ClearSkyRule, {"months": (3, 3)}),
        (ClearSkyRule, {"min_days": 32}),
        (ClearSkyRule, {"min_readings": 0}),
        (SeasonRule, {"hours": (15, 12)}),
        (SeasonRule, {"summer_months": (13,)}),
        (SeasonRule, {"previous_year": 2017}),
        (SeasonRule, {"top": 0}),
    ],
)
def test_rules_reject_invalid_arguments(rule, arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        rule(**arguments)
