"""Tests for reading and writing text files as numbered lines."""

import gzip

import pytest

from stationlens.plans import get_query_catalogue
from stationlens.sources import coordinate_files
from stationlens.sources.text import read_lines, write_lines
from stationlens.sources.wide_files import WideFiles
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    make_df,
    make_line_rows,
    make_reading,
    settings,
    write_tables,
)

LONG_NAMES = ["Ж" * 299 + suffix for suffix in "юя"]


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path):
    large_file_lines = [
        f"line {line_no}" if line_no % 50 else "" for line_no in range(1, 3000)
    ]
    files = {"2016/a + b%.csv": large_file_lines, "2017/a + b%.csv": ["x", "x"]}
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    files["packed.csv.gz"] = ["one", "two"]

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        assert spark.read.text(str(tmp_path / "2016")).rdd.getNumPartitions() > 10
        lines = read_lines(spark, str(tmp_path))
    assert_rows_equal(
        lines,
        make_line_rows(
            {f"file:{tmp_path / name}": lines for name, lines in files.items()}
        ),
    )


def test_write_read_round_trip_preserves_file_names(spark, tmp_path):
    names = ["plain.csv", "Éa", "éa", "a/b=c %2F~+", "_hidden", "..", "", *LONG_NAMES]
    lines = make_line_rows(
        {
            name: [f" {name} {number} " for number in range(40, 0, -1)] + [""]
            for name in names
        }
    )
    write_lines(
        make_df(spark, "temperature_lines", lines[::-1]).repartition(5),
        str(tmp_path / "out"),
        ["file_name"],
    )
    assert len(list(tmp_path.glob("out/*/*.txt"))) == len(names)
    assert_rows_equal(read_lines(spark, str(tmp_path / "out")), lines)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        ("seasonal_ranking", "nation"),
        ("report_nation_ranking", "nation"),
        ("stream_wide_file_ingest", "file_name"),
    ],
)
def test_queries_preserve_very_long_names(spark, tmp_path, query, column):
    times = ["2017-01-01 12:00:00", "2017-07-01 12:00:00"]
    lines = make_line_rows(
        {
            name: [f"t,{city}", *[f"{time},280" for time in times]]
            for city, name in zip("AB", LONG_NAMES)
        }
    )
    tables_dir = write_tables(
        tmp_path,
        temperature_lines=lines,
        description_lines=lines,
        readings=[make_reading(city, time) for city in "AB" for time in times],
        city_attributes=[(1, "A", 0.0, 0.0), (2, "B", 0.0, 0.0)],
        zone_anchors=[(1, "UTC", 0.0, 0.0)],
        known_nations=list(zip("AB", LONG_NAMES)),
    )
    assert_rows_equal(
        get_query_catalogue()[query](spark, tables_dir).select(column).distinct(),
        [(name,) for name in LONG_NAMES],
    )


def test_detects_repeated_header_with_byte_order_mark(spark, tmp_path):
    (tmp_path / "joined.csv").write_text(
        "\ufefft,A\n2017-01-01 00:00:00,fog\n" * 2, encoding="utf-8"
    )
    faults_df = WideFiles(read_lines(spark, str(tmp_path))).line_faults()
    assert_rows_equal(faults_df.select("line_no", "reason"), [(3, "repeated_header")])


def test_each_wide_file_is_parsed_with_its_own_header(spark):
    # The malformed lines are synthetic test data.
    time_1 = "2017-01-01 01:00:00"
    time_2 = "2017-01-01 02:00:00"
    first_file_lines = [
        "t,A,,St. B",
        f"{time_1},1,2,",
        "t,A,,St. B",
        "",
        f"{time_2},3",
        "noon,4,5,6",
        f"{time_1},,7,8,9",
    ]
    files = WideFiles(
        make_df(
            spark,
            "description_lines",
            make_line_rows(
                {"f": first_file_lines, "g": ["u,St. B,St. B", f"{time_2},x,y"]}
            ),
        )
    )
    assert_rows_equal(
        files.descriptions(),
        [
            ("f", 2, 1, "A", make_timestamp(time_1), "1"),
            ("f", 5, 1, "A", make_timestamp(time_2), "3"),
            ("f", 7, 3, "St. B", make_timestamp(time_1), "8"),
            ("g", 2, 1, "St. B", make_timestamp(time_2), "x"),
            ("g", 2, 2, "St. B", make_timestamp(time_2), "y"),
        ],
    )
    expected_faults = [
        (3, "repeated_header"),
        (4, "blank"),
        (5, "short_line"),
        (6, "bad_time"),
        (7, "long_line"),
    ]
    assert_rows_equal(files.line_faults().select("line_no", "reason"), expected_faults)
    assert_rows_equal(
        files.cities(), [("f", "A", True), ("f", "St. B", True), ("g", "St. B", False)]
    )


def test_anchor_lines_are_validated(spark):
    # The malformed lines are synthetic test data.
    lines = [
        "US/Eastern;1;2",
        "ROC;1.5;-2;extra",
        "Nope/Zone;0;0",
        "PST;0;0",
        "",
        "UTC;north;2",
        "UTC;1",
    ]
    parsed_df = coordinate_files.parse_anchors(
        make_df(spark, "attribute_lines", make_line_rows({"anchors": lines}))
    )
    expected_accepted = [(1, True), (2, True), (3, False), (4, False)]
    assert_rows_equal(
        parsed_df.filter("accepted").select("line_no", "known_zone"), expected_accepted
    )
    assert_rows_equal(
        parsed_df.filter("NOT accepted").select("line_no", "known_zone"),
        [(6, True), (7, True)],
    )
    assert_rows_equal(
        coordinate_files.get_rejected_lines(parsed_df).select("raw"),
        [("UTC;north;2",), ("UTC;1",)],
    )
