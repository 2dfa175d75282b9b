"""Tests for batch job idempotency, failure recovery and quarantining. Corrupt lines and documents are synthetic."""

import gzip
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from stationlens.jobs import analyses, cities, feed
from stationlens.jobs.faults import InputError
from stationlens.operators.geography import with_country
from stationlens.sources.outputs import Outputs
from stationlens.sources.wide_files import WideFiles
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    clock,
    make_df,
    make_line_rows,
    make_reading,
)

NOON = "2017-07-01 12:00:00"


@contextmanager
def stopped_before_publishing():
    with patch.object(Outputs, "_publish", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield


def geocoder_response(*places: str) -> str:
    return (
        "<geonames>"
        + "".join(f"<geoname>{place}</geoname>" for place in places)
        + "</geonames>"
    )


def country_xml(name: str) -> str:
    return f"<countryName>{name}</countryName>"


def test_upsert_handles_out_of_order_replayed_and_interrupted_batches(spark, tmp_path):
    original = make_reading("A", NOON)
    missing_timestamp = make_reading("A", None)
    correction = make_reading(None, NOON, None, None, delay_hours=30)
    tied_lower_id = make_reading("A", "2017-08-01", 281.0)
    tied_higher_id = make_reading("A", "2017-08-01", 282.0)

    def upsert(*batch) -> Outputs:
        return feed.upsert_readings(make_df(spark, "readings", batch), str(tmp_path))

    july_partitions = upsert(correction, missing_timestamp, missing_timestamp).folders(
        "readings"
    )
    with stopped_before_publishing():
        upsert(tied_higher_id)
    assert_rows_equal(Outputs(spark, str(tmp_path)).read("readings"), [correction])
    assert set(july_partitions) < set(
        upsert(tied_higher_id, missing_timestamp).folders("readings")
    )
    outputs = upsert(original, tied_lower_id, tied_higher_id)
    assert_rows_equal(outputs.read("readings"), [correction, tied_higher_id])
    assert_rows_equal(outputs.read("quarantine"), [missing_timestamp])
    with pytest.raises(ValueError, match="partition_days=1, not 7"):
        feed.upsert_readings(
            make_df(spark, "readings", [original]), str(tmp_path), partition_days=7
        )


def test_seasonal_totals_refresh_is_idempotent(spark, tmp_path):
    utc_clock = clock(spark, "A")

    def refresh(batch_name: str, *batch) -> Outputs:
        return feed.refresh_seasonal_totals(
            make_df(spark, "readings", batch), batch_name, utc_clock, str(tmp_path)
        )

    refresh(
        "monday",
        make_reading("A", NOON, 300.0),
        make_reading("A", "2016-01-01 12:00", 270.0),
    )
    with stopped_before_publishing():
        refresh("tuesday", make_reading("A", NOON, 301.0))
    refresh("tuesday", make_reading("A", NOON, 301.0))
    totals = refresh("tuesday", make_reading("A", NOON, 301.0)).read("totals")
    assert_rows_equal(
        totals,
        [
            ("A", 2017, "Avalon", 601.0, 2, 0.0, 0),
            ("A", 2016, "Avalon", 0.0, 0, 270.0, 1),
        ],
    )


@pytest.mark.parametrize("buckets", [1, 1024])
def test_restatement_writes_only_cities_with_changed_time_zones(
    spark, tmp_path, buckets
):
    def restate(**zones: str) -> Outputs:
        return feed.restate_local_times(
            make_df(spark, "city string, time_zone string", list(zones.items())),
            path,
            buckets,
        )

    path = str(tmp_path)
    columns = ["city", "restated", "old_local", "ts_local"]
    readings = make_df(
        spark,
        "readings",
        [make_reading(city, NOON) for city in ("Moved", "New", "Same", "Twice", None)],
    )
    base_folders = feed.write_local_times(
        readings, clock(spark, "Moved", "Same"), path, buckets
    ).folders("base")
    restate(Moved="Japan", New="Japan", Same="UTC", Twice="Japan")
    outputs = restate(Moved="Japan", Twice="Asia/Dubai")

    expected = [
        ("Moved", True, make_timestamp(NOON), make_timestamp(NOON, hours=9)),
        ("New", True, None, make_timestamp(NOON, hours=9)),
        ("Twice", True, make_timestamp(NOON, hours=9), make_timestamp(NOON, hours=4)),
        ("Same", False, None, make_timestamp(NOON)),
        (None, False, None, None),
    ]
    assert outputs.folders("base") == base_folders
    assert_rows_equal(outputs.read("overlay").select(*columns), expected[:3])
    assert_rows_equal(feed.read_local_times(outputs).select(*columns), expected)
    compacted = feed.compact_local_times(spark, path, buckets)
    assert compacted.folders("overlay") == []
    assert_rows_equal(feed.read_local_times(compacted).select(*columns), expected)


def test_reports_reasons_for_cities_excluded_from_ranking(spark, tmp_path):
    lines = [
        "t,Known,Stateless,Unplaced",
        f"{NOON},300,300,300",
        "2017-01-01 12:00:00,270,,270",
    ]
    inputs = (
        WideFiles(make_df(spark, "temperature_lines", make_line_rows({"f": lines}))),
        make_df(
            spark,
            "city_attributes",
            [(1, "Known", 0.0, 0.0), (2, "Stateless", 0.0, 0.0)],
        ),
        make_df(spark, "zone_anchors", [(1, "UTC", 0.0, 0.0)]),
        make_df(spark, "known_nations", [("Known", "X"), ("Unplaced", "X")]),
        make_df(spark, "gazetteer", []),
    )
    outputs = analyses.explain_exclusions(*inputs, str(tmp_path))
    excluded = (
        outputs.read("left_out")
        .filter("year = 2017")
        .select("city", "summer_count", "reasons")
    )
    assert_rows_equal(
        excluded,
        [
            ("Stateless", 1, ["no_nation", "no_winter"]),
            ("Unplaced", None, ["no_position"]),
        ],
    )
    assert_rows_equal(outputs.read("lookup_misses"), [("Stateless", True, None)])
    with pytest.raises(InputError, match="Stateless"):
        analyses.explain_exclusions(*inputs, str(tmp_path), strict=True)


def test_city_table_reports_missing_coordinates_or_fails_in_strict_mode(
    spark, tmp_path
):
    inputs = (
        make_df(spark, "city string", [("A",), ("A",), ("Cedar",), ("",), (None,)]),
        make_df(spark, "city_attributes", [(1, "A", 1.0, 2.0)]),
        make_df(spark, "zone_anchors", [(1, "UTC", 0.0, 0.0)]),
        make_df(spark, "known_nations", [("Cedar", "X")]),
        make_df(spark, "gazetteer", []),
    )
    outputs = cities.build_city_table(*inputs, str(tmp_path))
    expected = [
        ("A", 1.0, 2.0, "UTC", None, None),
        ("Cedar", None, None, None, "X", "lookup"),
    ]
    assert_rows_equal(outputs.read("cities"), expected)
    assert_rows_equal(outputs.read("unplaced"), [("Cedar",)])
    with pytest.raises(InputError, match="Cedar"):
        cities.build_city_table(*inputs, str(tmp_path), strict=True)


def test_merge_positions_is_idempotent(spark, tmp_path):
    attributes = make_df(
        spark, "city_attributes", [(1, "A", 1.0, 1.0), (2, "B", 2.0, 2.0)]
    )
    updates = make_df(
        spark,
        "attribute_lines",
        make_line_rows({"2": ["h", "A,5,5"], "1": ["h", "C,3,3", "A,4,4", "B,x,1"]}),
    )
    for change_types in (["moved", "unchanged", "inserted"], ["unchanged"] * 3):
        outputs = cities.merge_positions(attributes, updates, str(tmp_path))
        assert_rows_equal(
            outputs.read("positions"),
            list(zip("ABC", [5.0, 2.0, 3.0], [5.0, 2.0, 3.0], change_types)),
        )
    assert_rows_equal(
        outputs.read("quarantine"), [("1", 4, 0, "bad_coordinate", "B,x,1")]
    )


def test_parses_country_only_from_well_formed_responses(spark):
    cases = [
        (
            '<?xml version="1.0" encoding="ISO-8859-1"?>\n'
            + geocoder_response(country_xml("\n Élan\t")),
            "Élan",
            "ok",
        ),
        (
            geocoder_response(
                country_xml("A &amp; &#66;") + country_xml("Second"),
                country_xml("Later"),
            ),
            "A & B",
            "ok",
        ),
        (geocoder_response(country_xml("<![CDATA[<C>]]> ")), "<C> ", "ok"),
        (
            geocoder_response(country_xml("A")).replace(
                "<geonames>", '<geonames xmlns="urn:example">'
            ),
            "A",
            "ok",
        ),
        (geocoder_response("<name>x</name>", country_xml("Later")), None, "no_country"),
        (
            geocoder_response(f"<wrapped>{country_xml('Deep')}</wrapped>"),
            None,
            "no_country",
        ),
        (geocoder_response(country_xml("  ")), None, "no_country"),
        (geocoder_response(), None, "no_country"),
        (
            geocoder_response(country_xml("A")).replace("geonames", "html"),
            None,
            "no_country",
        ),
        (geocoder_response(country_xml("A"))[:-3], None, "malformed"),
        (geocoder_response(country_xml("A")) + "<more/>", None, "malformed"),
        (geocoder_response(country_xml("A & B")), None, "malformed"),
        ("", None, "malformed"),
        (None, None, "malformed"),
    ]
    assert_rows_equal(
        with_country(make_df(spark, "xml string", [case[:1] for case in cases])), cases
    )


def test_backfill_uses_latest_valid_response_and_never_overwrites(spark, tmp_path):
    known_nations = make_df(spark, "known_nations", [("Known", "Old")])
    responses = [
        (1, "Known", make_timestamp(NOON), geocoder_response(country_xml("New"))),
        (
            9,
            "A",
            make_timestamp(NOON, days=-1),
            geocoder_response(country_xml("Earlier")),
        ),
        (2, "A", make_timestamp(NOON), geocoder_response(country_xml("Tied"))),
        (3, "A", make_timestamp(NOON), geocoder_response(country_xml("Winner"))),
        (4, "A", make_timestamp(NOON, days=1), "<geonames>"),
        (5, "B", make_timestamp(NOON), geocoder_response()),
    ]
    for new_responses in (
        [],
        [
            (
                6,
                "A",
                make_timestamp(NOON, days=2),
                geocoder_response(country_xml("Too late")),
            )
        ],
    ):
        responses_df = make_df(spark, "geocoder_responses", responses + new_responses)
        outputs = cities.backfill_nation_lookup(
            known_nations, responses_df, str(tmp_path)
        )
        assert_rows_equal(
            outputs.read("lookup"),
            [("Known", "Old", "lookup", None), ("A", "Winner", "geocoder", 3)],
        )
