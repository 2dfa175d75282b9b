"""Tests for converting UTC timestamps to local time."""

import pytest
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count_if,
    explode,
    lit,
    sequence,
)

from stationlens.functions.clock import from_epoch_hours
from stationlens.functions.zones import zone_ids
from stationlens.operators.local_time import PRECOMPUTED_YEARS, LocalClock
from tests.support import assert_rows_equal, make_timestamp, clock, make_df

TIMES_SCHEMA = "city string, observed_at timestamp_ntz"


def test_daylight_saving_skips_and_repeats_an_hour(spark):
    expected = {
        "2017-03-12 06:59:59": "2017-03-12 01:59:59",
        "2017-03-12 07:00": "2017-03-12 03:00",
        "2017-11-05 05:00": "2017-11-05 01:00",
        "2017-11-05 06:00": "2017-11-05 01:00",
        "2017-01-01 03:00": "2016-12-31 22:00",
        "1980-07-01 12:00": "1980-07-01 08:00",
    }
    readings = make_df(
        spark, TIMES_SCHEMA, [("A", make_timestamp(utc)) for utc in expected]
    )
    localized = clock(spark, "A", zone="America/New_York").localize(readings)
    assert_rows_equal(
        localized.select("observed_at", "ts_local"),
        [
            (make_timestamp(utc), make_timestamp(local))
            for utc, local in expected.items()
        ],
    )


def test_unknown_zone_defaults_to_utc_and_unknown_city_has_no_local_time(spark):
    noon = make_timestamp("2017-07-01 12:00")
    readings = make_df(
        spark, TIMES_SCHEMA, [("A", noon), ("A", None), ("B", noon), (None, noon)]
    )
    unknown_zone_clock = clock(spark, "A", zone="Nope/Zone")
    assert_rows_equal(
        unknown_zone_clock.localize(readings).select("city", "ts_local"), [("A", noon)]
    )
    annotated = unknown_zone_clock.annotate(readings).select("city", "ts_local")
    assert_rows_equal(annotated, [("A", noon), ("A", None), ("B", None), (None, None)])


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_month_and_year_filters_use_local_dates(spark, zone):
    readings = make_df(
        spark,
        TIMES_SCHEMA,
        [("A", make_timestamp("2016-12-25", hours=hour)) for hour in range(24 * 380)],
    )
    assert (
        clock(spark, "A", zone=zone)
        .localize(readings, months=[1, 12], years=[2017])
        .count()
        == 2 * 31 * 24
    )


def test_weekly_offsets_match_direct_conversion_in_every_zone(spark):
    zones = make_df(
        spark, "city string, time_zone string", [(zone, zone) for zone in zone_ids()]
    )
    start_hour, end_hour = (
        lit((year - 1970) * 8766)
        for year in (PRECOMPUTED_YEARS[0] - 1, PRECOMPUTED_YEARS[1] + 2)
    )
    hours = zones.repartition(8).select(
        "city", explode(sequence(start_hour, end_hour, lit(71))).alias("hour")
    )
    localized = LocalClock(zones).localize(
        hours.withColumn("observed_at", from_epoch_hours(col("hour")))
    )
    is_match = col("ts_local") == convert_timezone(
        lit("UTC"), col("city"), "observed_at"
    )
    assert localized.agg(count_if(is_match)).first()[0] == hours.count()
