"""Tests comparing the blockwise time series operators with plain loops over each station's full series."""

import random
from itertools import groupby

import pytest

from stationlens.operators import climate
from tests.support import assert_rows_equal, make_timestamp, make_df, make_reading

SERIES_SCHEMA = "station_id bigint, observed_at timestamp_ntz, temperature double"


@pytest.fixture(scope="module")
def stations() -> list[list[tuple]]:
    """Generate per-station time series with long constant runs, intraday bursts and multi-day gaps."""
    rng, station_series = random.Random(8), []
    for station, length in enumerate([1, 2, 400, 400]):
        hours, kelvin, rows = 0, 280.0, []
        for _ in range(length):
            hours += rng.choice([1, 1, 1, 2, 5, 36, 37, 400])
            kelvin = rng.choice([kelvin] * 4 + [280.0, 281.0, 282.0])
            rows.append((station, make_timestamp("1969-11-01", hours=hours), kelvin))
        station_series.append(rows)
    return station_series


def test_rolling_window_excludes_readings_exactly_24_hours_old(spark):
    start = "2017-03-01 10:00"
    timestamps = [
        make_timestamp(start),
        make_timestamp(start, microseconds=1),
        make_timestamp(start, hours=24),
        make_timestamp(start, hours=48),
    ]
    readings_df = make_df(
        spark,
        "readings",
        [
            make_reading("A", timestamp, 280.0 + i)
            for i, timestamp in enumerate(timestamps)
        ],
    )
    actual_df = climate.compute_rolling_24h_stats(readings_df).select(
        "observed_at", "n", "t_min"
    )
    assert_rows_equal(
        actual_df, list(zip(timestamps, [1, 2, 2, 1], [280.0, 280.0, 281.0, 283.0]))
    )
