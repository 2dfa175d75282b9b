"""Tests for interpolating missing data and repairing malformed values. The malformed cells are synthetic."""

from stationlens.operators.neighbours import interpolate_monthly_means
from stationlens.operators.repairs import propose_repairs
from stationlens.sources.wide_files import WideFiles
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    make_df,
    make_line_rows,
    make_reading,
)


def test_full_day_of_celsius_values_is_repaired_using_adjacent_days(spark):
    hourly_lines = [
        f"{make_timestamp('2017-03-01', hours=hour)},{'7.5' if 24 <= hour < 48 else 281},"
        for hour in range(72)
    ]
    lines = [
        "t,A,Alone",
        *hourly_lines,
        "2017-03-03 12:30:00,80,281.2K",
        "2017-03-03 12:45:00,-9999,N/A",
    ]
    cells = WideFiles(
        make_df(spark, "temperature_lines", make_line_rows({"f": lines}))
    ).checked_temperatures()
    assert_rows_equal(
        propose_repairs(cells)
        .groupBy("city", "repair", "temperature", "status")
        .count(),
        [
            ("A", "celsius", 280.65, "confirmed", 24),
            ("A", "celsius", 353.15, "contradicted", 1),
            ("Alone", "unit_suffix", 281.2, "unconfirmed", 1),
        ],
    )


def test_interpolation_uses_farther_cities_when_five_nearest_have_no_data(spark):
    nearest_cities = [f"Near {index}" for index in range(5)]
    positions = [
        ("Silent", 0.0, 0.0),
        *[(city, 0.0, 1.0) for city in nearest_cities],
        ("Far", 0.0, 10.0),
        ("Farther", 20.0, 0.0),
    ]
    readings = [make_reading(city, "2017-01-10", 270.0) for city in nearest_cities] + [
        make_reading("Far", "2017-01-10", 200.0)
    ]
    readings += [
        make_reading("Far", "2017-02-10", 280.0),
        make_reading("Farther", "2017-02-10", 290.0),
    ]
    result = interpolate_monthly_means(
        make_df(spark, "readings", readings),
        make_df(spark, "city string, lat double, lon double", positions),
    )
    assert_rows_equal(
        result,
        [("Silent", 2017, 1, 270.0, 5, 1.0), ("Silent", 2017, 2, 282.0, 2, 10.0)],
    )
