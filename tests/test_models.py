"""Tests for model accuracy on held-out data and for data leakage."""

import math
import random
from datetime import date

import numpy as np
import pytest

from stationlens.models import breaks, forecasts, imputation, nations
from stationlens.plans import models, seasons
from stationlens.session import BROADCAST_BYTES_KEY
from stationlens.sources.outputs import Outputs
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    clock,
    make_df,
    make_reading,
    rows,
    sample_folder,
    select,
    settings,
    write_tables,
)
from tests.test_passes import task_metrics

POSITIONS_SCHEMA = "city string, lat double, lon double"


@pytest.fixture(scope="module")
def tables() -> str:
    return sample_folder("sf0.01")


def assert_stored_scores(spark, output_dir, *expected) -> None:
    assert_rows_equal(Outputs(spark, str(output_dir)).read("scores"), [expected])


def test_seasonal_curves_match_least_squares_fit(spark, awkward_tables):
    query = """
        SELECT city, list(day - DATE '1970-01-01' ORDER BY day), list(kelvin ORDER BY day)
        FROM (SELECT city, observed_at::DATE AS day, avg(temperature) AS kelvin FROM feed_temperatures GROUP BY ALL)
        GROUP BY city HAVING count(DISTINCT month(day)) = 12
    """
    expected = []
    for city, days, kelvin in select(awkward_tables, query):
        angle = 2 * np.pi * np.array(days) / 365.25
        (intercept, a, b), (rss,), *_ = np.linalg.lstsq(
            np.c_[np.ones(len(days)), np.cos(angle), np.sin(angle)], kelvin
        )
        expected.append(
            (city, len(days), intercept, math.hypot(a, b), math.sqrt(rss / len(days)))
        )
    assert_rows_equal(models.seasonal_curve_fit(spark, awkward_tables), expected)


def test_clustering_beats_annual_mean_baseline_and_is_deterministic(spark, tables):
    query = """
        SELECT city, list(kelvin ORDER BY month)
        FROM (SELECT city, month(observed_at) AS month, avg(temperature) AS kelvin FROM feed_temperatures GROUP BY ALL)
        GROUP BY city HAVING count(*) = 12
    """
    cities, profiles = map(np.array, zip(*select(tables, query)))
    actual = rows(models.climate_clusters(spark, tables))
    names, means, clusters = map(np.array, zip(*actual))

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            ((profiles[labels == n] - profiles[labels == n].mean(axis=0)) ** 2).sum()
            for n in set(labels)
        )

    assert list(names) == list(cities) and means == pytest.approx(profiles.mean(axis=1))
    assert set(clusters) == {0, 1, 2, 3}
    assert compute_inertia(clusters) < compute_inertia(
        means.argsort(kind="stable").argsort() * 4 // len(means)
    )
    assert_rows_equal(models.climate_clusters(spark, tables), actual)


def test_temperature_forecast_beats_persistence_baseline(spark, tables, tmp_path):
    query = """
        WITH days AS (
            SELECT city, ts_local::DATE AS day, avg(temperature) AS kelvin
            FROM local_temperatures WHERE hour(ts_local) BETWEEN 12 AND 15 GROUP BY ALL
        )
        SELECT a.city, a.day, b.kelvin AS previous, a.kelvin
        FROM days a JOIN days b ON a.city = b.city AND a.day = b.day + 1 WHERE year(a.day) = 2017
    """
    predictions_df = models.next_day_temperature_forecast(spark, tables, str(tmp_path))
    assert_rows_equal(predictions_df.drop("predicted"), select(tables, query))
    previous, actual, predicted = np.array([row[2:] for row in rows(predictions_df)]).T
    rmse_scores = [
        np.sqrt(np.mean((forecast - actual) ** 2)) for forecast in (predicted, previous)
    ]
    assert rmse_scores[0] < rmse_scores[1]
    assert_stored_scores(spark, tmp_path, len(actual), *rmse_scores)


def test_clear_day_forecast_beats_base_rate(spark, tables, tmp_path):
    query = """
        SELECT a.city, a.local_date, a.n_clear >= 18 FROM archive_days a
        JOIN archive_days b ON a.city = b.city AND a.local_date = b.local_date + 1 WHERE least(a.n, b.n) >= 18
    """
    examples = select(tables, query)
    predictions_df = models.clear_day_forecast(spark, tables, str(tmp_path))
    assert_rows_equal(
        predictions_df.drop("probability"),
        [row for row in examples if row[1].year == 2017],
    )
    outcome, probability = np.array([row[2:] for row in rows(predictions_df)]).T
    base_rate = np.mean([is_clear for _, day, is_clear in examples if day.year < 2017])
    assert 0 <= probability.min() and probability.max() <= 1
    model_brier, baseline_brier = (
        np.mean((forecast - outcome) ** 2) for forecast in (probability, base_rate)
    )
    assert model_brier <= 0.85 * baseline_brier
    assert_stored_scores(spark, tmp_path, len(outcome), model_brier, baseline_brier)


@pytest.mark.parametrize(
    ("forecast", "answer"),
    [
        (forecasts.forecast_midday_temperature, "predicted"),
        (forecasts.forecast_clear_days, "probability"),
    ],
)
def test_forecast_does_not_leak_same_day_or_future_data(spark, forecast, answer):
    def predict(future_seed: int):
        readings = []
        for hour in range(24 * 60):
            timestamp = make_timestamp("2016-11-20", hours=hour)
            rng = random.Random(
                f"{hour // 30} {future_seed if timestamp >= make_timestamp('2017-01-10') else ''}"
            )
            readings.append(
                make_reading(
                    "A",
                    timestamp,
                    rng.uniform(270, 290),
                    rng.choice(["sky is clear", "fog"]),
                )
            )
        predictions_df = forecast(
            make_df(spark, "readings", readings), clock(spark, "A")
        )
        return predictions_df.filter("local_date <= '2017-01-10'").select(
            "local_date", answer
        )

    expected = rows(predict(1))
    assert len(expected) == 10
    assert_rows_equal(predict(2), expected)


@pytest.mark.parametrize(
    ("start", "chance"), [("2017-01-01", 0.5), ("2016-12-30", 1.0)]
)
def test_forecasts_handle_empty_and_constant_training_data(spark, start, chance):
    readings_df = make_df(
        spark,
        "readings",
        [
            make_reading("A", make_timestamp(start, hours=hour), 280.0, "sky is clear")
            for hour in range(96)
        ],
    )
    utc_clock = clock(spark, "A")
    assert_rows_equal(
        forecasts.forecast_clear_days(readings_df, utc_clock)
        .select("probability")
        .distinct(),
        [(chance,)],
    )
    assert_rows_equal(
        forecasts.forecast_midday_temperature(readings_df, utc_clock)
        .select("predicted")
        .distinct(),
        [(280.0,)],
    )


def test_nation_model_is_comparable_to_nearest_neighbour_baseline(
    spark, tables, tmp_path
):
    query = """
        SELECT p.city, g.nation, arg_min(k.nation, ((p.lat - t.lat) ** 2 + (p.lon - t.lon) ** 2, t.city))
        FROM (positions p ANTI JOIN known_nations USING (city) JOIN nearest_places g USING (city)),
             (positions t JOIN known_nations k USING (city))
        GROUP BY ALL
    """
    baseline = select(tables, query)
    predictions = rows(
        models.nation_from_coordinates_model(spark, tables, str(tmp_path))
    )
    assert [(city, label) for city, _, label in predictions] == [
        row[:2] for row in baseline
    ]
    assert sum(row[1] == row[2] for row in predictions) >= 0.95 * sum(
        row[1] == row[2] for row in baseline
    )
    assert_stored_scores(
        spark,
        tmp_path,
        len(predictions),
        np.mean([row[1] == row[2] for row in predictions]),
    )


def test_nation_model_tolerates_one_wrong_label_and_predicts_null_without_labels(spark):
    cities_df = make_df(
        spark,
        POSITIONS_SCHEMA,
        [("?", 0.0, 0.0), ("wrong", 0.0, 0.1), ("a", 0.2, 0.0), ("b", -0.2, 0.0)],
    )
    labels_df = make_df(
        spark,
        "known_nations",
        [("wrong", "Y"), ("a", "X"), ("b", "X"), ("unplaced", "Z")],
    )
    assert_rows_equal(
        nations.predict_nations(cities_df, labels_df).select(
            "city", "predicted_nation"
        ),
        [("?", "X")],
    )
    assert_rows_equal(
        nations.predict_nations(cities_df, labels_df.limit(0)).select(
            "predicted_nation"
        ),
        [(None,)] * 4,
    )


def test_imputation_beats_forward_fill_baseline(spark, awkward_tables, tmp_path):
    query = """
        SELECT *, lag(measured IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY observed_at)
        FROM (SELECT station_id, observed_at,
                     CASE WHEN temperature BETWEEN 173.15 AND 373.15 THEN temperature END AS measured
              FROM current_readings)
    """
    expected = select(awkward_tables, query)
    actual = rows(models.impute_temperatures(spark, awkward_tables, str(tmp_path)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(173.15 <= estimate <= 373.15 for *_, estimate in actual)
    errors = [
        (abs(estimate - measured), abs(previous - measured))
        for (_, timestamp, measured, previous), (*_, estimate) in zip(expected, actual)
        if timestamp.year >= 2017 and measured and previous
    ]
    model_mae, baseline_mae = np.mean(errors, axis=0)
    assert model_mae <= 0.8 * baseline_mae
    assert_stored_scores(spark, tmp_path, len(errors), model_mae, baseline_mae)


def test_imputation_does_not_leak_target_value(spark):
    def estimate_targets(kelvin: float):
        target_times = {
            1: make_timestamp("2016-12-20 05:00"),
            2: make_timestamp("2016-12-22 00:00"),
            3: make_timestamp("2017-01-01 00:00"),
        }
        readings = [
            make_reading(
                "A",
                timestamp,
                (
                    kelvin
                    if timestamp == target_time
                    else 280 + 5 * math.sin(timestamp.hour / 4)
                ),
                station=station,
            )
            for station, target_time in target_times.items()
            for timestamp in (
                make_timestamp("2016-12-01", hours=hour) for hour in range(24 * 35)
            )
        ]
        estimates = rows(
            imputation.estimate_temperatures(make_df(spark, "readings", readings))
        )
        return [
            estimate
            for station, timestamp, _, estimate, _ in estimates
            if timestamp == target_times[station]
        ]

    assert estimate_targets(350.0) == pytest.approx(estimate_targets(float("nan")))


def test_fill_keeps_measured_values_and_flags_imputed_values(spark):
    kelvin_by_hour = {0: 280.0, 1: -9999.0, 4: 284.0}
    readings = [
        make_reading("A", make_timestamp("2017-01-01", hours=hour), kelvin)
        for hour, kelvin in kelvin_by_hour.items()
    ]
    filled_df = imputation.fill_missing_temperatures(
        imputation.estimate_temperatures(make_df(spark, "readings", readings))
    )
    assert_rows_equal(
        filled_df.select("temperature", "estimated"),
        [(280.0, False), (281.0, True), (284.0, False)],
    )


def test_injected_shifts_are_detected_and_attributed_to_correct_station(spark):
    rng = random.Random(3)
    injected_shifts = [
        (2, date(2016, 9, 1), 3.0),
        (7, date(2016, 6, 2), -2.5),
        (7, date(2017, 5, 4), 4.0),
    ]
    readings = [
        make_reading("Unplaced", "2017-01-01", station=90),
        make_reading("C0", None, station=91),
    ]
    for day in range(730):
        timestamp, regional_anomaly = make_timestamp("2016-01-01", days=day), rng.gauss(
            0, 3
        ) + 5 * (day > 400)
        for station in range(10):
            shift = sum(
                step
                for shifted_station, break_date, step in injected_shifts
                if shifted_station == station and timestamp.date() >= break_date
            )
            kelvin = (
                280
                + station
                + (5 + station) * math.cos(day / 58.13)
                + regional_anomaly
                + shift
                + rng.gauss(0, 1)
            )
            readings.append(
                make_reading(
                    f"C{station}",
                    timestamp,
                    kelvin if rng.random() > 0.05 else None,
                    station=station,
                )
            )
    positions_df = make_df(
        spark,
        POSITIONS_SCHEMA,
        [(f"C{station}", station / 10, 0.0) for station in range(10)],
    )
    readings += [
        make_reading("C9", make_timestamp("2010-01-01", weeks=week), station=92)
        for week in range(20)
    ]

    result = breaks.detect_breaks(make_df(spark, "readings", readings), positions_df)
    detected_shifts = rows(result.breaks.select("station_id", "break_date", "shift"))
    assert detected_shifts == [
        (station, break_date, pytest.approx(step, abs=0.4))
        for station, break_date, step in injected_shifts
    ]
    assert_rows_equal(
        result.unexamined,
        [
            (90, None, "no_position"),
            (91, "C0", "too_short"),
            (92, "C9", "few_neighbours"),
        ],
    )


def test_break_detection_shuffles_weeks_once_per_region_and_is_independent_of_region_size(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(4)
    n_stations = 12
    n_weeks = 100
    readings = [
        make_reading(
            f"C{n}",
            make_timestamp("2016-01-01", weeks=week),
            rng.gauss(280, 0.3) + 3 * (n == 5 and week > 40),
            station=n,
        )
        for week in range(n_weeks)
        for n in range(n_stations)
    ]
    positions_df = make_df(
        spark,
        POSITIONS_SCHEMA,
        [(f"C{n}", n % 3 - 1.0, n // 3 - 2.0) for n in range(n_stations)],
    )
    with task_metrics(spark, tmp_path) as tasks:
        single_region_breaks = rows(
            breaks.detect_breaks(
                make_df(spark, "readings", readings), positions_df
            ).breaks
        )
    assert [row[0] for row in single_region_breaks] == [5]
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 3 * n_stations * n_weeks
    )

    monkeypatch.setattr(breaks, "_STATIONS_PER_REGION", 2)
    with settings(spark, {BROADCAST_BYTES_KEY: 0}):
        assert_rows_equal(
            breaks.detect_breaks(
                make_df(spark, "readings", readings), positions_df
            ).breaks,
            single_region_breaks,
        )


def test_homogenized_ranking_corrects_for_sensor_shift(spark, tmp_path):
    def write_dataset(name: str, shift: float) -> str:
        rng = random.Random(6)
        readings = [
            make_reading("C0", "2017-01-15 12:30", kelvin, station=0)
            for kelvin in (None, 170.0, math.nan)
        ]
        for station in range(6):
            for day in range(730):
                kelvin = (
                    280 - (10 + station / 2) * math.cos(day / 58.13) + rng.gauss(0, 0.3)
                )
                kelvin += shift if station == 0 and day >= 503 else 0
                readings.append(
                    make_reading(
                        f"C{station}",
                        make_timestamp("2016-01-01 12:00", days=day),
                        kelvin,
                        station=station,
                    )
                )
        (tmp_path / name).mkdir()
        return write_tables(
            tmp_path / name,
            readings=readings,
            city_attributes=[
                (station, f"C{station}", station / 10, 0.0) for station in range(6)
            ],
            zone_anchors=[(1, "UTC", 0.0, 0.0)],
            gazetteer=[(1, "Middle", "Avalon", 0.0, 0.0)],
        )

    expected = rows(seasons.top_k_per_nation(spark, write_dataset("true", 0)))
    shifted_dir = write_dataset("distorted", 6)
    assert (
        rows(seasons.top_k_per_nation(spark, shifted_dir))[0][2]
        == "C0"
        != expected[0][2]
    )
    assert rows(models.homogenized_seasonal_ranking(spark, shifted_dir)) == [
        pytest.approx(row) for row in expected
    ]
