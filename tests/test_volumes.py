"""Check shuffle, sort and scheduling costs of jobs over all readings, using Spark's event log."""

import json
import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from stationlens.plans import get_query_catalogue, models
from stationlens.plans.sql import list_sql_queries, get_query_sql
from stationlens.session import GROUP_ROWS_KEY
from tests.support import (
    assert_table_equal,
    make_timestamp,
    make_line_rows,
    make_reading,
    run_sql,
    settings,
    write_tables,
)
from tests.test_passes import task_metrics

CITIES = [f"C{number}" for number in range(20)]
TIMES = [make_timestamp("2016-06-01", hours=6 * step) for step in range(2000)]
N_READINGS = len(CITIES) * len(TIMES)


class ExecutionMetrics(NamedTuple):
    shuffled_records: int
    most_tasks: int
    plans: str


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> str:
    """Write tables for synthetic stations with four readings a day in the feed and both archives."""

    def make_temperature_kelvin(station: int, step: int) -> float:
        return 270.0 + (7 * station + step) % 23

    def make_archive_lines(cell_fn: Callable[[int, int], object]) -> list[tuple]:
        data_rows = [
            [time, *(cell_fn(station, step) for station in range(len(CITIES)))]
            for step, time in enumerate(TIMES)
        ]
        return make_line_rows(
            {
                "all.csv": [
                    ",".join(map(str, fields))
                    for fields in [["t", *CITIES], *data_rows]
                ]
            }
        )

    return write_tables(
        tmp_path_factory.mktemp("network"),
        readings=[
            make_reading(
                city,
                time,
                make_temperature_kelvin(station, step + 1) if step % 11 else None,
                station=station,
            )
            for step, time in enumerate(TIMES)
            for station, city in enumerate(CITIES)
        ],
        temperature_lines=make_archive_lines(make_temperature_kelvin),
        description_lines=make_archive_lines(
            lambda station, step: ["fog", "rain"][(station + step) % 2]
        ),
        city_attributes=[
            (number, city, 0.0, float(number)) for number, city in enumerate(CITIES)
        ],
        zone_anchors=[(1, "UTC", 0.0, 0.0)],
        known_nations=[(city, "Avalon") for city in CITIES],
    )


@pytest.fixture
def work_of(spark, network, tmp_path) -> Callable[..., ExecutionMetrics]:
    """Return a function that runs a query across multiple tasks and collects its execution metrics.

    The result is checked against the query's SQL equivalent, if it has one.
    """

    def run_query(query_name: str, tables_dir: str = network) -> ExecutionMetrics:
        with settings(spark, {GROUP_ROWS_KEY: 3000}), task_metrics(
            spark, tmp_path
        ) as tasks:
            get_query_catalogue()[query_name](spark, tables_dir).write.parquet(
                f"{tmp_path}/result"
            )
        if query_name in list_sql_queries():
            assert_table_equal(
                spark.read.parquet(f"{tmp_path}/result"),
                run_sql(tables_dir, get_query_sql(query_name)),
            )
        events = [
            json.loads(line) for line in (tmp_path / "events").read_text().splitlines()
        ]
        return ExecutionMetrics(
            sum(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
                for task in tasks
            ),
            max(
                event["Stage Info"]["Number of Tasks"]
                for event in events
                if "Stage Info" in event
            ),
            "\n".join(event.get("physicalPlanDescription", "") for event in events),
        )

    return run_query


def test_replay_file_listing_avoids_one_task_per_file(spark, work_of, tmp_path_factory):
    baseline_task_count = max(spark.sparkContext.defaultParallelism, 16)
    files = {
        f"{number}.csv": ["t,C0", "2017-03-01 00:00:00,fog"]
        for number in range(12 * baseline_task_count)
    }
    tables_dir = write_tables(
        tmp_path_factory.mktemp("many-files"), description_lines=make_line_rows(files)
    )
    assert (
        work_of("stream_wide_file_ingest", tables_dir).most_tasks
        <= 2 * baseline_task_count
    )


def test_imputation_does_not_shuffle_individual_readings(work_of):
    assert work_of("impute_temperatures").shuffled_records < N_READINGS / 10


def test_imputed_series_timestamps_compress_well(spark, network, tmp_path):
    models.impute_temperatures(spark, network, str(tmp_path))
    file_metadata = [
        pq.read_metadata(path).to_dict() for path in tmp_path.glob("series/*/*.parquet")
    ]
    column_chunks = [
        chunk
        for metadata in file_metadata
        for row_group in metadata["row_groups"]
        for chunk in row_group["columns"]
    ]
    timestamp_chunks = [
        chunk for chunk in column_chunks if chunk["path_in_schema"] == "observed_at"
    ]
    assert sum(chunk["num_values"] for chunk in timestamp_chunks) == N_READINGS
    assert (
        sum(chunk["total_compressed_size"] for chunk in timestamp_chunks)
        < N_READINGS / 10
    )


def test_archive_join_does_not_shuffle_individual_cells(work_of):
    assert work_of("temperature_by_condition").shuffled_records < N_READINGS / 3


def test_rolling_temperature_does_not_shuffle_individual_readings(work_of):
    assert work_of("rolling_temperature").shuffled_records < N_READINGS / 10


def test_stream_deduplication_does_not_shuffle_individual_messages(work_of):
    assert work_of("stream_dedup_readings").shuffled_records < N_READINGS / 10


def test_upsert_does_not_shuffle_individual_readings(work_of):
    assert work_of("readings_upsert").shuffled_records < N_READINGS / 10


def test_days_are_not_shuffled_once_per_neighbour(work_of):
    n_city_days = N_READINGS / 4
    assert work_of("neighbour_temperature_check").shuffled_records < 1.5 * n_city_days


def test_homogenized_ranking_shuffles_weeks_rather_than_readings(work_of):
    assert work_of("homogenized_seasonal_ranking").shuffled_records < N_READINGS


def test_break_detection_shuffles_weeks_rather_than_readings(work_of):
    assert work_of("station_break_detection").shuffled_records < N_READINGS


def test_reconciliation_does_not_shuffle_individual_readings(work_of):
    assert work_of("archive_feed_reconciliation").shuffled_records < N_READINGS / 3
