"""Tests for the archive jobs' scan counts and shuffle volume, measured from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from stationlens.plans import get_query_catalogue
from stationlens.session import BROADCAST_BYTES_KEY
from tests.support import make_timestamp, make_line_rows, settings, write_tables

N_LINES, N_CITIES = 30_000, 8


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    cities = [f"C{i}" for i in range(N_CITIES)]

    def make_lines(cell: str) -> list[tuple]:
        body = [
            f"{make_timestamp('2017-03-01', minutes=i)}" + f",{cell}" * N_CITIES
            for i in range(N_LINES - 2)
        ]
        # The last line is deliberately malformed.
        return make_line_rows({"all.csv": [",".join(["t", *cities]), *body, "junk"]})

    return write_tables(
        tmp_path_factory.mktemp("archive"),
        temperature_lines=make_lines("280"),
        description_lines=make_lines("sky is clear"),
        city_attributes=[(i, city, 0.0, 0.0) for i, city in enumerate(cities)],
        zone_anchors=[(1, "Japan", 0.0, 0.0)],
        known_nations=[(city, "Avalon") for city in cities],
    )


@contextmanager
def task_metrics(spark, folder: Path) -> Iterator[list[dict]]:
    """Capture metrics for each task run inside the block. The yielded list is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    metrics.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_BYTES_KEY: 0}], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize("name", ["clear_sky_cities", "seasonal_ranking"])
def test_scans_once_for_headers_and_once_for_body_without_shuffling_cells(
    spark, archive, tmp_path, name, limits
):
    with settings(spark, limits), task_metrics(spark, tmp_path) as tasks:
        get_query_catalogue()[name](spark, archive)

    records_read = [task["Input Metrics"]["Records Read"] for task in tasks]
    assert [count for count in records_read if count >= N_LINES / 2] == [
        N_LINES,
        N_LINES,
    ]
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < N_LINES * N_CITIES / 3
    )
