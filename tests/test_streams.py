"""Tests for the streaming jobs with late data, duplicate deliveries and restarts."""

from functools import partial
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stationlens.operators.lookup import Lookup
from stationlens.rules import ClearSkyRule, SeasonRule
from stationlens.sources.outputs import Outputs
from stationlens.sources.scratch import get_checkpoint_dir
from stationlens.sources.wide_files import WideFiles
from stationlens.streaming import landing, monitors, runner
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_timestamp,
    clock,
    make_df,
    make_line_rows,
    make_reading,
    rows,
)
from tests.test_passes import task_metrics

NOON = "2017-07-01 12:00:00"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes readings to the input directory and runs a job on all available data."""
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    file_ids = count()
    input_dir.mkdir()

    def run_job(job, *readings) -> Outputs:
        if readings:
            pq.write_table(
                make_arrow_table("readings", readings),
                input_dir / f"{next(file_ids)}.parquet",
            )
        runner.run_available_now(
            job(runner.watch_feed(spark, str(input_dir)), output_dir)
        )
        return Outputs(spark, output_dir)

    return run_job


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    spark, deliver, published
):
    job = partial(
        monitors.track_nation_windows,
        nations=Lookup(make_df(spark, "known_nations", [("A", "X")]), "city"),
    )
    original_publish = Outputs._publish

    def interrupt_publish(outputs: Outputs) -> None:
        if published:
            original_publish(outputs)
        raise InterruptedError

    with patch.object(Outputs, "_publish", interrupt_publish), pytest.raises(
        StreamingQueryException
    ):
        deliver(
            job,
            make_reading("A", NOON, 280.0),
            make_reading("A", NOON, 300.0, delay_hours=48.1),
        )
    windows_df = deliver(
        job, make_reading("A", make_timestamp(NOON, seconds=-1), 290.0, delay_hours=48)
    ).read("windows")
    assert_rows_equal(
        windows_df.select("window_start", "n", "t_mean"),
        [
            (make_timestamp(NOON, hours=-6), 1, 290.0),
            (make_timestamp(NOON, hours=-3), 2, 285.0),
            (make_timestamp(NOON), 1, 280.0),
        ],
    )


def test_duplicates_are_dropped_regardless_of_lateness(deliver):
    on_time = make_reading("A", "2016-01-01")
    late = make_reading("A", NOON, delay_hours=49)
    missing_city = make_reading("", NOON)
    correction = make_reading("A", "2016-01-01", 281.0)
    deliver(landing.land_feed, on_time, on_time, late)
    deliver(landing.land_feed, missing_city, late)
    outputs = deliver(landing.land_feed, on_time, correction, missing_city)
    for table, expected in {
        "accepted": [on_time, correction],
        "late": [late],
        "rejected": [missing_city],
    }.items():
        assert_rows_equal(outputs.read(table), expected)


def test_late_row_can_qualify_clear_sky_city(spark, either_size, deliver):
    rule = ClearSkyRule("mist", min_readings=2, min_days=1, months=(3, 4))
    job = partial(monitors.track_clear_sky_cities, clock=clock(spark, "A"), rule=rule)
    march = make_reading("A", "2016-03-01")
    april = make_reading("A", "2016-04-01")
    assert_rows_equal(
        deliver(job, march, april, april, make_reading("A", "2018-03-01")).read(
            "cities"
        ),
        [],
    )
    assert_rows_equal(deliver(job, march).read("cities"), [(2016, "A", 1, 1)])
    assert_rows_equal(
        deliver(job, march, *[make_reading("A", "2016-04-02")] * 2).read("cities"),
        [(2016, "A", 1, 2)],
    )


def test_outranked_city_is_removed_from_ranking(spark, deliver):
    job = partial(
        monitors.track_seasonal_ranking,
        clock=clock(spark, "A", "B"),
        rule=SeasonRule(top=1),
    )
    winter_readings = [make_reading(city, "2017-01-01 12:00", 270.0) for city in "AB"]
    ranking_df = deliver(
        job,
        *winter_readings,
        make_reading("A", NOON, 300.0),
        make_reading("B", NOON, 295.0),
    ).read("ranking")
    assert_rows_equal(ranking_df, [("Avalon", 1, "A", 30.0, None)])
    assert_rows_equal(
        deliver(job, make_reading("A", NOON, 280.0)).read("ranking"),
        [("Avalon", 1, "B", 25.0, None)],
    )


def test_late_row_does_not_overwrite_newer_observation(deliver):
    deliver(monitors.track_latest_conditions, make_reading("A", NOON, 290.0, ""))
    older = make_reading("A", "2017-06-01", 280.0, "fog", delay_hours=999)
    invalid = make_reading("A", "2017-08-01", 0.0, None)
    conditions_df = deliver(monitors.track_latest_conditions, older, invalid).read(
        "conditions"
    )
    assert_rows_equal(
        conditions_df,
        [("A", 290.0, make_timestamp(NOON), "fog", make_timestamp("2017-06-01"))],
    )


@pytest.mark.parametrize("name", ["clear sky", "ranking", "windows", "conditions"])
def test_small_batch_rewrites_only_affected_partition(spark, tmp_path, deliver, name):
    utc_clock = clock(spark, "A", "B", "C")
    lenient_rule = ClearSkyRule("mist", min_readings=1, min_days=1, months=(7,))
    job, tables = {
        "clear sky": (
            partial(
                monitors.track_clear_sky_cities, clock=utc_clock, rule=lenient_rule
            ),
            ["days", "cities"],
        ),
        "ranking": (
            partial(monitors.track_seasonal_ranking, clock=utc_clock),
            ["totals"],
        ),
        "windows": (
            partial(monitors.track_nation_windows, nations=utc_clock.cities),
            ["windows"],
        ),
        "conditions": (monitors.track_latest_conditions, ["records", "conditions"]),
    }[name]
    before = deliver(
        job,
        *[
            make_reading(city, make_timestamp(NOON, days=day))
            for day, city in enumerate("ABC")
        ],
    )
    after = deliver(job, make_reading("A", make_timestamp(NOON, days=1)))
    for table in tables:
        assert (
            len(after.folders(table)) == 3
            and len(set(after.folders(table)) - set(before.folders(table))) == 1
        )
    assert (tmp_path / "out/_stream/commits").exists() and not (
        tmp_path / "out/_stream/state"
    ).exists()


def test_restart_with_different_lateness_threshold_fails(spark, deliver):
    deliver(landing.land_feed, make_reading("A", NOON))
    with pytest.raises(StreamingQueryException, match="late_hours=48.0, not 1.0"):
        deliver(partial(landing.land_feed, late_hours=1), make_reading("A", NOON))


def test_out_of_order_rows_merge_adjacent_sessions(deliver):
    job = partial(monitors.track_station_sessions, partition_days=1)
    old, start, middle, end = (
        make_reading("A", make_timestamp(NOON, hours=hours))
        for hours in (-99, 0, 36, 72)
    )
    before = deliver(job, old, start, end)
    assert before.read("sessions").count() == 3
    after = deliver(job, middle, middle)
    expected = [
        (1, old.observed_at, old.observed_at, 1),
        (1, start.observed_at, end.observed_at, 4),
    ]
    assert_rows_equal(after.read("sessions"), expected)
    assert after.folders("sessions")[0] == before.folders("sessions")[0]


def test_each_file_is_ingested_once_with_its_own_header(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    # The line with an invalid timestamp is synthetic.
    for name, text in {
        "one.csv": f"t,A\n{NOON},fog\nnoon,fog\n",
        "two.csv": f"t,B,A\n{NOON},rain,\n",
    }.items():
        (input_dir / name).write_text(text)
        runner.run_available_now(
            landing.ingest_description_files(
                runner.watch_text(spark, str(input_dir)), output_dir
            )
        )
    outputs = Outputs(spark, output_dir)
    assert_rows_equal(
        outputs.read("readings").select("city", "description"),
        [("A", "fog"), ("B", "rain")],
    )
    assert_rows_equal(
        outputs.read("quarantine"),
        [(f"file:{input_dir / 'one.csv'}", 3, 0, "bad_time", "noon,fog")],
    )


def test_replay_file_listing_has_bounded_result_size_per_file(spark, tmp_path):
    n_files, batch_sizes = 900, []
    lines_df = make_df(
        spark,
        "description_lines",
        make_line_rows({f"{i}.csv": ["t,A"] for i in range(n_files)}),
    )
    job = partial(
        runner.store_batches,
        store=lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    with task_metrics(spark, tmp_path) as tasks:
        runner.replay_files(lines_df, job, str(tmp_path / "out"))

    assert len(batch_sizes) == 3 and sum(batch_sizes) == n_files
    # File listing tasks are the only ones here that neither write nor read shuffle data.
    listing_tasks = [
        task
        for task in tasks
        if not task["Shuffle Write Metrics"]["Shuffle Records Written"]
    ]
    listing_tasks = [
        task
        for task in listing_tasks
        if not task["Shuffle Read Metrics"]["Total Records Read"]
    ]
    assert (
        0
        < sum(task["Result Size"] for task in listing_tasks) / n_files
        < 1500 + 6 * len(get_checkpoint_dir(spark))
    )


def test_every_batch_appends_readings_and_quarantines_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic.
    csv_lines = [
        "t,A,,B",
        f"{NOON},fog,x,",
        "t,A,,B",
        "",
        f"{NOON},rain",
        "noon,a,b,c",
        f"{NOON},,x,mist,more",
    ]
    lines_df = make_df(
        spark,
        "description_lines",
        make_line_rows({f"{end}.csv": csv_lines[:end] for end in range(1, 8)}),
    )
    outputs = runner.replay_files(
        lines_df, landing.ingest_description_files, str(tmp_path)
    )
    wide_files = WideFiles(lines_df)
    assert_rows_equal(outputs.read("readings"), rows(wide_files.descriptions()))
    assert_rows_equal(outputs.read("quarantine"), rows(wide_files.line_faults()))
