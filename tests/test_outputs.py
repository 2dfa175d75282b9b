"""Tests for output tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from stationlens.sources import scratch
from stationlens.sources.outputs import Outputs
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def table(spark):
    return lambda *data: make_df(spark, "year int, city string, n int", data)


def test_changes_are_committed_atomically(spark, tmp_path, table):
    with Outputs(spark, str(tmp_path)) as outputs:
        outputs.replace("counts", table((2016, "A", 1)))
    with pytest.raises(KeyboardInterrupt), Outputs(spark, str(tmp_path)) as outputs:
        outputs.claim("batch")
        outputs.replace("counts", table((2016, "A", 2)))
        outputs.append("more", table((2016, "B", 2)))
        raise KeyboardInterrupt

    reopened = Outputs(spark, str(tmp_path))
    assert reopened.names == ["counts"] and reopened.claim("batch")
    assert_rows_equal(reopened.read("counts"), [(2016, "A", 1)])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, table):
    with Outputs(spark, str(tmp_path)) as outputs:
        outputs.replace(
            "counts", table((2016, "A", 1), (2017, "A", 1), (2017, "B", 1)), col("year")
        )
    unaffected_dirs = outputs.folders("counts", ["2016"])
    with outputs:
        outputs.upsert(
            "counts",
            table((2017, "A", 5), (2018, "C", 6)),
            ["year", "city"],
            col("year"),
        )

    assert outputs.folders("counts", ["2016"]) == unaffected_dirs
    assert outputs.superseded_folders("counts") == []
    assert_rows_equal(
        outputs.read("counts"),
        [(2016, "A", 1), (2017, "A", 5), (2017, "B", 1), (2018, "C", 6)],
    )


def test_replace_does_not_delete_existing_files(spark, tmp_path, table):
    (tmp_path / "notes.txt").write_text("mine")
    with Outputs(spark, str(tmp_path)) as outputs:
        outputs.replace("counts", table((2016, "A", 1)))
    original_dirs = outputs.folders("counts")
    original_files = set(tmp_path.rglob("*"))
    with outputs:
        outputs.replace("counts", table())

    assert_rows_equal(outputs.read("counts"), [])
    assert outputs.superseded_folders("counts") == original_dirs
    assert original_files <= set(tmp_path.rglob("*"))


def test_concurrent_write_is_rejected(spark, tmp_path):
    with pytest.raises(RuntimeError, match="another job"), Outputs(
        spark, str(tmp_path)
    ) as slow_writer:
        slow_writer.claim("slow")
        with Outputs(spark, str(tmp_path)) as fast_writer:
            fast_writer.claim("quick")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file:")).is_relative_to(checkpoint_dir)
        for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
