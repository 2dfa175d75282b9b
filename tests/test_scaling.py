"""Tests for the optimizations that keep jobs efficient on large and skewed tables."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from stationlens.operators.lookup import Lookup
from stationlens.operators.numbering import add_row_number
from stationlens.operators.partitioning import split_by_arrival, split_by_file
from stationlens.plans import get_query_catalogue
from stationlens.plans.dataset import Dataset
from stationlens.session import BROADCAST_BYTES_KEY
from tests.support import assert_rows_equal, rows, sample_folder, settings


def get_physical_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows share one hot key and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 1000)
    return spark.range(0, 120_000, numPartitions=24).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, either_size, skewed, how):
    labels_df = spark.range(900).select(
        (col("id") % 800).alias("key"), col("id").alias("label")
    )
    assert_rows_equal(
        Lookup(labels_df, "key").attach(skewed, how),
        rows(skewed.join(labels_df, "key", how)),
    )


@pytest.mark.parametrize("types", [("int", "bigint"), ("bigint", "int")])
def test_lookup_preserves_rows_when_join_key_types_differ(
    spark, either_size, skewed, types
):
    facts_df, labels_df = (
        df.select(col("key").cast(key_type))
        for df, key_type in zip((skewed, skewed.distinct()), types)
    )
    assert Lookup(labels_df, "key").attach(facts_df).count() == 100_000


def test_lookup_too_large_to_broadcast_splits_hot_keys(spark, beyond_limits, skewed):
    lookup = Lookup(spark.range(1000).toDF("key"), "key")
    assert not lookup.fits_broadcast
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 64}
    ):
        partition_counts_df = (
            lookup.attach(skewed, "left").groupBy(spark_partition_id()).count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] < 120_000 / 10


@pytest.mark.parametrize("groups", [[], ["group"]])
def test_row_numbers_are_consecutive_across_partitions(spark, groups):
    df = spark.range(3000).select(
        greatest(col("id") % 9, lit(6)).alias("group"), F.hash("id") % 5, "id"
    )
    df = df.toDF("group", "score", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual_df = add_row_number(df, groups, [desc("score"), col("id")], "place")
    expected, counts = [], {}
    for group, score, row_id in sorted(rows(df), key=lambda row: (-row[1], row[2])):
        group_key = group if groups else None
        counts[group_key] = counts.get(group_key, 0) + 1
        expected.append((group, score, row_id, counts[group_key]))
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("n_batches", [1, 2, 7])
@pytest.mark.parametrize(
    ("split", "name"),
    [(split_by_arrival, "readings"), (split_by_file, "temperature_lines")],
)
def test_splitting_into_batches_preserves_row_count(
    spark, awkward_tables, split, name, n_batches
):
    df = Dataset(spark, awkward_tables).table(name)
    batches = split(df, n_batches)
    assert (
        len(batches) == n_batches
        and sum(batch_df.count() for batch_df in batches) == df.count()
    )


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        (
            "qualifying_years",
            "city,observed_at,description",
            "EqualTo(description,sky is clear)",
        ),
        (
            "seasonal_totals",
            "city,observed_at,temperature",
            "LessThanOrEqual(temperature,373.15)",
        ),
        (
            "filter_calendar",
            "reading_id,city,observed_at",
            "GreaterThanOrEqual(observed_at,2015-12-31",
        ),
    ],
)
def test_feed_is_scanned_once_with_column_pruning_pushdown_and_no_shuffle_join(
    spark, name, columns, pushed
):
    plan = get_physical_plan(
        get_query_catalogue()[name](spark, sample_folder("sf0.001"))
    )
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line]
    assert f"[{columns}]" in re.sub(r"#\d+L?", "", scan) and pushed in scan
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|NestedLoop|Cartesian|EvalPython", plan
    )


@pytest.mark.parametrize("name", ["enrich_observations", "seasonal_totals"])
def test_large_city_lookup_samples_keys_once_and_uses_shuffled_hash_join(spark, name):
    df_class = type(spark.range(0))
    sample_patch = patch.object(
        df_class, "sample", autospec=True, side_effect=df_class.sample
    )
    with settings(spark, {BROADCAST_BYTES_KEY: 0}), sample_patch as sample_spy:
        plan = get_physical_plan(
            get_query_catalogue()[name](spark, sample_folder("sf0.001"))
        )
    assert [call.args[0].columns for call in sample_spy.call_args_list] == [["_key"]]
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_readings_are_partially_deduplicated_before_shuffle(spark):
    plan = get_physical_plan(
        get_query_catalogue()["stuck_sensor_runs"](spark, sample_folder("sf0.001"))
    )
    assert re.search(r"WindowGroupLimit .*, 1, Partial", plan)


def test_series_and_block_boundaries_reuse_shuffle_exchange(spark):
    spikes_df = get_query_catalogue()["temperature_spikes"](
        spark, sample_folder("sf0.001")
    )
    spikes_df.collect()
    assert "ReusedExchange" in get_physical_plan(spikes_df)
