"""Distributed prefix sums for groups too large for a window function to process in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from stationlens.sources.scratch import materialize


def with_exclusive_running_total(
    df: DataFrame,
    group_key: Column,
    order_by: Sequence[Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group. ``group_key`` must not be null.

    Rows are range-partitioned. One window sums within each partition, and a second sums the per-partition totals.
    """
    partitioned = df.withColumns(
        {"_group": group_key, "_value": value}
    ).repartitionByRange("_group", *order_by)
    with_partition_id = materialize(
        partitioned.withColumn("_range", spark_partition_id())
    )
    partition_totals = with_partition_id.groupBy("_group", "_range").agg(
        F.sum("_value").alias("_value")
    )
    offsets = partition_totals.select(
        "_group", "_range", _sum_preceding(["_group"], ["_range"]).alias("_carried")
    )
    running_total = col("_carried") + _sum_preceding(["_group", "_range"], order_by)
    return with_partition_id.join(offsets, ["_group", "_range"]).select(
        *df.columns, running_total.alias(output_col)
    )


def _sum_preceding(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("_value").over(window), lit(0))
