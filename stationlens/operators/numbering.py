"""Row numbering for groups that are too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from stationlens.operators.lookup import Lookup
from stationlens.sources.scratch import checkpoint


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = 1,
) -> DataFrame:
    """Return the first ``k`` rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add ``row_number() OVER (PARTITION BY group_cols ORDER BY order_by)`` as a long. Group keys must not be null.

    Rows are range-partitioned and sorted, so a large group can span multiple tasks.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    indexed_df = sorted_df.withColumns(
        {"_block": spark_partition_id(), "_row": monotonically_increasing_id()}
    )
    if not group_cols:
        indexed_df = indexed_df.withColumn("_all", lit(True))
        group_cols = ["_all"]
    return add_row_number_across_blocks(
        checkpoint(indexed_df), group_cols, output_col
    ).select(*df.columns, output_col)


def add_row_number_across_blocks(
    indexed_df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1. The input must be materialized, with consecutive ``_row`` values per ``_block``.

    The window processes only one row per group and block.
    """
    block_stats = indexed_df.groupBy(*group_cols, "_block").agg(
        count("*").alias("size"), F.min("_row").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_block")
    ) - col("size")
    offsets = block_stats.select(
        *group_cols, "_block", (preceding_count - col("first") + 1).alias("_shift")
    )
    with_offsets = Lookup(offsets, *group_cols, "_block").attach(indexed_df)
    return with_offsets.withColumn(output_col, col("_row") + col("_shift")).drop(
        "_block", "_row", "_shift"
    )
