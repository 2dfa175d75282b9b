"""Repartitioning of readings by key, shuffled as compressed Parquet payloads.

Readings are narrow and repetitive, so a row-by-row shuffle takes about five times as much space as Parquet.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    inline,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, LongType, StructType, TimestampNTZType

from stationlens.session import GROUP_ROWS_KEY, limit, get_shuffle_partitions

PARTITION_COLUMN = "_part"
COPIES_COLUMN = "_copies"

_ROWS_PER_TASK = 1_000_000
_BUFFERED_BYTES = 48 << 20
_ROWS_PER_BATCH = 20_000


def repartition_by_keys(
    df: DataFrame, *keys: Column | str, n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``keys``. Groups and windows whose keys include :data:`PARTITION_COLUMN` need no further shuffle.

    Duplicate rows in the same buffer are collapsed into one, with their count in :data:`COPIES_COLUMN`. Partitions
    are sized so that each task can sort its share of ``n_rows`` in memory. ``n_rows`` defaults to ``df.count()``.
    """
    n_partitions = _choose_num_partitions(
        df.sparkSession, df.count() if n_rows is None else n_rows
    )
    return _shuffle_to_partitions(
        df.withColumn(
            PARTITION_COLUMN, pmod(xxhash64(*keys), lit(n_partitions)).cast("int")
        ),
        n_partitions,
    )


def repartition_by_period(
    df: DataFrame, period: Column, key: str, sizing_df: DataFrame | None = None
) -> DataFrame:
    """Like :func:`repartition_by_keys`, but partition by ``period`` (the index of a date range) and ``key``.

    Each period gets a contiguous range of partitions proportional to its row count. A time range of the feed thus
    maps to few partitions, which keeps payloads large at any partition count. Pass ``sizing_df`` to take the row counts
    from it when ``df`` is too expensive to compute twice; the counts affect only partition balance.
    """
    spark = df.sparkSession
    # Safe to collect: the number of periods is bounded by the date range, regardless of the row count.
    counts = (
        (df if sizing_df is None else sizing_df)
        .groupBy(period.alias("_period"))
        .count()
        .toArrow()
        .sort_by("_period")
    )
    sizes = counts["count"].to_numpy()
    ranges = pa.table(
        {"_period": counts["_period"], "_first": sizes.cumsum() - sizes, "_size": sizes}
    )
    n_rows = max(int(sizes.sum()), 1)
    n_partitions = _choose_num_partitions(spark, n_rows)
    with_ranges = df.withColumn("_period", period).join(
        broadcast(spark.createDataFrame(ranges)), "_period", "left"
    )
    row_offset = zeroifnull("_first") + pmod(
        xxhash64(key), coalesce("_size", lit(n_rows))
    )
    return _shuffle_to_partitions(
        with_ranges.select(
            *df.columns,
            (row_offset * n_partitions / n_rows).cast("int").alias(PARTITION_COLUMN),
        ),
        n_partitions,
    )


def _choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    target_parallelism = min(
        get_shuffle_partitions(spark), math.ceil(n_rows / limit(spark, GROUP_ROWS_KEY))
    )
    return max(target_parallelism, math.ceil(n_rows / _ROWS_PER_TASK), 1)


def _shuffle_to_partitions(df: DataFrame, n_partitions: int) -> DataFrame:
    """Shuffle each row to the partition given by its :data:`PARTITION_COLUMN`."""
    fields = [*df.drop(PARTITION_COLUMN).schema.toNullable()]
    # Delta-encode IDs and timestamps, which mostly increase in small steps. Names and measures repeat, so they
    # use dictionary encoding.
    delta_columns = [
        field.name
        for field in fields
        if isinstance(field.dataType, (LongType, TimestampNTZType))
    ]
    parquet_options = {
        "column_encoding": dict.fromkeys(delta_columns, "DELTA_BINARY_PACKED"),
        "use_dictionary": [
            *(field.name for field in fields if field.name not in delta_columns),
            COPIES_COLUMN,
        ],
        "compression": "zstd",
    }

    def serialize_buffer(buffered: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(buffered)
        deduplicated = (
            table.group_by(table.column_names, use_threads=False)
            .aggregate([([], "count_all")])
            .sort_by(PARTITION_COLUMN)
        )
        partition_ids, starts, sizes = np.unique(
            deduplicated[PARTITION_COLUMN].to_numpy(),
            return_index=True,
            return_counts=True,
        )
        deduplicated = deduplicated.drop_columns(PARTITION_COLUMN).rename_columns(
            {"count_all": COPIES_COLUMN}
        )
        for partition_id, start, size in zip(partition_ids, starts, sizes):
            for batch in deduplicated.slice(start, size).to_batches(_ROWS_PER_BATCH):
                sink = pa.BufferOutputStream()
                pq.write_table(
                    pa.table(batch),
                    sink,
                    write_statistics=False,
                    store_schema=False,
                    **parquet_options,
                )
                yield pa.record_batch(
                    {
                        PARTITION_COLUMN: pa.array([partition_id], pa.int32()),
                        "parcel": [sink.getvalue().to_pybytes()],
                    }
                )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, n_bytes = [], 0
        for batch in batches:
            buffered.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= _BUFFERED_BYTES:
                yield from serialize_buffer(buffered)
                buffered, n_bytes = [], 0
        if buffered:
            yield from serialize_buffer(buffered)

    @arrow_udf(ArrayType(StructType(fields).add(COPIES_COLUMN, "long")))
    def deserialize_payload(payload: pa.Array) -> pa.Scalar:
        table = pq.ParquetFile(pa.BufferReader(payload[0].as_buffer())).read(
            use_threads=False
        )
        return pa.ListArray.from_arrays(
            [0, len(table)], table.to_struct_array().combine_chunks()
        )[0]

    shuffled = df.mapInArrow(
        serialize_batches, f"{PARTITION_COLUMN} int, parcel binary"
    ).repartitionById(n_partitions, PARTITION_COLUMN)
    # Spark preserves output partitioning across a window function, but not across a scalar Python UDF.
    deserialized = shuffled.select(
        PARTITION_COLUMN,
        deserialize_payload("parcel")
        .over(Window.partitionBy(PARTITION_COLUMN, "parcel"))
        .alias("rows"),
    )
    return deserialized.select(PARTITION_COLUMN, inline("rows"))
