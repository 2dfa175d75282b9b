"""Split DataFrames into partitions or batches of similar size."""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, width_bucket

from stationlens.functions.clock import time_literal


def ensure_min_partitions(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition to the default parallelism if at least half the cores would be idle. Otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def split_by_arrival(readings: DataFrame, n_batches: int = 3) -> list[DataFrame]:
    """Split a stored feed into consecutive batches that cover equal intervals of ``received_at``."""
    received_at = col("received_at")
    min_time, max_time = (
        bound[0].as_py() or datetime.min
        for bound in readings.agg(F.min(received_at), F.max(received_at)).toArrow()
    )
    span = max_time - min_time + timedelta(microseconds=1)
    boundaries = [
        time_literal(min_time + span * index / n_batches)
        for index in range(n_batches + 1)
    ]
    return [
        readings.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(boundaries)
    ]


def split_by_file(lines: DataFrame, n_batches: int = 3) -> list[DataFrame]:
    """Split lines into batches by file name hash, so that each file stays in a single batch."""
    bucket = width_bucket(F.hash("file_name"), lit(-(2**31)), lit(2**31), n_batches)
    return [lines.filter(bucket == batch_no) for batch_no in range(1, n_batches + 1)]
