"""SparkSession setup for the CLI, and the config settings that the library reads from any session."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Lookup tables up to this size in bytes are broadcast; larger ones use a salted shuffle join.
BROADCAST_BYTES_KEY = "spark.stationlens.broadcastBytes"
# Maximum targets (about 40 bytes each) to broadcast in a nearest-neighbour search; larger sets are partitioned by tile.
BROADCAST_TARGETS_KEY = "spark.stationlens.broadcastTargets"
# Number of values passed to a task as a single in-memory group.
GROUP_ROWS_KEY = "spark.stationlens.groupRows"
# Spark defaults to one listing task per path, up to 10,000, and each task sends a few kilobytes to the driver.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_DEFAULT_LIMITS = {
    BROADCAST_BYTES_KEY: 64 << 20,
    BROADCAST_TARGETS_KEY: 250_000,
    GROUP_ROWS_KEY: 50_000,
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    LISTING_PARALLELISM_KEY: "200",
}


def limit(spark: SparkSession, setting: str) -> int:
    """Return the configured value of one of the size limits above, or its default."""
    return int(spark.conf.get(setting, str(_DEFAULT_LIMITS[setting])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def with_setting(spark: SparkSession, setting: str, value: int | str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


@contextmanager
def compact_series(spark: SparkSession, time: str = "observed_at") -> Iterator[None]:
    """Temporarily write Parquet with zstd and a delta-encoded ``time`` column, which is very compact when sorted."""
    with (
        with_setting(spark, "parquet.writer.version", "PARQUET_2_0"),
        with_setting(spark, f"parquet.enable.dictionary#{time}", "false"),
        with_setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        yield


def get_spark_session(app_name: str) -> SparkSession:
    """Get or create a session with the project defaults. Settings passed to ``spark-submit`` take precedence."""
    # SparkConf only loads the submitted settings once Python has connected to the JVM.
    SparkContext._ensure_initialized()
    conf = SparkConf().setAppName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        conf.setIfMissing(key, value)
    if conf.get("spark.master", "local").startswith("local"):
        conf.setIfMissing("spark.sql.shuffle.partitions", str(os.cpu_count()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
