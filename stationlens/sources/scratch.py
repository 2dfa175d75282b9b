"""Intermediate results, stored in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from stationlens.sources.files import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stationlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate or dimension table so that it can be reused without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet: compact for large tables, with accurate size statistics for loops.

    The files are kept until the application exits.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "table")
    rows.write.parquet(scratch_path)
    Folder(spark, scratch_path).discard_at_exit()
    return spark.read.schema(rows.schema).parquet(scratch_path)
