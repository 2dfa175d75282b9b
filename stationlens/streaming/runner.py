"""File-based streaming sources and sinks, and helpers to replay stored data through streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from stationlens.operators.partitioning import split_by_arrival, split_by_file
from stationlens.session import LISTING_PARALLELISM_KEY, with_setting
from stationlens.sources.files import Folder
from stationlens.sources.outputs import Outputs
from stationlens.sources.scratch import new_scratch_path
from stationlens.sources.tables import SCHEMAS
from stationlens.sources.text import with_origin, write_lines

StreamingJob = Callable[[DataFrame, str], DataStreamWriter]

BYTES_PER_BATCH = 64 << 30

# Above 32 subdirectories, Spark lists in parallel tasks, which return the leaf files but not each file's directory.
_NUM_INPUT_DIRS = 256
# Estimated file open cost for packing files into partitions. Spark's 4 MB default creates a task per few small files.
_OPEN_COST_BYTES = 128 << 10


def watch_feed(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream readings from the Parquet files that arrive in a folder."""
    return (
        spark.readStream.schema(SCHEMAS["readings"])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(folder)
    )


def watch_text(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream lines from text files in a folder and its subfolders. A file is never split across micro-batches."""
    reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
    return with_origin(reader.text(folder, recursiveFileLookup=True))


def store_batches(
    stream: DataFrame,
    path: str,
    store: Callable[[DataFrame, Outputs], None],
    **settings: object,
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``store`` and commits its changes exactly once.

    The batch ID is committed with the changes, so a batch that Spark replays after a restart is skipped.
    A stream can only be resumed with its original ``settings``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Outputs(batch_df.sparkSession, path) as outputs:
            outputs.pin(**settings)
            if outputs.claim("stream", batch_id):
                store(batch_df, outputs)

    return stream.writeStream.option(
        "checkpointLocation", f"{path}/_stream"
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the stream last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_feed(
    readings: DataFrame, job: StreamingJob, path: str, n_batches: int = 3
) -> Outputs:
    """Replay stored readings through a streaming job in arrival order, resuming the stream for each batch."""
    spark = readings.sparkSession
    input_dir = new_scratch_path(spark, "inbox")
    for batch_df in split_by_arrival(readings, n_batches):
        batch_df.write.mode("append").parquet(input_dir)
        run_available_now(job(watch_feed(spark, input_dir), path))
    return Outputs(spark, path)


def replay_files(
    lines: DataFrame, job: StreamingJob, path: str, n_batches: int = 3
) -> Outputs:
    """Replay stored lines through a streaming job as whole text files, resuming the stream for each batch."""
    spark = lines.sparkSession
    input_dir = new_scratch_path(spark, "inbox")
    Folder(spark, input_dir).create()
    # Defining the source lists the entire input directory, so define it once while the directory is empty.
    text_stream = watch_text(spark, input_dir)
    bucket = F.hex(pmod(xxhash64("file_name"), lit(_NUM_INPUT_DIRS)))
    with (
        with_setting(
            spark, LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
        ),
        with_setting(spark, "spark.sql.sources.ignoreDataLocality", "true"),
        with_setting(spark, "spark.sql.files.openCostInBytes", _OPEN_COST_BYTES),
    ):
        for batch_index, batch_df in enumerate(split_by_file(lines, n_batches)):
            write_lines(
                batch_df.withColumn("tray", bucket),
                f"{input_dir}/{batch_index}",
                per=["tray", "file_name"],
            )
            run_available_now(job(text_stream, path))
    return Outputs(spark, path)
