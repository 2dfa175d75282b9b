"""Streaming jobs that ingest raw data into long-format tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stationlens.functions.clock import epoch_periods
from stationlens.functions.weather import has_city_and_time, is_late_arrival
from stationlens.operators.gathering import (
    COPIES_COLUMN,
    PARTITION_COLUMN,
    repartition_by_period,
)
from stationlens.sources.outputs import Outputs, partition_by_date, list_partition_names
from stationlens.sources.scratch import checkpoint
from stationlens.sources.text import number_lines
from stationlens.sources.wide_files import QUARANTINE_COLUMNS, WideFiles
from stationlens.streaming.runner import store_batches

ROUTES = ("accepted", "late", "rejected")

_DESCRIPTIONS_SCHEMA = "file_name string, line_no bigint, column_no int, city string, ts_utc timestamp_ntz, description string"


def ingest_description_files(text: DataFrame, path: str) -> DataStreamWriter:
    """Ingest wide-format description files into ``readings`` and route malformed lines to ``quarantine``."""
    schema = StructType.fromDDL(_DESCRIPTIONS_SCHEMA)

    def process_batch(batch_df: DataFrame, outputs: Outputs) -> None:
        entries_df = WideFiles(number_lines(batch_df, land=checkpoint)).entries()
        output_df = entries_df.withColumns(
            {"ts_utc": col("observed_at"), "description": col("raw")}
        )
        is_malformed = col("reason").isNotNull().cast("int")
        outputs.append_several(
            output_df,
            is_malformed,
            {"readings": schema.names, "quarantine": QUARANTINE_COLUMNS},
        )

    with Outputs(text.sparkSession, path) as initial_outputs:
        initial_outputs.create("readings", schema)
    return store_batches(text, path, process_batch)


def land_feed(
    feed: DataFrame, path: str, late_hours: float = 48, partition_days: int = 1
) -> DataStreamWriter:
    """Deduplicate messages and route each to the ``accepted``, ``late`` or ``rejected`` table.

    Duplicates can arrive arbitrarily late, so tracking IDs in streaming state would grow without bound. A duplicate
    keeps the original ``received_at``, so each batch is checked only against the stored partitions for its own dates.
    """
    partition_expr = partition_by_date("received_at", partition_days)
    period = epoch_periods("received_at", partition_days)
    is_valid = has_city_and_time() & (col("city") != "")
    route = (
        when(~is_valid, "rejected")
        .when(is_late_arrival(late_hours), "late")
        .otherwise("accepted")
    )

    def process_batch(batch_df: DataFrame, outputs: Outputs) -> None:
        for name in ROUTES:
            outputs.create(name, batch_df.schema)
        existing_df = read_landed_messages(
            outputs, list_partition_names(batch_df, partition_expr)
        )
        existing_ids_df = existing_df.select(
            "reading_id", "received_at", lit(True).alias("landed")
        ).dropna(subset="reading_id")
        combined_df = repartition_by_period(
            batch_df.unionByName(existing_ids_df, allowMissingColumns=True),
            period,
            "reading_id",
        )
        is_ingested = F.max("landed").over(
            Window.partitionBy("reading_id", PARTITION_COLUMN)
        )
        deduplicated_df = (
            combined_df.drop(COPIES_COLUMN).distinct().withColumn("landed", is_ingested)
        )
        new_df = deduplicated_df.filter(col("landed").isNull()).drop("landed").persist()
        try:
            for name in ROUTES:
                outputs.append(name, new_df.filter(route == name), partition_expr)
        finally:
            new_df.unpersist()

    return store_batches(
        feed,
        path,
        process_batch,
        late_hours=float(late_hours),
        partition_days=partition_days,
    )


def read_landed_messages(
    outputs: Outputs, partitions: list[str] | None = None
) -> DataFrame:
    """Union the three tables written by :func:`land_feed`, adding each row's ``route``."""
    accepted_df, late_df, rejected_df = (
        outputs.read(name, partitions).withColumn("route", lit(name)) for name in ROUTES
    )
    return accepted_df.unionByName(late_df).unionByName(rejected_df)
