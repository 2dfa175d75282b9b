"""Incremental table updates from the station feed. Each batch rewrites only the affected partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stationlens.operators import seasons
from stationlens.operators.local_time import LocalClock
from stationlens.operators.lookup import Lookup
from stationlens.operators.series import current_readings, gather_blocks
from stationlens.rules import SeasonRule
from stationlens.sources.outputs import (
    Outputs,
    partition_by_city,
    partition_by_date,
    list_partition_names,
)
from stationlens.sources.scratch import checkpoint


def upsert_readings(batch: DataFrame, path: str, partition_days: int = 1) -> Outputs:
    """Upsert feed rows into ``readings``, keeping the latest record per station and timestamp.

    The latest record wins whether it is stored or incoming, so batches can arrive out of order or be replayed. Rows
    with a null timestamp go to ``quarantine``.
    """
    has_timestamp = col("observed_at").isNotNull()
    partition = partition_by_date("observed_at", partition_days)

    def merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return current_readings(
            gather_blocks(existing.unionByName(updates), "station_id", partition_days)
        )

    with Outputs(batch.sparkSession, path) as outputs:
        outputs.pin(partition_days=partition_days)
        outputs.merge("readings", batch.filter(has_timestamp), merge_latest, partition)
        outputs.create("quarantine", batch.schema)
        outputs.append(
            "quarantine",
            batch.filter(~has_timestamp)
            .distinct()
            .join(outputs.read("quarantine"), "reading_id", "left_anti"),
        )
    return outputs


def refresh_seasonal_totals(
    batch: DataFrame,
    batch_name: str,
    clock: LocalClock,
    path: str,
    rule: SeasonRule = SeasonRule(),
) -> Outputs:
    """Add a batch to ``totals`` unless ``batch_name`` was already processed. Earlier batches are not reread."""
    with Outputs(batch.sparkSession, path) as outputs:
        outputs.pin(rule=rule)
        if outputs.claim(batch_name):
            totals = checkpoint(
                seasons.seasonal_totals(
                    seasons.filter_midday_readings(batch, clock, rule)
                )
            )
            outputs.merge("totals", totals, seasons.add_totals, col("year"))
    return outputs


def write_local_times(
    readings: DataFrame, clock: LocalClock, path: str, buckets: int = 1024
) -> Outputs:
    """Write timestamped readings with their city's local time for :func:`read_local_times`, plus the ``zones`` used."""
    localized = clock.annotate(readings.dropna(subset="observed_at"))
    audit_cols = {
        "restated": lit(False),
        "old_zone": _typed_null("string"),
        "old_local": _typed_null("timestamp_ntz"),
    }
    base_df = localized.select(
        "reading_id", "city", "observed_at", "time_zone", "ts_local"
    ).withColumns(audit_cols)
    with Outputs(readings.sparkSession, path) as outputs:
        outputs.pin(buckets=buckets)
        outputs.replace("base", base_df, partition_by_city(buckets))
        outputs.replace("overlay", base_df.limit(0), partition_by_city(buckets))
        outputs.replace("zones", clock.cities.rows.select("city", "time_zone"))
    return outputs


def restate_local_times(
    new_zones: DataFrame, path: str, buckets: int = 1024
) -> Outputs:
    """Recompute the stored local times of cities that have a new or changed time zone in ``new_zones``.

    Updated rows are flagged as ``restated`` and keep their previous values in ``old_zone`` and ``old_local``. They are
    written to the ``overlay`` table, leaving ``base`` unchanged. Only the affected buckets are read.
    """
    with Outputs(new_zones.sparkSession, path) as outputs:
        outputs.pin(buckets=buckets)
        zone_cols = ["city", "time_zone"]
        clock = LocalClock(
            new_zones.select(*zone_cols).join(
                outputs.read("zones"), zone_cols, "left_anti"
            )
        )
        if affected_buckets := list_partition_names(
            clock.cities.rows, partition_by_city(buckets)
        ):
            existing = read_local_times(outputs, affected_buckets)
            audit_cols = col("time_zone").alias("old_zone"), col("ts_local").alias(
                "old_local"
            )
            localized = clock.localize(
                existing.select("reading_id", "city", "observed_at", *audit_cols)
            )
            restated = localized.withColumn("restated", lit(True)).select(
                *existing.columns
            )
            unchanged = clock.cities.attach(
                outputs.read("overlay", affected_buckets), "left_anti"
            )
            outputs.rewrite(
                "overlay",
                affected_buckets,
                restated.unionByName(unchanged),
                partition_by_city(buckets),
            )
            outputs.upsert("zones", clock.cities.rows.select(*zone_cols), ["city"])
    return outputs


def read_local_times(outputs: Outputs, buckets: list[str] | None = None) -> DataFrame:
    """Return the current rows by merging on read: all overlay rows, plus base rows for cities not in the overlay."""
    overlay = outputs.read("overlay", buckets)
    overlay_cities = Lookup(overlay.select("city").distinct(), "city")
    return overlay.unionByName(
        overlay_cities.attach(outputs.read("base", buckets), "left_anti")
    )


def compact_local_times(spark: SparkSession, path: str, buckets: int = 1024) -> Outputs:
    """Compact the overlay into the base table. Run once the overlay is big enough to justify rewriting its buckets."""
    with Outputs(spark, path) as outputs:
        outputs.pin(buckets=buckets)
        affected_buckets = outputs.partitions("overlay")
        outputs.rewrite(
            "base",
            affected_buckets,
            read_local_times(outputs, affected_buckets),
            partition_by_city(buckets),
        )
        outputs.replace(
            "overlay", outputs.read("overlay").limit(0), partition_by_city(buckets)
        )
    return outputs


def _typed_null(data_type: str) -> Column:
    return lit(None).cast(data_type)
