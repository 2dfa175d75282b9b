"""Queries that replay the stored data, batch by batch, through the incremental and streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationlens.jobs import feed
from stationlens.operators import geography
from stationlens.operators.lookup import Lookup
from stationlens.operators.partitioning import split_by_arrival
from stationlens.plans.dataset import Dataset
from stationlens.sources import coordinate_files
from stationlens.sources.scratch import new_scratch_path
from stationlens.sources.text import with_stored_locations
from stationlens.streaming import landing, monitors
from stationlens.streaming.runner import replay_feed, replay_files

# A replay has few batches, each spanning months and many cities, so it uses coarser partitions than a live job.
REPLAY_PARTITION_DAYS = 28
REPLAY_CITY_BUCKETS = 16


def readings_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed, including redelivered, late and corrected rows, and return the current readings."""
    output = output or new_scratch_path(spark, "current-readings")
    for batch_df in split_by_arrival(Dataset(spark, folder).feed()):
        outputs = feed.upsert_readings(batch_df, output, REPLAY_PARTITION_DAYS)
    return outputs.read("readings").select(
        "station_id",
        "observed_at",
        "reading_id",
        "city",
        "temperature",
        "description",
        "received_at",
    )


def seasonal_totals_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the summer and winter totals from each feed batch and return the stored result."""
    dataset = Dataset(spark, folder)
    output_path = new_scratch_path(spark, "totals")
    clock = dataset.national_clock()
    for batch_index, batch_df in enumerate(split_by_arrival(dataset.feed())):
        outputs = feed.refresh_seasonal_totals(
            batch_df, f"delivery-{batch_index}", clock, output_path
        )
    return outputs.read("totals")


def relocalize_moved_cities(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the incoming coordinate files and return the stored readings whose local time was restated."""
    output = output or new_scratch_path(spark, "local-times")
    dataset = Dataset(spark, folder)
    feed.write_local_times(dataset.feed(), dataset.clock(), output, REPLAY_CITY_BUCKETS)
    new_positions_df = geography.get_delivered_positions(
        coordinate_files.parse_attributes(dataset.table("attribute_lines"))
    )
    outputs = feed.restate_local_times(
        dataset.with_zone(new_positions_df), output, REPLAY_CITY_BUCKETS
    )
    return (
        outputs.read("overlay")
        .selectExpr(
            "reading_id",
            "city",
            "old_zone",
            "time_zone AS new_zone",
            "old_local",
            "ts_local AS new_local",
        )
        .distinct()
    )


def stream_wide_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the description files as a file stream and return the readings in long format."""
    lines_df = Dataset(spark, folder).table("description_lines")
    outputs = replay_files(
        lines_df,
        landing.ingest_description_files,
        new_scratch_path(spark, "descriptions"),
    )
    return with_stored_locations(outputs.read("readings"), lines_df)


def stream_dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the streamed feed and route each message as accepted, late or rejected."""
    job = partial(landing.land_feed, partition_days=REPLAY_PARTITION_DAYS)
    outputs = replay_feed(
        Dataset(spark, folder).feed(), job, new_scratch_path(spark, "landing")
    )
    return landing.read_landed_messages(outputs).drop("received_at")


def stream_clear_sky_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Track the cities with a clear spring over the streamed feed."""
    dataset = Dataset(spark, folder)
    partition_options = {
        "partition_days": REPLAY_PARTITION_DAYS,
        "buckets": REPLAY_CITY_BUCKETS,
    }
    job = partial(
        monitors.track_clear_sky_cities, clock=dataset.clock(), **partition_options
    )
    return replay_feed(dataset.feed(), job, new_scratch_path(spark, "clear-sky")).read(
        "cities"
    )


def stream_seasonal_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Track each nation's top three cities by seasonal difference over the streamed feed."""
    dataset = Dataset(spark, folder)
    job = partial(
        monitors.track_seasonal_ranking,
        clock=dataset.national_clock(),
        buckets=REPLAY_CITY_BUCKETS,
    )
    return replay_feed(dataset.feed(), job, new_scratch_path(spark, "ranking")).read(
        "ranking"
    )


def stream_nation_temperature_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streamed temperatures per nation in six-hour windows that slide every three hours."""
    dataset = Dataset(spark, folder)
    nation_lookup = Lookup(dataset.nations(), "city")
    job = partial(
        monitors.track_nation_windows,
        nations=nation_lookup,
        partition_days=REPLAY_PARTITION_DAYS,
    )
    return replay_feed(dataset.feed(), job, new_scratch_path(spark, "windows")).read(
        "windows"
    )


def stream_latest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest weather for each city after streaming the feed."""
    job = partial(monitors.track_latest_conditions, buckets=REPLAY_CITY_BUCKETS)
    return replay_feed(
        Dataset(spark, folder).feed(), job, new_scratch_path(spark, "conditions")
    ).read("conditions")


def stream_station_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the streamed feed per station with a 36-hour inactivity gap."""
    readings_df = Dataset(spark, folder).feed()
    return replay_feed(
        readings_df,
        monitors.track_station_sessions,
        new_scratch_path(spark, "sessions"),
    ).read("sessions")
