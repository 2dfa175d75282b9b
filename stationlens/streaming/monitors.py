"""Streaming jobs that incrementally update their results as feed rows arrive, however late.

Each job aggregates a micro-batch and merges the result into the affected date or city-bucket partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct, when, window
from pyspark.sql.streaming import DataStreamWriter

from stationlens.functions.clock import hours
from stationlens.functions.weather import (
    has_city_and_time,
    has_description,
    has_valid_temperature,
    is_late_arrival,
)
from stationlens.operators import clear_sky, climate, seasons, series
from stationlens.operators.local_time import LocalClock
from stationlens.operators.lookup import Lookup
from stationlens.rules import ClearSkyRule, SeasonRule
from stationlens.sources.outputs import (
    Outputs,
    partition_by_city,
    partition_by_date,
    list_partition_names,
)
from stationlens.sources.scratch import checkpoint
from stationlens.streaming.runner import store_batches

_MEASURE_COLUMNS = ("temperature", "description")


def track_clear_sky_cities(
    feed: DataFrame,
    path: str,
    clock: LocalClock,
    rule: ClearSkyRule = ClearSkyRule(),
    partition_days: int = 1,
    buckets: int = 256,
) -> DataStreamWriter:
    """Maintain clear readings per day (``days``), clear days per year (``tallies``) and the qualifying ``cities``.

    Counts only increase, so a day is added to its city's yearly count once, in the batch where it reaches the threshold.
    """
    date_partition = partition_by_date("local_date", partition_days)
    year_city_partition = concat_ws("-", "year", partition_by_city(buckets))
    n_clear = col("n_clear")

    def process_batch(batch_df: DataFrame, outputs: Outputs) -> None:
        new_df = checkpoint(clear_sky.count_condition_readings(batch_df, clock, rule))
        outputs.create("days", new_df.schema)
        affected_dates = list_partition_names(new_df, date_partition)
        combined_df = (
            outputs.read("days", affected_dates)
            .withColumn("before", n_clear)
            .unionByName(new_df.withColumn("before", lit(0)))
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("n_clear", "before")]
        daily_counts_df = checkpoint(
            combined_df.groupBy("city", "local_date").agg(*sum_exprs)
        )
        outputs.rewrite(
            "days", affected_dates, daily_counts_df.drop("before"), date_partition
        )

        newly_clear_df = daily_counts_df.filter(
            (col("before") < rule.min_readings) & (n_clear >= rule.min_readings)
        )
        increments_df = clear_sky.count_days_per_year(newly_clear_df, rule)
        affected_partitions = outputs.merge(
            "tallies",
            increments_df,
            lambda a, b: clear_sky.merge_yearly_counts(a, b, rule),
            year_city_partition,
        )
        qualifying_df = (
            outputs.read("tallies", affected_partitions)
            .filter("qualifies")
            .drop("qualifies")
        )
        outputs.rewrite(
            "cities", affected_partitions, qualifying_df, year_city_partition
        )

    return store_batches(
        feed,
        path,
        process_batch,
        rule=rule,
        partition_days=partition_days,
        buckets=buckets,
    )


def track_seasonal_ranking(
    feed: DataFrame,
    path: str,
    clock: LocalClock,
    rule: SeasonRule = SeasonRule(),
    buckets: int = 256,
) -> DataStreamWriter:
    """Maintain each city's seasonal ``totals`` for the rule's two years, and recompute ``ranking`` when they change."""

    def process_batch(batch_df: DataFrame, outputs: Outputs) -> None:
        # Store totals without the nation, so that correcting a city's nation does not split its totals.
        midday_df = seasons.filter_midday_readings(
            batch_df, clock, rule, rule.years
        ).drop("nation")
        new_df = checkpoint(seasons.seasonal_totals(midday_df))
        affected_partitions = outputs.merge(
            "totals", new_df, seasons.add_totals, partition_by_city(buckets)
        )
        if affected_partitions or "ranking" not in outputs:
            nations_df = clock.cities.rows.select("city", "nation")
            outputs.replace(
                "ranking",
                seasons.get_top_cities(
                    outputs.read("totals").join(nations_df, "city"), rule
                ),
            )

    return store_batches(feed, path, process_batch, rule=rule, buckets=buckets)


def track_nation_windows(
    feed: DataFrame,
    path: str,
    nations: Lookup,
    length: str = "6 hours",
    slide: str = "3 hours",
    late_hours: float = 48,
    partition_days: int = 1,
) -> DataStreamWriter:
    """Maintain each nation's temperature aggregates over sliding ``windows``.

    Lateness is based on a row's own ``observed_at`` and ``received_at``, so the result is independent of arrival order.
    """

    def merge_windows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        weighted_mean = (F.sum(col("n") * col("t_mean")) / F.sum("n")).alias("t_mean")
        grouped = existing_df.unionByName(new_df).groupBy("nation", "window_start")
        return grouped.agg(
            F.sum("n").alias("n"),
            weighted_mean,
            F.min("t_min").alias("t_min"),
            F.max("t_max").alias("t_max"),
        )

    def process_batch(batch_df: DataFrame, outputs: Outputs) -> None:
        windows_df = (
            nations.attach(
                climate.filter_valid_temperatures(batch_df).filter(
                    ~is_late_arrival(late_hours)
                )
            )
            .dropna(subset="nation")
            .groupBy(
                "nation",
                window("observed_at", length, slide).start.alias("window_start"),
            )
            .agg(count("*").alias("n"), *climate.temperature_aggregates())
        )
        outputs.merge(
            "windows",
            checkpoint(windows_df),
            merge_windows,
            partition_by_date("window_start", partition_days),
        )

    settings = {
        "length": length,
        "slide": slide,
        "late_hours": float(late_hours),
        "partition_days": partition_days,
    }
    return store_batches(feed, path, process_batch, **settings)


def track_latest_conditions(
    feed: DataFrame, path: str, buckets: int = 256
) -> DataStreamWriter:
    """Maintain ``conditions``: each city's latest valid temperature and description, with their observation times.

    ``records`` stores the source messages, which incoming messages are compared against.
    """

    def build_record(measure: str, is_valid: Column) -> Column:
        return when(
            is_valid, struct("observed_at", "received_at", "reading_id", measure)
        ).alias(measure)

    def get_latest_records(records_df: DataFrame) -> DataFrame:
        return records_df.groupBy("city").agg(
            *[F.max(measure).alias(measure) for measure in _MEASURE_COLUMNS]
        )

    def process_batch(batch_df: DataFrame, outputs: Outputs) -> None:
        record_cols = map(
            build_record, _MEASURE_COLUMNS, (has_valid_temperature(), has_description())
        )
        new_df = checkpoint(
            get_latest_records(
                batch_df.filter(has_city_and_time()).select("city", *record_cols)
            )
        )
        affected_partitions = outputs.merge(
            "records",
            new_df,
            lambda a, b: get_latest_records(a.unionByName(b)),
            partition_by_city(buckets),
        )
        select_exprs = [
            expr
            for name in _MEASURE_COLUMNS
            for expr in (f"{name}.{name}", f"{name}.observed_at AS {name}_at")
        ]
        conditions_df = outputs.read("records", affected_partitions).selectExpr(
            "city", *select_exprs
        )
        outputs.rewrite(
            "conditions", affected_partitions, conditions_df, partition_by_city(buckets)
        )

    return store_batches(feed, path, process_batch, buckets=buckets)


def track_station_sessions(
    feed: DataFrame, path: str, gap_hours: float = 36, partition_days: int = 28
) -> DataStreamWriter:
    """Maintain each station's ``sessions``, including open ones. Late data that fills a gap merges two sessions.

    Spark's session windows emit a session only after a watermark closes it, so the output table holds the state. It
    is partitioned by session end time, and each batch skips partitions whose sessions ended too early to be extended.
    """
    partition_expr = partition_by_date("last_observed", partition_days)

    def process_batch(batch_df: DataFrame, outputs: Outputs) -> None:
        new_df = checkpoint(series.sessions(batch_df, gap_hours))
        outputs.create("sessions", new_df.schema)
        (earliest_partition,) = new_df.agg(
            partition_by_date(
                F.min("first_observed") - hours(gap_hours), partition_days
            ).cast("string")
        ).first()
        if earliest_partition is not None:
            affected_partitions = [
                name
                for name in outputs.partitions("sessions")
                if name >= earliest_partition
            ]
            merged_df = series.join_sessions(
                outputs.read("sessions", affected_partitions).unionByName(new_df),
                gap_hours,
            )
            outputs.rewrite("sessions", affected_partitions, merged_df, partition_expr)

    return store_batches(
        feed, path, process_batch, gap_hours=gap_hours, partition_days=partition_days
    )
