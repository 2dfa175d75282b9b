"""Temperature imputation from each station's preceding and following readings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    hour,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from stationlens.functions.clock import epoch_periods, seconds_between
from stationlens.functions.weather import has_valid_temperature
from stationlens.models.training import FIRST_TEST_YEAR
from stationlens.operators.gathering import PARTITION_COLUMN, repartition_by_keys
from stationlens.operators.lookup import Lookup
from stationlens.operators.series import (
    current_readings,
    gather_blocks,
    with_neighbours,
)
from stationlens.rules import VALID_KELVIN
from stationlens.session import GROUP_ROWS_KEY, compact_series, limit
from stationlens.sources.scratch import materialize

# Fallback for a station with no other valid reading: the standard atmosphere temperature at sea level.
_DEFAULT_KELVIN = 288.15
# If neighbouring readings differ by more than this, one is an outlier, so only the one closer to the default is used.
_IMPLAUSIBLE_KELVIN = 60
# Hourly corrections are shrunk towards zero, as if this many extra readings had a zero residual.
_PRIOR_READINGS = 3
# A station whose row count exceeds this multiple of the in-memory group limit is split across several tasks.
_GROUPS_PER_STATION = 5


def estimate_temperatures(
    readings: DataFrame, year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return an ``estimate`` for every current reading, along with its ``measured`` and ``previous`` values.

    The estimate is a linear interpolation between the neighbouring valid readings, plus a correction per station and
    hour of day, trained on readings before ``year``. Training readings get out-of-fold corrections, with odd and even
    weeks as the folds, so a measured value never leaks into its own estimate.
    """
    keyed_readings = readings.drop("city", "description").dropna(
        subset=["station_id", "observed_at"]
    )
    max_rows = _GROUPS_PER_STATION * limit(readings.sparkSession, GROUP_ROWS_KEY)
    large_stations = Lookup(
        keyed_readings.groupBy("station_id").count().filter(col("count") > max_rows),
        "station_id",
    )
    with compact_series(readings.sparkSession):
        if large_stations.is_empty:
            return materialize(_estimate_by_station(keyed_readings, year))
        small_station_estimates = _estimate_by_station(
            large_stations.attach(keyed_readings, "left_anti"), year
        )
        return materialize(
            small_station_estimates.union(
                _estimate_in_blocks(
                    large_stations.attach(keyed_readings, "left_semi"), year
                )
            )
        )


def fill_missing_temperatures(estimates: DataFrame) -> DataFrame:
    """Fill missing temperatures with their estimates and flag those rows as ``estimated``."""
    return estimates.select(
        "station_id",
        "observed_at",
        coalesce("measured", "estimate").alias("temperature"),
        col("measured").isNull().alias("estimated"),
    )


def evaluate_estimates(estimates: DataFrame, year: int = FIRST_TEST_YEAR) -> DataFrame:
    """Compute the mean absolute error of the model and of a forward-fill baseline, from ``year`` onwards."""
    test_set = estimates.filter(F.year("observed_at") >= year).dropna(
        subset=["measured", "previous"]
    )
    model_mae, baseline_mae = (
        avg(F.abs(col(name) - col("measured"))) for name in ("estimate", "previous")
    )
    return test_set.agg(
        count("*").alias("n"),
        model_mae.alias("model_mae"),
        baseline_mae.alias("baseline_mae"),
    )


def _estimate_by_station(readings: DataFrame, year: int) -> DataFrame:
    """Fit and apply each station's corrections in one task with a single shuffle, returning its rows in time order."""
    series = _select_measurements(
        repartition_by_keys(readings, "station_id")
    ).withColumn("known", _non_null_measurement())
    time_window = Window.partitionBy("station_id", PARTITION_COLUMN).orderBy(
        "observed_at"
    )
    neighbour_exprs = {
        "previous": "lag(known) IGNORE NULLS",
        "next": "lead(known) IGNORE NULLS",
    }
    interpolated = _interpolate_readings(
        series.withColumns(
            {
                name: F.expr(expr).over(time_window)
                for name, expr in neighbour_exprs.items()
            }
        ),
        year,
    )
    hour_window = Window.partitionBy("station_id", "hour", PARTITION_COLUMN)
    estimates = _finalize_estimates(
        interpolated.select(
            "*", *_hourly_corrections(lambda agg: agg.over(hour_window))
        ),
        year,
    )
    return estimates.sortWithinPartitions("station_id", "observed_at")


def _estimate_in_blocks(readings: DataFrame, year: int) -> DataFrame:
    """Compute the same estimates as :func:`_estimate_by_station`, limiting each window partition to a few days."""
    series = _select_measurements(gather_blocks(readings, "station_id")).drop(
        PARTITION_COLUMN
    )
    interpolated = materialize(
        _interpolate_readings(with_neighbours(series, _non_null_measurement()), year)
    )
    corrections = interpolated.groupBy("station_id", "hour").agg(
        *_hourly_corrections(lambda agg: agg)
    )
    return _finalize_estimates(
        Lookup(corrections, "station_id", "hour").attach(interpolated), year
    )


def _select_measurements(partitioned: DataFrame) -> DataFrame:
    measured = when(has_valid_temperature(), col("temperature")).alias("measured")
    return current_readings(partitioned).select(
        "station_id", "observed_at", measured, PARTITION_COLUMN
    )


def _non_null_measurement() -> Column:
    return when(col("measured").isNotNull(), struct("observed_at", "measured"))


def _interpolate_readings(readings: DataFrame, year: int) -> DataFrame:
    """Add the interpolated ``line``, and the residual ``miss`` if both neighbours lie in one week before ``year``."""
    time, measured, before, after = (
        col(name) for name in ("observed_at", "measured", "previous", "next")
    )
    start, end = before.observed_at, after.observed_at
    fraction = try_divide(seconds_between(start, time), seconds_between(start, end))
    interpolated = _interpolate_linear(before.measured, after.measured, fraction)
    is_training_row = (F.year(end) < year) & (
        epoch_periods(start, 7) == epoch_periods(end, 7)
    )
    new_columns = {
        "hour": hour(time),
        "line": interpolated,
        "miss": when(is_training_row, measured - interpolated),
    }
    return (
        readings.withColumns(new_columns)
        .withColumn("previous", before.measured)
        .drop("next")
    )


def _fold_id() -> Column:
    return pmod(epoch_periods("observed_at", 7), lit(2))


def _hourly_corrections(per_hour: Callable[[Column], Column]) -> list[Column]:
    """Build corrections from all, even and odd weeks. ``per_hour`` scopes an aggregate to a station and hour of day."""

    def compute_correction(in_fold: Column) -> Column:
        residual = when(in_fold, col("miss"))
        return zeroifnull(per_hour(F.sum(residual))) / (
            per_hour(count(residual)) + _PRIOR_READINGS
        )

    fold_filters = {
        "all_weeks": lit(True),
        "even_weeks": _fold_id() == 0,
        "odd_weeks": _fold_id() == 1,
    }
    return [
        compute_correction(in_fold).alias(name)
        for name, in_fold in fold_filters.items()
    ]


def _finalize_estimates(modelled: DataFrame, year: int) -> DataFrame:
    correction = when(F.year("observed_at") >= year, col("all_weeks")).when(
        _fold_id() == 0, col("odd_weeks")
    )
    estimate = col("line") + correction.otherwise(col("even_weeks"))
    clamped = least(greatest(estimate, lit(VALID_KELVIN[0])), lit(VALID_KELVIN[1]))
    return modelled.select(
        "station_id", "observed_at", "measured", clamped.alias("estimate"), "previous"
    )


def _interpolate_linear(before: Column, after: Column, fraction: Column) -> Column:
    closest_to_default = when(
        F.abs(before - _DEFAULT_KELVIN) <= F.abs(after - _DEFAULT_KELVIN), before
    ).otherwise(after)
    interpolated = when(
        F.abs(after - before) > _IMPLAUSIBLE_KELVIN, closest_to_default
    ).otherwise(before + (after - before) * fraction)
    return coalesce(interpolated, before, after, lit(_DEFAULT_KELVIN))
