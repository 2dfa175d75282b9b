"""Mean estimators that are robust to outliers or uneven coverage."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    greatest,
    least,
    lit,
    month,
    sequence,
    sign,
    size,
    sqrt,
    struct,
    when,
    year,
)

from stationlens.functions.clock import epoch_days
from stationlens.operators.climate import filter_valid_temperatures
from stationlens.operators.lookup import Lookup
from stationlens.rules import FREEZING_KELVIN, VALID_KELVIN
from stationlens.session import GROUP_ROWS_KEY, limit
from stationlens.sources.scratch import checkpoint, materialize

_CITY_MONTH_KEYS = ["city", "year", "month"]
_STATE_COLUMN_TYPES = {
    "low": "double",
    "high": "double",
    "mean": "double",
    "kept": "long",
    "removed": "long",
    "steps": "int",
    "done": "boolean",
}


def sigma_clipped_means(
    readings: DataFrame, sigmas: float = 3.0, margin: float = 0.001
) -> DataFrame:
    """Compute the mean per city and UTC month, iteratively removing outliers until convergence.

    An outlier lies more than ``sigmas`` sample standard deviations plus ``margin`` from the mean of the remaining
    values. Those values always form an interval, so clipping runs on a histogram. A month with few distinct values
    is clipped to convergence within a single row; a larger one needs a distributed pass per iteration.
    """
    observed_at = col("observed_at")
    temperatures = filter_valid_temperatures(readings).select(
        "city",
        year(observed_at).alias("year"),
        month(observed_at).alias("month"),
        "temperature",
    )
    histogram = materialize(
        temperatures.groupBy(*_CITY_MONTH_KEYS, "temperature").count()
    )
    bin_counts = histogram.groupBy(*_CITY_MONTH_KEYS).agg(
        F.count("*").alias("n_values")
    )
    large_groups = Lookup(
        bin_counts.filter(
            col("n_values") > limit(readings.sparkSession, GROUP_ROWS_KEY)
        ).select(*_CITY_MONTH_KEYS),
        *_CITY_MONTH_KEYS,
    )

    clipper = _SigmaClipper(sigmas, margin)
    results = [
        clipper.within_rows(large_groups.attach(histogram, "left_anti")),
        *clipper.in_passes(histogram, large_groups),
    ]
    state = col("state")
    return reduce(DataFrame.unionByName, results).select(
        *_CITY_MONTH_KEYS,
        state.kept.alias("n_kept"),
        state.removed.alias("n_removed"),
        state.mean.alias("t_mean"),
        state.steps.alias("rounds"),
    )


class _SigmaClipper:
    """Iterative sigma clipping that runs the same update either within a row or in distributed passes.

    The ``state`` struct holds the clipping bounds and the statistics from the last iteration.
    """

    def __init__(self, sigmas: float, margin: float) -> None:
        self._sigmas, self._margin = sigmas, margin

    def within_rows(self, histogram: DataFrame) -> DataFrame:
        def add_terms(sums: Column, terms: list[Column]) -> Column:
            return array(*[sums[power] + term for power, term in enumerate(terms)])

        def run_iteration(state: Column, _: Column) -> Column:
            next_state = aggregate(
                F.filter(
                    "bins",
                    lambda entry: entry.temperature.between(state.low, state.high),
                ),
                lit([0.0, 0.0, 0.0]),
                lambda sums, entry: add_terms(
                    sums, self._terms(state, entry.temperature, entry["count"])
                ),
                lambda sums: self._advance(state, sums[0], sums[1], sums[2]),
            )
            return when(state.done, state).otherwise(next_state)

        collected_bins = histogram.groupBy(*_CITY_MONTH_KEYS).agg(
            collect_list(struct("temperature", "count")).alias("bins")
        )
        # Every iteration except the first and the last removes at least one bin, which bounds the iteration count.
        iterations = sequence(lit(0), size("bins"))
        return collected_bins.select(
            *_CITY_MONTH_KEYS,
            aggregate(iterations, self._start(), run_iteration).alias("state"),
        )

    def in_passes(self, histogram: DataFrame, city_months: Lookup) -> list[DataFrame]:
        if city_months.is_empty:
            return []
        state = col("state")
        bins = materialize(city_months.attach(histogram, "left_semi"))
        sums = [
            F.sum(term) for term in self._terms(state, col("temperature"), col("count"))
        ]
        converged = []
        pending = city_months.rows.withColumn("state", self._start())
        while not pending.isEmpty():
            inliers = (
                Lookup(pending, *_CITY_MONTH_KEYS)
                .attach(bins)
                .filter(col("temperature").between(state.low, state.high))
            )
            group_sums = inliers.groupBy(*_CITY_MONTH_KEYS, "state").agg(
                array(*sums).alias("sums")
            )
            next_state = self._advance(
                state, *[col("sums")[power] for power in range(3)]
            )
            states = materialize(
                group_sums.select(*_CITY_MONTH_KEYS, next_state.alias("state"))
            )
            converged.append(states.filter(state.done))
            pending = states.filter(~state.done)
        return converged

    @staticmethod
    def _start() -> Column:
        low, high = VALID_KELVIN
        return _state(
            low=low,
            high=high,
            mean=FREEZING_KELVIN,
            kept=0,
            removed=0,
            steps=0,
            done=False,
        )

    @staticmethod
    def _terms(state: Column, temperature: Column, count: Column) -> list[Column]:
        """Return a bin's moment terms, centred on the previous mean to keep the sum of squares numerically stable."""
        deviation = temperature - state.mean
        return [count.cast("double"), count * deviation, count * deviation * deviation]

    def _advance(
        self, state: Column, n: Column, sum_deviations: Column, sum_squares: Column
    ) -> Column:
        mean = state.mean + sum_deviations / n
        variance = F.abs(sum_squares - sum_deviations * sum_deviations / n) / greatest(
            n - 1, lit(1)
        )
        max_deviation = self._sigmas * sqrt(variance) + self._margin
        n_removed = greatest(state.kept - n, lit(0))
        return _state(
            low=greatest(state.low, mean - max_deviation),
            high=least(state.high, mean + max_deviation),
            mean=mean,
            kept=n,
            removed=state.removed + n_removed,
            steps=state.steps + sign(n_removed),
            done=n == state.kept,
        )


def _state(**fields: Column | float | bool) -> Column:
    return struct(
        *[
            lit(fields[name]).cast(data_type).alias(name)
            for name, data_type in _STATE_COLUMN_TYPES.items()
        ]
    )


def compute_coverage_adjusted_means(
    readings: DataFrame, nations: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Compute each station's raw mean and its mean adjusted for its nation's daily weather effects.

    Station means and daily effects are fitted alternately, starting from zero effects. The station-day rows keep
    their partitioning throughout: only the small effects table is shuffled between iterations.
    """
    station_keys = ["nation", "station_id"]
    day_keys = ["nation", "day"]
    with_nation = Lookup(nations.select("city", "nation").dropna(), "city").attach(
        filter_valid_temperatures(readings)
    )
    daily_means = with_nation.groupBy(
        *station_keys, epoch_days("observed_at").alias("day")
    ).agg(avg("temperature").alias("value"))
    # A station has at most one row per day, so it is safe to partition by station.
    daily_means = (
        daily_means.repartition(*station_keys)
        .sortWithinPartitions(*station_keys)
        .persist()
    )
    try:
        station_mean = avg(col("value") - col("effect"))
        with_effects = daily_means.withColumn("effect", lit(0.0))
        for _ in range(n_iterations - 1):
            residuals = with_effects.withColumn(
                "residual",
                col("value") - station_mean.over(Window.partitionBy(*station_keys)),
            )
            with_effects = Lookup(
                residuals.groupBy(*day_keys).agg(avg("residual").alias("effect")),
                *day_keys,
            ).attach(daily_means)
        means = with_effects.groupBy(*station_keys).agg(
            F.count("*").alias("n_days"),
            avg("value").alias("raw_mean"),
            station_mean.alias("adjusted_mean"),
        )
        return checkpoint(means)
    finally:
        daily_means.unpersist()
