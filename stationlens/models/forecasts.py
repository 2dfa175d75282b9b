"""Next-day forecasts per city. To avoid leakage, features use only earlier dates and training only earlier years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    lit,
    signum,
    sin,
    sqrt,
    unix_date,
    when,
)

from stationlens.functions.clock import yearly_angle
from stationlens.functions.weather import has_valid_temperature, is_midday
from stationlens.models.training import FIRST_TEST_YEAR, fit_linear, fit_logistic
from stationlens.operators.clear_sky import is_clear
from stationlens.operators.local_time import LocalClock
from stationlens.rules import ClearSkyRule, SeasonRule
from stationlens.sources.scratch import checkpoint

# The previous day's fraction of clear readings is computed from each of these local hours until midnight.
_EVENING_STARTS = (0, 12, 18, 22)


def forecast_midday_temperature(
    readings: DataFrame,
    clock: LocalClock,
    year: int = FIRST_TEST_YEAR,
    rule: SeasonRule = SeasonRule(),
) -> DataFrame:
    """Predict the mean midday temperature for each day in ``year`` that follows an observed day.

    The model predicts the day-over-day change from reversion to the mean of recent weeks and from seasonal drift.
    The cities in ``clock`` must have a ``lat`` column.
    """
    midday = clock.localize(
        readings.filter(has_valid_temperature(rule.valid_range))
    ).filter(is_midday(rule))
    daily = midday.groupBy("city", "lat", "local_date")
    lag_features = {
        name: _trailing_mean(col("actual"), n)
        for name, n in (("previous", 1), ("week", 7), ("month", 28))
    }
    examples = checkpoint(
        daily.agg(avg("temperature").alias("actual"))
        .withColumns(lag_features)
        .dropna(subset="previous")
    )

    previous = col("previous")
    angle = yearly_angle("local_date")
    seasonal_terms = [
        trig_fn(angle) * scale
        for trig_fn in (sin, cos)
        for scale in (col("lat"), signum("lat"))
    ]
    features = [col("week") - previous, col("month") - previous, *seasonal_terms]
    predicted_change = fit_linear(
        examples.filter(F.year("local_date") < year), features, col("actual") - previous
    )
    test_set = examples.filter(F.year("local_date") == year)
    return test_set.select(
        "city",
        "local_date",
        "previous",
        "actual",
        (previous + predicted_change).alias("predicted"),
    )


def evaluate_temperature_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a persistence baseline that predicts the previous day's value."""
    model, baseline = (
        sqrt(avg((col(pred_col) - col("actual")) ** 2))
        for pred_col in ("predicted", "previous")
    )
    return forecasts.agg(
        count("*").alias("n"),
        model.alias("model_rmse"),
        baseline.alias("baseline_rmse"),
    )


def forecast_clear_days(
    descriptions: DataFrame,
    clock: LocalClock,
    year: int = FIRST_TEST_YEAR,
    rule: ClearSkyRule = ClearSkyRule(),
) -> DataFrame:
    """Predict the ``probability`` that each day in ``year`` is clear.

    Both the day and the previous day need at least ``rule.min_readings`` readings. Weather is autocorrelated, so the
    features focus on the end of the previous day. ``base_rate`` is the fraction of clear days in the training set.
    """
    clear_flag = is_clear(rule).cast("double")
    clear_rates = {
        f"from_{hour}": avg(when(col("local_hour") >= hour, clear_flag))
        for hour in _EVENING_STARTS
    }
    daily = (
        clock.localize(descriptions)
        .groupBy("city", "local_date")
        .agg(
            count("*").alias("n"),
            (F.sum(clear_flag) >= rule.min_readings).alias("is_clear"),
            *[rate.alias(name) for name, rate in clear_rates.items()],
        )
    )
    lag_features = {
        name: _trailing_mean(coalesce(name, "from_0"), 1) for name in clear_rates
    }
    lag_features["month"] = _trailing_mean(col("is_clear").cast("double"), 28)
    examples = checkpoint(
        daily.filter(col("n") >= rule.min_readings)
        .withColumns(lag_features)
        .dropna(subset="from_0")
    )

    train_set = examples.filter(F.year("local_date") < year)
    probability = fit_logistic(
        train_set, [col(name) for name in lag_features], col("is_clear")
    )
    base_rate = coalesce(
        train_set.agg(avg(col("is_clear").cast("double"))).scalar(), lit(0.5)
    )
    return examples.filter(F.year("local_date") == year).select(
        "city",
        "local_date",
        "is_clear",
        probability.alias("probability"),
        base_rate.alias("base_rate"),
    )


def evaluate_clear_day_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the Brier score of the model and of a baseline that always predicts the base rate."""
    outcome = col("is_clear").cast("double")
    model, baseline = (
        avg((col(pred_col) - outcome) ** 2) for pred_col in ("probability", "base_rate")
    )
    return forecasts.agg(
        count("*").alias("n"),
        model.alias("model_brier"),
        baseline.alias("baseline_brier"),
    )


def _trailing_mean(value: Column, days: int) -> Column:
    return avg(value).over(
        Window.partitionBy("city")
        .orderBy(unix_date("local_date"))
        .rangeBetween(-days, -1)
    )
