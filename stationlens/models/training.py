"""Helpers for training and scoring models with a time-based train/test split."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit, zeroifnull

from stationlens.sources.outputs import Outputs

FIRST_TEST_YEAR = 2017

_RIDGE_PENALTY = 1e-3

_log = logging.getLogger(__name__)


def fit_linear(
    training: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a ridge regression and return its prediction as a column, or 0 if ``training`` is empty."""
    if training.isEmpty():
        return lit(0.0)
    model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(
        _build_training_set(training, features, label)
    )
    return _weighted_sum(model.intercept, model.coefficients, features)


def fit_logistic(
    training: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as a column, or 0.5 if ``training`` is empty."""
    if training.isEmpty():
        return lit(0.5)
    model = LogisticRegression(
        regParam=_RIDGE_PENALTY, family="binomial", tol=1e-4
    ).fit(_build_training_set(training, features, label))
    return 1 / (1 + exp(-_weighted_sum(model.intercept, model.coefficients, features)))


def report_scores(scores: DataFrame, path: str) -> None:
    """Write a single-row DataFrame of metrics to the ``scores`` output and log it."""
    with Outputs(scores.sparkSession, path) as outputs:
        outputs.replace("scores", scores)
    _log.info("scores in %s: %s", path, outputs.read("scores").first().asDict())


def _build_training_set(
    training: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*[zeroifnull(feature) for feature in features]))
    return training.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _weighted_sum(
    intercept: float, weights: Sequence[float], features: Sequence[Column]
) -> Column:
    return sum(
        (
            float(weight) * zeroifnull(feature)
            for weight, feature in zip(weights, features)
        ),
        lit(intercept),
    )
