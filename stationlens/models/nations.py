"""Prediction of a city's nation from its coordinates when no geocoder is available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, ln, min_by, struct, try_divide

from stationlens.functions.weather import round_for_ordering
from stationlens.operators.nearest import nearest_join
from stationlens.sources.scratch import checkpoint

# Neighbours within this many degrees get comparable weights, so one mislabelled city nearby cannot dominate the vote.
_NEIGHBOURHOOD_DEGREES = 1.0


def predict_nations(
    positions: DataFrame, known_nations: DataFrame, k: int = 5
) -> DataFrame:
    """Return each unlabelled city's ``predicted_nation`` by distance-weighted ``k``-nearest-neighbour vote."""
    cities = checkpoint(positions.join(known_nations, "city", "left"))
    labelled = cities.dropna(subset="nation").withColumnRenamed("city", "voter")
    votes = nearest_join(
        cities.filter(col("nation").isNull()).drop("nation"),
        labelled,
        ["city"],
        "voter",
        k,
    )
    total_weight = F.sum((col("distance") + _NEIGHBOURHOOD_DEGREES) ** -3)
    nation_scores = votes.groupBy("city", "lat", "lon", "nation").agg(
        round_for_ordering(-ln(total_weight)).alias("doubt")
    )
    best_nation = min_by("nation", struct("doubt", "nation"))
    return nation_scores.groupBy("city", "lat", "lon").agg(
        best_nation.alias("predicted_nation")
    )


def compute_agreement_rate(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of cities whose ``predicted_nation`` matches their ``geocoded_nation``."""
    is_match = col("predicted_nation") == col("geocoded_nation")
    return predictions.agg(
        count("*").alias("n"),
        try_divide(count_if(is_match), count("*")).alias("agreement"),
    )
