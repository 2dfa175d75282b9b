"""Seasonal temperature curve fitting and climate clustering for cities."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    covar_pop,
    expr,
    greatest,
    hypot,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    zip_with,
)

from stationlens.functions.clock import yearly_angle
from stationlens.functions.weather import round_for_ordering
from stationlens.operators.climate import filter_valid_temperatures, compute_daily_means
from stationlens.operators.numbering import add_row_number
from stationlens.sources.scratch import checkpoint


def fit_seasonal_curves(readings: DataFrame) -> DataFrame:
    """Fit the annual harmonic ``level + a cos + b sin`` to the daily means of each city with data for all 12 months.

    The least-squares solution is computed from covariances, so all cities are fitted in a single aggregation.
    """
    angle = yearly_angle("utc_date")
    y = col("t_mean")
    cos = col("cos")
    sin = col("sin")
    cc, ss, cs, cy, sy = (
        covar_pop(*pair)
        for pair in ((cos, cos), (sin, sin), (cos, sin), (cos, y), (sin, y))
    )
    a = try_divide(cy * ss - sy * cs, cc * ss - cs * cs)
    b = try_divide(sy * cc - cy * cs, cc * ss - cs * cs)
    daily_means = compute_daily_means(readings).withColumns(
        {"cos": F.cos(angle), "sin": F.sin(angle)}
    )
    curves = daily_means.groupBy("city").agg(
        bit_count(bit_or(expr("shiftleft(1, month(utc_date))"))).alias("n_months"),
        count("*").alias("n_days"),
        (avg(y) - a * avg(cos) - b * avg(sin)).alias("level"),
        hypot(a, b).alias("amplitude"),
        sqrt(greatest(var_pop(y) - a * cy - b * sy, lit(0.0))).alias("rmse"),
    )
    return curves.filter("n_months = 12").drop("n_months")


def cluster_climates(
    readings: DataFrame, k: int = 4, tolerance: float = 1e-3
) -> DataFrame:
    """Cluster cities with data for all 12 months using k-means on their monthly mean temperatures.

    Clusters are initialized as ``k`` equal-sized groups from coldest to warmest, so no seed is needed and the result
    is never worse than that split. Iteration stops once the relative decrease in cost is at most ``tolerance``.
    """
    profiles = checkpoint(_compute_monthly_profiles(readings))
    months = [col("profile")[month] for month in range(12)]
    n_cities, sum_squares = profiles.agg(
        count("*"), F.sum(_squared_distance(lit([0.0] * 12)))
    ).first()
    ranked = add_row_number(
        profiles, [], [round_for_ordering("annual_mean"), col("city")], "place"
    )
    clustered = ranked.withColumn(
        "cluster", ((col("place") - 1) * k / max(n_cities, 1)).cast("int")
    )

    size = count("*").alias("size")
    centre = array(*[round_for_ordering(avg(month)) for month in months]).alias(
        "centre"
    )
    cost = math.inf
    while n_cities > k:
        clusters = sorted(clustered.groupBy("cluster").agg(size, centre).collect())
        prev_cost = cost
        cost = sum_squares - sum(
            cluster.size * math.hypot(*cluster.centre) ** 2 for cluster in clusters
        )
        if prev_cost - cost <= tolerance * abs(cost):
            break
        distances = transform(
            lit([cluster.centre for cluster in clusters]), _squared_distance
        )
        nearest_cluster = array_position(distances, array_min(distances)) - 1
        clustered = profiles.withColumn("cluster", nearest_cluster.cast("int"))
    return clustered.select("city", "annual_mean", "cluster")


def _compute_monthly_profiles(readings: DataFrame) -> DataFrame:
    by_city_month = filter_valid_temperatures(readings).groupBy(
        "city", F.month("observed_at").alias("month")
    )
    by_city = by_city_month.agg(avg("temperature").alias("mean")).groupBy("city")
    profile = sort_array(collect_list(struct("month", "mean"))).getField("mean")
    return by_city.agg(
        profile.alias("profile"), avg("mean").alias("annual_mean")
    ).filter(F.size("profile") == 12)


def _squared_distance(centre: Column) -> Column:
    diffs = zip_with("profile", centre, lambda x, y: x - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
