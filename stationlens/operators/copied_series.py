"""Near-duplicate detection for city temperature series, e.g. when one sensor is listed under two names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    month,
    struct,
    xxhash64,
    year,
)

from stationlens.operators.lookup import Lookup
from stationlens.sources.scratch import materialize

_MONTH_COLUMNS = ("year", "month")
_SERIES_COLUMNS = ("city", *_MONTH_COLUMNS)
_POINT_COLUMNS = ("observed_at", "temperature")
# These MinHash LSH parameters give a false-negative rate of about 0.1% at a Jaccard similarity of 0.8.
_BANDS, _BAND_LENGTH = 13, 4


def find_duplicate_series(temperatures: DataFrame, min_shared: int = 24) -> DataFrame:
    """Return city pairs with at least ``min_shared`` common points and Jaccard similarity >= 0.8 in a UTC month.

    A point is a distinct (time, value) pair. Only series that share an LSH bucket are compared, and all counts are
    exact. Identical series are always found, and are reduced to one representative before points are compared.
    """
    month_cols = year("observed_at").alias("year"), month("observed_at").alias("month")
    points = temperatures.select("city", *month_cols, *_POINT_COLUMNS)
    buckets = _find_shared_buckets(points, min_shared)
    points = materialize(
        Lookup(buckets.select(*_SERIES_COLUMNS).distinct(), *_SERIES_COLUMNS)
        .attach(points, "left_semi")
        .distinct()
    )

    digest = struct(
        *[bit_xor(xxhash64(lit(seed), *_POINT_COLUMNS)) for seed in range(2)]
    ).alias("digest")
    series = points.groupBy(*_SERIES_COLUMNS).agg(count("*").alias("n"), digest)
    representatives = materialize(
        series.groupBy(*_MONTH_COLUMNS, "n", "digest").agg(F.min("city").alias("model"))
    )
    members = materialize(
        series.join(representatives, [*_MONTH_COLUMNS, "n", "digest"]).drop("digest")
    )

    buckets = buckets.join(
        members.filter("city = model"), list(_SERIES_COLUMNS), "left_semi"
    )
    candidates = (
        _rename_city_column(buckets, "a")
        .join(_rename_city_column(buckets, "b"), ["bucket", *_MONTH_COLUMNS])
        .filter("a < b")
    )
    candidates = candidates.drop("bucket").distinct()
    shared_points = candidates.join(
        _rename_city_column(points, "a"), ["a", *_MONTH_COLUMNS]
    ).join(_rename_city_column(points, "b"), ["b", *_MONTH_COLUMNS, *_POINT_COLUMNS])
    self_pairs = representatives.selectExpr(
        "model AS a", "model AS b", *_MONTH_COLUMNS, "n AS n_shared"
    )
    pairs = (
        shared_points.groupBy("a", "b", *_MONTH_COLUMNS)
        .agg(count("*").alias("n_shared"))
        .unionByName(self_pairs)
    )

    for side in "ab":
        side_members = members.selectExpr(
            f"model AS {side}", *_MONTH_COLUMNS, f"struct(city, n) AS of_{side}"
        )
        pairs = pairs.join(side_members, [side, *_MONTH_COLUMNS])
    first = least("of_a", "of_b")
    second = greatest("of_a", "of_b")
    n_shared = col("n_shared")
    is_duplicate = (n_shared >= min_shared) & (
        5 * n_shared >= 4 * (first.n + second.n - n_shared)
    )
    city_cols = first.city.alias("city_a"), second.city.alias("city_b")
    count_cols = first.n.alias("n_a"), second.n.alias("n_b"), n_shared
    return (
        pairs.filter(is_duplicate)
        .filter("a <> b OR of_a < of_b")
        .select(*city_cols, *_MONTH_COLUMNS, *count_cols)
    )


def _find_shared_buckets(points: DataFrame, min_points: int) -> DataFrame:
    """Return one row per series and LSH ``bucket`` that it shares with another series.

    Duplicate points do not affect a MinHash signature, so no shuffle is needed to deduplicate them.
    """
    hashed = points.withColumn("point", xxhash64(*_POINT_COLUMNS))
    minhashes = [
        F.min(xxhash64("point", lit(seed))) for seed in range(_BANDS * _BAND_LENGTH)
    ]
    band_hashes = array(
        *[xxhash64(*minhashes[band::_BANDS]) for band in range(_BANDS)]
    ).alias("buckets")
    signatures = (
        hashed.groupBy(*_SERIES_COLUMNS)
        .agg(band_hashes, count("*").alias("n"))
        .filter(col("n") >= min_points)
    )
    buckets = materialize(
        signatures.select(*_SERIES_COLUMNS, explode("buckets").alias("bucket"))
    )
    return materialize(
        buckets.join(
            buckets.groupBy("bucket").count().filter("count > 1"), "bucket", "left_semi"
        )
    )


def _rename_city_column(df: DataFrame, new_name: str) -> DataFrame:
    return df.withColumnRenamed("city", new_name)
