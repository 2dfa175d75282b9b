"""An exact nearest-neighbour join on planar coordinates that avoids a cross join.

Small target sets are broadcast as IDs and coordinates only, so the points are not shuffled. Larger sets are spatially
partitioned into balanced tiles, and each point is shuffled to the tiles that may contain its nearest targets.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from stationlens.operators.box_tree import (
    LEAF_SIZE,
    BoxTree,
    distance_sort_keys,
    group_by_location,
    to_matrix,
)
from stationlens.operators.lookup import Lookup
from stationlens.operators.numbering import top_k_per_group, add_row_number
from stationlens.rules import COMPARED_DECIMALS
from stationlens.session import BROADCAST_TARGETS_KEY, GROUP_ROWS_KEY, limit
from stationlens.sources.scratch import materialize

_CELL_COLUMNS = ("_tile", "_slice", "_part")


def nearest_join(
    points: DataFrame,
    targets: DataFrame,
    key_cols: Sequence[str],
    target_key: str,
    k: int = 1,
    decimals: int | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Left-join each point to its ``k`` nearest targets, adding ``distance`` and ``rank``.

    Both sides have ``lat`` and ``lon``; the result keeps the point's. ``key_cols`` identifies a point and ``target_key``
    a target. Distances are compared to ``decimals`` places if given, and ties are broken by the lowest ``target_key``.
    Points that lack coordinates or fail the ``only`` predicate are kept but excluded from the search.
    """
    if isinstance(targets.schema[target_key].dataType, IntegralType):
        targets = targets.withColumn("_id", col(target_key).cast("long"))
    else:
        targets = add_row_number(targets, [], [col(target_key)], "_id")
    has_coords = col("lat").isNotNull() & col("lon").isNotNull()
    query_points = points.withColumn(
        "_at",
        when(has_coords if only is None else has_coords & only, array("lat", "lon")),
    )
    target_points = targets.withColumn("_at", array("lat", "lon")).drop("lat", "lon")
    return NearestSearch(key_cols, k, decimals).join(query_points, target_points)


def find_nearest_neighbours(points: DataFrame, key: str, k: int) -> DataFrame:
    """Return each point's ``k`` nearest other points as ``key``, ``rank``, ``neighbour`` and ``distance``."""
    points = points.select(key, "lat", "lon")
    matches = nearest_join(
        points,
        points.toDF("neighbour", "lat", "lon"),
        [key],
        "neighbour",
        k + 1,
        COMPARED_DECIMALS,
    )
    neighbours = matches.filter(col("neighbour") != col(key))
    return top_k_per_group(neighbours, [key], ["rank"], k).select(
        key, "rank", "neighbour", "distance"
    )


@dataclass(frozen=True)
class NearestSearch:
    """The k-nearest-neighbour search used by :func:`nearest_join`. Supports any number of dimensions."""

    key: Sequence[str]
    k: int = 1
    decimals: int | None = None
    dimensions: int = 2

    def join(self, points: DataFrame, targets: DataFrame) -> DataFrame:
        """Join each point to its nearest targets, adding ``distance``, ``rank`` and the targets' other columns.

        Both sides have ``_at``, an array of finite coordinates that may be null for points. Targets also have a long
        ``_id``, which breaks ties and must be unique if they have other columns.
        """
        target_coords = targets.select("_id", "_at")
        target_attributes = targets.drop("_at")
        broadcast_limit = limit(points.sparkSession, BROADCAST_TARGETS_KEY)
        collected_targets = target_coords.limit(broadcast_limit + 1).toArrow()
        fits_broadcast = len(collected_targets) <= broadcast_limit
        matches = (
            self._in_place(points, self._tree(collected_targets))
            if fits_broadcast
            else self._in_tiles(points, target_coords)
        )
        if target_attributes.columns == ["_id"]:
            return matches.drop("_id")
        if fits_broadcast:
            return matches.join(broadcast(target_attributes), "_id", "left").drop("_id")
        return Lookup(target_attributes, "_id").attach(matches, "left").drop("_id")

    def _tree(self, targets: pa.Table) -> BoxTree:
        return BoxTree.build(
            to_matrix(targets["_at"], self.dimensions),
            targets["_id"].to_numpy(),
            self.k,
        )

    def _in_place(self, points: DataFrame, target_tree: BoxTree) -> DataFrame:
        get_tree = _broadcast_tree(points.sparkSession, target_tree)
        dimensions = self.dimensions
        decimals = self.decimals

        @arrow_udf("array<struct<_id: long, distance: double>>")
        def search(locations: pa.Array) -> pa.Array:
            point_indices, *hits = get_tree().nearest(
                to_matrix(locations, dimensions), decimals
            )
            return group_by_location(
                locations,
                point_indices,
                pa.StructArray.from_arrays(hits, ["_id", "distance"]),
            )

        matches = points.select(
            "*", posexplode_outer(search("_at")).alias("_index", "_hit")
        )
        return matches.selectExpr(
            "* EXCEPT (_at, _index, _hit)", "_hit.*", "_index + 1 AS rank"
        )

    def _in_tiles(self, points: DataFrame, targets: DataFrame) -> DataFrame:
        spark = points.sparkSession
        k = self.k
        dimensions = self.dimensions
        decimals = self.decimals
        tiled_targets, tile_tree = self._cut_into_tiles(targets)
        get_tree = _broadcast_tree(spark, tile_tree)

        @arrow_udf("array<long>")
        def find_candidate_tiles(locations: pa.Array) -> pa.Array:
            point_indices, tile_ids = get_tree().reachable(
                to_matrix(locations, dimensions)
            )
            return group_by_location(locations, point_indices, pa.array(tile_ids))

        def search(cell_points: pa.Table, cell_targets: pa.Table) -> pa.Table:
            cell_tree = BoxTree.build(
                to_matrix(cell_targets["_at"], dimensions),
                cell_targets["_id"].to_numpy(),
                k,
            )
            point_indices, target_ids, distances = cell_tree.nearest(
                to_matrix(cell_points["_at"], dimensions), decimals
            )
            matched = (
                cell_points.drop_columns(["_at", *_CELL_COLUMNS])
                .take(point_indices)
                .append_column("_id", [target_ids])
            )
            return matched.append_column("distance", [distances]).append_column(
                "_order", [distance_sort_keys(distances, decimals)]
            )

        tiled_points = materialize(
            points.withColumn("_tile", explode_outer(find_candidate_tiles("_at")))
        )
        skipped_points = tiled_points.filter("_tile IS NULL").selectExpr(
            "* EXCEPT (_at, _tile)",
            "bigint(NULL) AS _id",
            "double(NULL) AS distance",
            "double(NULL) AS _order",
        )
        point_groups, target_groups = _group_by_cell(
            tiled_points, tiled_targets, self.key
        )
        matches = point_groups.cogroup(target_groups).applyInArrow(
            search, skipped_points.schema
        )
        ranked = top_k_per_group(matches, self.key, ["_order", "_id"], k)
        return materialize(
            ranked.unionByName(skipped_points, allowMissingColumns=True).drop("_order")
        )

    def _cut_into_tiles(self, targets: DataFrame) -> tuple[DataFrame, BoxTree]:
        """Assign each target a ``_tile``. Tiles are the leaves of a tree built on a sample, so they adapt to density."""
        spark = targets.sparkSession
        dimensions = self.dimensions
        # Among targets with identical coordinates, only the k lowest IDs can appear in the result.
        candidates = materialize(
            top_k_per_group(targets, ["_at"], ["_id"], self.k).drop("rank")
        )
        desired_fraction = max(LEAF_SIZE, self.k) / limit(spark, GROUP_ROWS_KEY)
        sample_fraction = min(
            desired_fraction,
            limit(spark, BROADCAST_TARGETS_KEY) / candidates.count(),
            1.0,
        )
        sample_tree = self._tree(candidates.sample(sample_fraction, seed=0).toArrow())
        get_tree = _broadcast_tree(spark, sample_tree)

        @arrow_udf("long")
        def assign_tile(locations: pa.Array) -> pa.Array:
            return pa.array(get_tree().home(to_matrix(locations, dimensions)))

        tiled_targets = materialize(candidates.withColumn("_tile", assign_tile("_at")))
        bounds = [
            array(*[agg_fn(col("_at")[axis]) for axis in range(dimensions)])
            for agg_fn in (F.min, F.max)
        ]
        tile_ids, mins, maxs = (
            tiled_targets.groupBy("_tile").agg(*bounds).toArrow().columns
        )
        return tiled_targets, sample_tree.widened(
            tile_ids.to_numpy(),
            to_matrix(mins, dimensions),
            to_matrix(maxs, dimensions),
        )


def _group_by_cell(
    tiled_points: DataFrame, tiled_targets: DataFrame, key_cols: Sequence[str]
) -> list[GroupedData]:
    """Group both sides by tile, salting oversized tiles by ``_slice`` for points and ``_part`` for targets."""
    group_rows = limit(tiled_points.sparkSession, GROUP_ROWS_KEY)
    slice_counts = tiled_points.groupBy("_tile").agg(
        ceil(count("*") / group_rows).alias("_slice")
    )
    part_counts = tiled_targets.groupBy("_tile").agg(
        ceil(count("*") / (2 * group_rows)).alias("_part")
    )
    # Safe to broadcast: there is one row per tile, and the tile count is below the broadcast limit for targets.
    salt_counts = broadcast(materialize(slice_counts.join(part_counts, "_tile")))

    def salt_and_group(
        df: DataFrame, hash_cols: Sequence[str], salt_col: str, replica_col: str
    ) -> GroupedData:
        salted = df.join(salt_counts, "_tile").withColumn(
            salt_col, pmod(xxhash64(*hash_cols), col(salt_col))
        )
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        ).groupBy(*_CELL_COLUMNS)

    return [
        salt_and_group(tiled_points, key_cols, "_slice", "_part"),
        salt_and_group(tiled_targets, ["_id"], "_part", "_slice"),
    ]


def _broadcast_tree(spark: SparkSession, tree: BoxTree) -> Callable[[], BoxTree]:
    broadcast_fields = spark.sparkContext.broadcast(tuple(tree))
    return lambda: BoxTree(*broadcast_fields.value)
