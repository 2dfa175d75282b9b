"""Near-duplicate clustering using LSH over BagMinHash signatures, verified by exact multiset overlap.

Candidate pairs are never enumerated. Bags that share an LSH bucket, directly or transitively, form a *candidate
group*. One task verifies each group and returns a tree for each cluster in it. Boilerplate and heavily duplicated
texts make some groups too large for one task. These are split without losing matches: first by prefix filtering on
rare shingles, then into tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from stationlens.llm.bag_minhash import ShingleBags
from stationlens.llm.documents import row_key, utf8_text
from stationlens.llm.words import binary_array, chain, list_array, iter_text_blocks
from stationlens.operators.components import connected_components
from stationlens.sources.scratch import materialize

_EDGES_PER_TASK = 400_000
# Approximate maximum number of texts per tile, regardless of how short they are.
_TEXTS_PER_TILE = 1000
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose word shingles have a weighted Jaccard similarity of at least ``threshold``.

    With the default bands, the LSH false negative rate at a similarity of exactly 0.8 is three in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_length: int = 5

    @property
    def overlap_share(self) -> float:
        """The minimum overlap for two bags to match, as a fraction of the sum of their sizes."""
        return self.threshold / (1 + self.threshold)

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 1 << 17):
            bags = ShingleBags(block["text"].to_pylist(), self.shingle_words)
            row_offsets = np.arange(len(block) + 1)
            signatures = bags.signatures(self.bands * self.band_length).view(np.uint64)
            buckets = reduce(chain, signatures.reshape(-1, self.band_length).T).view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "text_hash": block["text_hash"],
                    "bag": binary_array(bags.digests().tobytes(), 16 * row_offsets),
                    "size": bags.sizes,
                    "buckets": list_array(buckets, self.bands * row_offsets),
                }
            )

    def elements(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            bags = ShingleBags(block["text"].to_pylist(), self.shingle_words)
            nodes = np.repeat(block["node"].to_numpy(), bags.sizes)
            sizes = np.repeat(bags.sizes, bags.sizes)
            yield pa.record_batch(
                {"bucket": bags.elements().view(np.int64), "node": nodes, "size": sizes}
            )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return each ``node`` with the ``root`` of its cluster within the tile. A ``pivot`` is always a root."""
        if "pivot" in tile.column_names:
            tile = tile.take(
                np.argsort(tile["node"].to_numpy() != tile["pivot"].to_numpy())
            )
        bags = ShingleBags(tile["text"].to_pylist(), self.shingle_words)
        scaled_sizes = self.overlap_share * bags.sizes
        adjacency = (
            bags.overlaps() - scaled_sizes
            >= scaled_sizes[:, None] - _ROUNDING_TOLERANCE
        )
        roots = np.full(len(tile), -1)
        for root in range(len(tile)):
            frontier = [root] if roots[root] < 0 else []
            while len(frontier):
                roots[frontier] = root
                frontier = np.flatnonzero(adjacency[frontier].any(0) & (roots < 0))
        return pa.table({"node": tile["node"], "root": tile["node"].take(roots)})


def cluster_near_duplicates(
    documents_df: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Cluster directly or transitively similar documents and mark the smallest id in each cluster as kept.

    Returns ``doc_id``, ``class_id`` (the cluster's smallest id), ``class_size``, ``kept`` and ``key`` for every input
    row. Every match is verified on the full texts, and the threshold is inclusive. A text shorter than a shingle only
    matches texts with the same words; all texts without words form one cluster. Duplicate rows all count towards the
    cluster size, but only one row per cluster is kept. Null ids sort last. ``tile_shingles`` bounds memory per task.
    """
    texts_df = documents_df.select(row_key(), utf8_text())
    schema = "doc_id long, text_hash long, bag binary, size long, buckets array<long>"
    signatures_df = texts_df.select("key.*", "text").mapInArrow(similarity.sign, schema)
    rank = struct(
        col("doc_id").isNull().alias("nameless"),
        struct("doc_id", "text_hash").alias("key"),
        "row",
    )
    signatures_df = materialize(
        signatures_df.withColumn("row", monotonically_increasing_id())
    ).withColumn("rank", rank)

    # Deduplicate equal bags into one node, identified by the row id of its first document.
    bags_df = signatures_df.groupBy("bag", "size", "buckets").agg(
        F.min("rank").alias("first"), count("*").alias("copies")
    )
    bags_df = materialize(bags_df.withColumn("node", col("first.row")))
    groups_df = _find_candidate_groups(
        _build_bucket_stars(
            bags_df.select("node", explode("buckets").alias("bucket")),
            root=F.min("node"),
        )
    )

    # Join the texts back only for nodes in a candidate group.
    load = greatest("size", lit(tile_shingles // _TEXTS_PER_TILE)).alias("load")
    members_df = materialize(
        bags_df.select("node", "first.key", load).join(groups_df, "node")
    )
    group_flags_df = members_df.groupBy("group").agg(
        (F.sum("load") > tile_shingles).alias("crowded")
    )
    oversized_groups_df = materialize(group_flags_df.filter("crowded"))
    members_df = texts_df.join(
        members_df.join(oversized_groups_df, "group", "left").hint("shuffle_hash"),
        "key",
    )
    members_df = materialize(members_df.dropDuplicates(["key"]).drop("key"))

    links_df = _verify_tiles(
        members_df.filter("crowded IS NULL").groupBy("group"), similarity
    )
    if not oversized_groups_df.isEmpty():
        oversized_df = members_df.filter("crowded").select("node", "load", "text")
        links_df = links_df.union(
            _verify_candidate_groups(
                oversized_df,
                _split_by_prefix_filter(oversized_df, similarity),
                similarity,
                tile_shingles,
            )
        )

    # Assign each row to its bag's cluster.
    assignments_df = bags_df.join(links_df, "node", "left").select(
        "bag", "first", "copies", coalesce("root", "node").alias("root")
    )
    assignments_df = materialize(assignments_df)
    clusters_df = assignments_df.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    return signatures_df.join(
        assignments_df.select("bag", "root").join(materialize(clusters_df), "root"),
        "bag",
    ).select(
        "doc_id",
        col("keeper.key.doc_id").alias("class_id"),
        "class_size",
        (col("row") == col("keeper.row")).alias("kept"),
        "rank.key",
    )


def _build_bucket_stars(entries_df: DataFrame, **aggregations: Column) -> DataFrame:
    """Join entries that share a ``bucket`` to that bucket's ``aggregations``, which must include ``root``.

    Each bucket becomes a star graph around its root, so it needs only one edge per entry. Buckets with a null root
    are dropped.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    buckets_df = entries_df.groupBy("bucket").agg(*agg_exprs, count("*").alias("n"))
    return entries_df.join(
        materialize(buckets_df.filter("n > 1 AND root IS NOT NULL").drop("n")), "bucket"
    )


def _find_candidate_groups(stars_df: DataFrame) -> DataFrame:
    """Return the candidate ``group`` of each ``node`` that shares a star graph with another node."""
    return _find_components(stars_df).withColumnRenamed("root", "group")


def _find_components(links_df: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the ``root`` of its connected component."""
    edges_df = materialize(
        links_df.filter("node <> root").selectExpr("node AS a", "root AS b").distinct()
    )
    n_blocks = max(math.ceil(edges_df.count() / _EDGES_PER_TASK), 1)
    components_df = connected_components(
        edges_df.withColumn("block", pmod(xxhash64("a"), lit(n_blocks)))
    )
    return components_df.union(
        components_df.select(col("root").alias("node"), "root").distinct()
    )


def _split_by_prefix_filter(nodes_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Split candidate groups by prefix filtering (Xiao et al., WWW 2008) without losing any matches.

    Shingles are ordered by document frequency within these texts. The overlap of two bags lies at or after their
    rarest common shingle, so the remaining suffix of each bag must be long enough. This prunes texts that only share
    boilerplate, and copies edited too heavily to match even the smallest text containing the shingle.

    Returns the ``group`` and ``centrality`` of each remaining ``node``.
    """
    elements_df = materialize(
        nodes_df.mapInArrow(similarity.elements, "bucket long, node long, size long")
    )
    shared_df = elements_df.join(
        materialize(elements_df.groupBy("bucket").count().filter("count > 1")), "bucket"
    )
    node_window = Window.partitionBy("node")
    size = col("size")
    suffix_length = (
        row_number()
        .over(node_window.orderBy(desc("count"), "bucket"))
        .alias("following")
    )
    centrality = (F.sum("count").over(node_window) / size).alias("centrality")

    def can_match(other_size: Column) -> Column:
        return col("following") + _ROUNDING_TOLERANCE >= similarity.overlap_share * (
            size + other_size
        )

    ranked_df = shared_df.select("bucket", "node", "size", suffix_length, centrality)
    prefixes_df = materialize(ranked_df.filter(can_match(similarity.threshold * size)))
    # The smaller bag of a matching pair must also pass the filter against a bag of its own size.
    in_index_prefix = can_match(size)
    stars_df = _build_bucket_stars(
        prefixes_df,
        root=F.min(when(in_index_prefix, col("node"))),
        smallest=F.min(when(in_index_prefix, size)),
    )
    groups_df = _find_candidate_groups(stars_df.filter(can_match(col("smallest"))))
    return groups_df.join(prefixes_df.select("node", "centrality").distinct(), "node")


def _verify_candidate_groups(
    nodes_df: DataFrame,
    groups_df: DataFrame,
    similarity: Similarity,
    tile_shingles: int,
) -> DataFrame:
    """Verify candidate groups of any size by partitioning them into tiles.

    Each group's most central text is replicated to all its tiles as the *pivot*, which resolves heavily duplicated
    texts in one pass. Only texts left outside the pivot's cluster are then compared against the other tiles.
    """
    n_tiles = ceil(F.sum("load") / tile_shingles)
    members_df = materialize(nodes_df.join(groups_df, "node"))
    layout_df = members_df.groupBy("group").agg(
        n_tiles.alias("tiles"), max_by("node", "centrality").alias("pivot")
    )
    with_layout_df = members_df.join(materialize(layout_df), "group")
    tile_id = explode(
        when(col("node") == col("pivot"), _all_buckets("tiles")).otherwise(
            array(_hash_bucket("tiles"))
        )
    )
    links_df = materialize(
        _verify_tiles(
            with_layout_df.withColumn("tile", tile_id).groupBy("group", "tile"),
            similarity,
        ).distinct()
    )

    assignments_df = materialize(
        with_layout_df.filter("tiles > 1").join(links_df, "node")
    )
    block_counts_df = materialize(
        assignments_df.filter("root <> pivot")
        .groupBy("group")
        .agg(n_tiles.alias("blocks"))
    )
    if block_counts_df.isEmpty():
        return links_df
    bucketed_df = assignments_df.join(block_counts_df, "group").withColumns(
        {"tile": _hash_bucket("tiles"), "block": _hash_bucket("blocks")}
    )
    unresolved_df = bucketed_df.filter("root <> pivot").withColumn(
        "tile", explode(_all_buckets("tiles"))
    )
    replicated_df = bucketed_df.withColumn(
        "block", explode(_all_buckets("blocks"))
    ).unionByName(unresolved_df)
    replicated_df = replicated_df.select(
        "group", "tile", "block", col("root").alias("node"), "text"
    )
    return _find_components(
        links_df.union(
            _verify_tiles(replicated_df.groupBy("group", "tile", "block"), similarity)
        )
    )


def _verify_tiles(tiles: GroupedData, similarity: Similarity) -> DataFrame:
    return tiles.applyInArrow(
        lambda tile: similarity.link(tile), "node long, root long"
    )


def _hash_bucket(n_buckets_col: str) -> Column:
    return pmod(xxhash64("node"), col(n_buckets_col))


def _all_buckets(n_buckets_col: str) -> Column:
    return sequence(lit(0), col(n_buckets_col) - 1)
