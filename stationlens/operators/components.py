"""Connected components using alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from stationlens.operators.lookup import Lookup
from stationlens.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` (smallest node) of its component. Root nodes are excluded.

    ``edges`` has the columns ``a`` and ``b``, and a ``block`` key that groups a bounded number of nearby edges.
    Union-find runs locally on each block first, leaving little work for the O(log n) iterations that follow.
    """
    schema = edges.select(col("a").alias("node"), col("b").alias("root")).schema
    links = materialize(edges.groupBy("block").applyInArrow(_union_find_block, schema))
    while not _has_converged(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links


def _union_find_block(edges: pa.Table) -> pa.Table:
    parents = {}

    def find(node):
        while (parent := parents.get(node)) is not None:
            parents[node] = node = parents.get(parent, parent)
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        min_root, max_root = sorted((find(a), find(b)))
        if min_root != max_root:
            parents[max_root] = min_root
    nodes, node_type = list(parents), edges["a"].type
    return pa.table(
        {
            "node": pa.array(nodes, node_type),
            "root": pa.array([find(node) for node in nodes], node_type),
        }
    )


def _get_min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to the smallest node that its root points to."""
    joined = Lookup(
        _get_min_roots(links).withColumnRenamed("node", "root"), "root"
    ).attach(links, "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's smallest root, and link its other roots to that root."""
    joined = Lookup(_get_min_roots(links), "node").attach(links)
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("smallest").alias("root")).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one link."""
    endpoints = links.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("n")
    )
    return degrees.filter("side = 0 AND n > 1").isEmpty()
