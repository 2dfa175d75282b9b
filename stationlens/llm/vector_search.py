"""Exact top-k inner product search over integer vectors, using branch and bound on a dimension-major layout.

Queries and candidates are partitioned into blocks of bounded size, and each task searches one pair of blocks. It
stores candidates with one row per dimension and accumulates products a few dimensions at a time. The contribution of
the remaining dimensions is bounded by the product of the two residual norms, so most candidates are pruned early.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from stationlens.llm.words import concat_ranges
from stationlens.operators.numbering import top_k_per_group
from stationlens.sources.scratch import materialize

_DIMENSION_BLOCKS = 4
_QUERY_BATCH_SIZE = 128
_FIRST_STRIP, _WIDEST_STRIP = 64, 1024
# Below this fraction of unpruned pairs, scoring pairs individually is cheaper than a matrix product.
_SPARSE_THRESHOLD = 1 / 32
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` quantized as ``floor(scale * x)``, dropping null or non-finite embeddings."""
    values = col("embedding").cast("array<double>")
    finite = embeddings.filter(forall(values, lambda x: F.abs(x) < math.inf))
    return finite.select(
        "vec_id", transform(values, lambda x: floor(x * scale)).alias("vector")
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = 1 << 21
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Candidates with the query's own id are excluded, and ties
    go to the smaller id. Rows with a null id, vector or component are dropped, and the rest are deterministically
    deduplicated by id. Short vectors are zero-padded, and scores are clamped to the int64 range. ``block_values``
    bounds the number of vector components per task from each input and does not affect the result.
    """
    queries, candidates = _clean_vectors(queries), _clean_vectors(candidates)
    (n_queries, n_query_dims), (n_candidates, n_dims) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    )
    n_dims = max(n_query_dims or 1, n_dims or 1)
    rows_per_block = max(block_values // n_dims, 1)
    n_query_blocks = max(math.ceil(n_queries / rows_per_block), 1)
    cores_per_query_block = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / n_query_blocks
    )
    n_candidate_blocks = max(
        math.ceil(n_candidates / rows_per_block), cores_per_query_block
    )

    def group_by_block_pair(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ):
        bucketed = df.withColumn(
            block_col, pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
        )
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        ).groupBy("row", "column")

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_cell(
            *_to_sorted_matrix(query_block, n_dims),
            *_to_sorted_matrix(candidate_block, n_dims),
            k,
        )

    local_top_k = (
        group_by_block_pair(
            queries, "row", n_query_blocks, "column", n_candidate_blocks
        )
        .cogroup(
            group_by_block_pair(
                candidates, "column", n_candidate_blocks, "row", n_query_blocks
            )
        )
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
    )
    return top_k_per_group(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], k
    ).select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows with nulls and deduplicate by id. Duplicates are reduced before the shuffle to avoid skewed blocks."""
    typed_rows = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_rows = typed_rows.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return materialize(
        top_k_per_group(valid_rows, ["vec_id"], [xxhash64("vector")]).drop("rank")
    )


def _to_sorted_matrix(table: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and the corresponding zero-padded vector matrix."""
    table = table.sort_by("vec_id")
    matrix = np.zeros((len(table), n_dims), np.int64)
    has_value = (
        np.arange(n_dims) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
    return table["vec_id"].to_numpy(), matrix


class _Vertical:
    """Vectors in dimension-major layout, with one column per vector.

    ``blocks[i]`` holds a group of dimensions, and ``rest[i]`` is an upper bound on the norm over all later blocks.
    """

    def __init__(self, blocks: list[np.ndarray], residual_norms: np.ndarray) -> None:
        self.blocks, self.rest = blocks, residual_norms

    @classmethod
    def of(
        cls, matrix: np.ndarray, dim_groups: list[np.ndarray], dtype: type
    ) -> "_Vertical":
        blocks = [matrix.T[dims].astype(dtype) for dims in dim_groups]
        squared_norms = np.array([(block * block).sum(0) for block in blocks], dtype)
        residual_squares = squared_norms[::-1].cumsum(0)[::-1] - squared_norms
        ceil_sqrt = np.frompyfunc(lambda x: math.isqrt(x - 1) + 1 if x else 0, 1, 1)
        return cls(
            blocks,
            (
                ceil_sqrt(residual_squares)
                if dtype is object
                else np.ceil(np.sqrt(residual_squares))
            ),
        )

    def __getitem__(self, index: slice) -> "_Vertical":
        return _Vertical(
            [block[:, index] for block in self.blocks], self.rest[:, index]
        )


def _search_cell(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.Table:
    squares = [np.square(matrix, dtype=float) for matrix in (queries, vectors)]
    # float64 is exact below this bound. Otherwise, fall back to arbitrary-precision Python integers.
    dtype = (
        float
        if max(square.sum(1).max(initial=0) for square in squares) < 2**50
        else object
    )
    dims_by_energy = np.array_split(
        np.argsort(-squares[0].sum(0) * squares[1].sum(0)), _DIMENSION_BLOCKS
    )
    queries, vectors = (
        _Vertical.of(matrix, dims_by_energy, dtype) for matrix in (queries, vectors)
    )

    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        rows, columns, scores = _find_top_k(
            query_ids[batch], queries[batch], ids, vectors, k
        )
        results.append(
            [
                query_ids[batch][rows],
                ids[columns],
                scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64),
            ]
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _find_top_k(
    query_ids: np.ndarray,
    queries: _Vertical,
    ids: np.ndarray,
    vectors: _Vertical,
    k: int,
) -> list[np.ndarray]:
    """Return the query indices, candidate indices and scores of the top ``k`` pairs per query.

    Candidates are scanned in id order, so a later candidate needs a strictly higher score to replace an earlier one.
    """
    top_k = [np.empty(0, int), np.empty(0, int), np.empty(0, queries.rest.dtype)]
    thresholds = np.full(len(query_ids), -np.inf, queries.rest.dtype)
    start = 0
    while start < len(ids):
        end = start + min(max(start, _FIRST_STRIP), _WIDEST_STRIP)
        rows, columns, scores = _find_pairs_above_threshold(
            queries, vectors[start:end], thresholds
        )
        not_self = query_ids[rows] != ids[start + columns]
        new_pairs = rows[not_self], start + columns[not_self], scores[not_self]
        rows, columns, scores = map(np.concatenate, zip(top_k, new_pairs))
        order = np.argsort(-scores, kind="stable")
        order = order[np.argsort(rows[order], kind="stable")]
        counts = np.bincount(rows, minlength=len(query_ids))
        ranks = concat_ranges(np.ones_like(counts), counts)
        thresholds[counts >= k] = scores[order[ranks == k]]
        top_k = [values[order[ranks <= k]] for values in (rows, columns, scores)]
        start = end
    return top_k


def _find_pairs_above_threshold(
    queries: _Vertical, vectors: _Vertical, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query indices, candidate indices and exact scores of pairs that exceed their query's threshold."""
    block_iter = zip(queries.blocks, vectors.blocks, queries.rest, vectors.rest)
    columns = np.arange(vectors.rest.shape[1])
    scores = 0
    for query_block, block, query_residual_norms, residual_norms in block_iter:
        scores = scores + query_block.T @ block[:, columns]
        active = (
            scores + np.outer(query_residual_norms, residual_norms[columns])
            > thresholds[:, None]
        )
        if np.count_nonzero(active) <= _SPARSE_THRESHOLD * active.size:
            break
        if not (column_mask := active.any(0)).all():
            columns = columns[column_mask]
            scores = scores[:, column_mask]
            active = active[:, column_mask]

    rows, column_idx = np.nonzero(active)
    columns = columns[column_idx]
    scores = scores[rows, column_idx]
    for query_block, block, query_residual_norms, residual_norms in block_iter:
        scores += (query_block[:, rows] * block[:, columns]).sum(0)
        active = (
            scores + query_residual_norms[rows] * residual_norms[columns]
            > thresholds[rows]
        )
        rows = rows[active]
        columns = columns[active]
        scores = scores[active]
    return rows, columns, scores
