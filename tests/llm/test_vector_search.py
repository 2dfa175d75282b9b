import math

import numpy as np
import pytest

from stationlens.llm.vector_search import quantize, top_inner_products


def table(spark, vectors):
    schema = "vec_id long, vector array<long>, row string, score string"
    return spark.createDataFrame([(*row, "other", "other") for row in vectors], schema)


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scores = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


@pytest.mark.parametrize("block_values", [3000, 1 << 21])
def test_matches_brute_force_with_many_ties(spark, block_values):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(4000, 18)) * 0.8 ** np.arange(18) * 20).astype(int)
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(4000).tolist(), vectors.tolist()))
    result = top_inner_products(
        table(spark, rows[:200]), table(spark, rows), 5, block_values
    )
    assert sorted(map(tuple, result.collect())) == sorted(
        brute_force(rows[:200], rows, 5)
    )


def test_edge_case_vectors(spark):
    valid_rows = [
        (0, [2**30 + 1, 1]),
        (1, [2**30 + 1, 3]),
        (2, [2**30 + 1, 2]),
        (3, []),
        (4, [-1]),
        (5, [0, 0, 9]),
    ]
    df = table(
        spark, [*valid_rows, valid_rows[1], (6, None), (7, [1, None]), (None, [5, 5])]
    )
    assert sorted(map(tuple, top_inner_products(df, df, 9).collect())) == sorted(
        brute_force(valid_rows, valid_rows, 9)
    )


def test_deduplicates_ids_consistently_in_queries_and_candidates(spark):
    df = table(spark, [(0, [1]), *[(7, [n]) for n in range(1, 3000)]])
    results = [
        sorted(top_inner_products(df, df.repartition(n), 5, block_values=10).collect())
        for n in (1, 5)
    ]
    score = results[0][0].score
    assert results == [[(0, 1, 7, score), (7, 1, 0, score)]] * 2


def test_quantize_rounds_down_and_drops_null_or_non_finite_embeddings(spark):
    embeddings = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
    ]
    result = quantize(
        spark.createDataFrame(embeddings, "vec_id long, embedding array<float>")
    )
    assert [tuple(row) for row in result.collect()] == [(1, [128, -1])]


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    empty_df = table(spark, [])
    single_df = table(spark, [(0, [1])])
    assert [
        top_inner_products(*inputs, 5).collect()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [[], [], []]
