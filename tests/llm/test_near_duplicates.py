import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from stationlens.llm import queries
from stationlens.llm.bag_minhash import ShingleBags
from stationlens.llm.near_duplicates import (
    Similarity,
    _split_by_prefix_filter,
    cluster_near_duplicates,
)
from tests.llm.corpus import documents, edge_case_rows, random_text, sample, split_words
from tests.support import sample_folder


def count_shingles(text):
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force(data):
    """Return the (document ID, cluster ID, cluster size) of each row, and the number of clusters."""
    bags, labels = [count_shingles(text) for _, text in data], list(range(len(data)))
    sizes = [bag.total() for bag in bags]
    for a, b in combinations(range(len(data)), 2):
        overlap = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if labels[a] != labels[b] and 5 * overlap >= 4 * (
            sizes[a] + sizes[b] - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    clusters = defaultdict(list)
    for label, (doc_id, _) in zip(labels, data):
        clusters[label].append(doc_id)
    return [
        (n, min(set(ids) - {None}, default=None), len(ids))
        for ids in clusters.values()
        for n in ids
    ], len(clusters)


def assert_matches_brute_force(result, data):
    rows, (expected, n_clusters) = result.collect(), brute_force(data)
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert [row.doc_id == row.class_id for row in rows if row.kept] == [
        True
    ] * n_clusters
    return {row.doc_id: row.class_id for row in rows}


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "first, second",
    [
        ("a b c d", "c d e"),
        ("a " * 3, "a " * 7),
        ("a " * 100 + "b", "a " * 37 + "b " * 5),
        (random_text(1, 900, 40), random_text(2, 500, 40)),
    ],
    ids=["sets", "one word", "heavy word", "many counts"],
)
def test_signatures_estimate_weighted_jaccard_without_bias(first, second):
    a = Counter(first.split())
    b = Counter(second.split())
    bags = ShingleBags([first.encode(), second.encode()], shingle_words=1)
    signatures = bags.signatures(40_000)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        (a & b).total() / (a | b).total(), abs=0.01
    )
    assert bags.overlaps()[0, 1] == (a & b).total()
    assert np.array_equal(
        ShingleBags([second.encode()], shingle_words=1).signatures(40_000)[0],
        signatures[1],
    )


def test_similarity_threshold_shingle_weights_and_edge_cases(spark):
    words = random_text(1, 104).split()
    texts = [
        words,
        words[:84],
        words[21:],
        ["la"] * 104,
        ["la"] * 90,
        ["la"] * 30,
        ["one", "two"],
        ["two", "one"],
    ]
    data = [*enumerate(map(" ".join, texts)), *edge_case_rows()]
    data += [
        (99, random_text(-1, 30_000)[100:]),
        (98, random_text(-2, 71)),
        (97, random_text(-3, 61)),
        (96, random_text(-5, 56)),
    ]
    cluster_ids = assert_matches_brute_force(
        cluster_near_duplicates(documents(spark, data)), data
    )
    assert [cluster_ids[n] for n in range(8)] == [0, 0, 2, 3, 3, 5, 6, 7]


def test_large_candidate_groups_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        apply_random_edits(random_text(1, 100), rng.randrange(1, 4), rng)
        for _ in range(150)
    ]
    texts += [
        f"{random_text(2, 70)} {random_text(100 + n // 2, 25)} end{n}"
        for n in range(100)
    ]
    edit_chain = [random_text(3, 100)]
    for _ in range(60):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    data = list(zip(rng.sample(range(1000), 400), texts + edit_chain))
    assert_matches_brute_force(
        cluster_near_duplicates(documents(spark, data), tile_shingles=2000), data
    )


def test_large_mixed_length_groups_cluster_at_exact_threshold(spark):
    words = random_text(1, 300).split()
    # The first four shingle counts have consecutive ratios of exactly 0.8; the others fall just below the threshold.
    texts = [" ".join(words[: n + 4]) for n in (64, 80, 100, 125, 51, 157, 197)]
    texts += [f"{' '.join(words[:201])} {random_text(n, n)}" for n in range(45, 55)]
    data = list(enumerate(texts))
    cluster_ids = assert_matches_brute_force(
        cluster_near_duplicates(documents(spark, data), tile_shingles=500), data
    )
    assert [cluster_ids[n] for n in range(7)] == [0, 0, 0, 0, 4, 5, 6]


def test_prefix_filter_prunes_heavily_edited_copies(spark):
    words = random_text(1, 104).split()
    edit_counts = [2] * 10 + [15] * 40
    data = [
        (n, f"{' '.join(words[:-n_edits])} {random_text(100 + n, n_edits)}".encode())
        for n, n_edits in enumerate(edit_counts)
    ]
    groups = _split_by_prefix_filter(
        spark.createDataFrame(data, "node long, text binary"), Similarity()
    )
    assert sorted(row.node for row in groups.collect()) == list(range(10))


def test_sample_documents(spark):
    data = [(row["doc_id"], row["text"]) for row in sample("documents")]
    assert_matches_brute_force(
        queries.near_dedup(spark, sample_folder("sf0.001")), data
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
