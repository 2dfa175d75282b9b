import math
import random
from collections import Counter

import pytest

from stationlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import documents, edge_case_rows, random_text, split_words


def brute_force(data, window):
    tokenized = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in data
    ]
    first_seen = {}
    for _, sort_key, words in sorted(tokenized, key=lambda row: row[1]):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(tuple(words[start : start + window]), sort_key)
    for doc_id, sort_key, words in tokenized:
        starts = [
            s
            for s in range(len(words) - window + 1)
            if first_seen[tuple(words[s : s + window])] < sort_key
        ]
        removed = {
            position for start in starts for position in range(start, start + window)
        }
        yield doc_id, " ".join(
            w for position, w in enumerate(words) if position not in removed
        ), len(words), len(removed)


def assert_matches_brute_force(spark, data, window, **options):
    result = remove_repeated_passages(
        documents(spark, data), window, **options
    ).collect()
    assert Counter(row[:4] for row in result) == Counter(brute_force(data, window))
    assert all(
        row.n_removed == sum(span.end - span.start for span in row.removed)
        for row in result
    )
    return {row.doc_id: row for row in result}


def test_removes_full_window_matches_from_later_documents_only(spark):
    passage = random_text(1, 120).split()
    data = [
        (5, f"{random_text(2, 30)} {' '.join(passage)} {' '.join(passage)}"),
        (6, f"{random_text(3, 10)} {' '.join(passage[:49])} {random_text(4, 10)}"),
        (
            7,
            f"{random_text(5, 10)}\n"
            + " \t".join(passage[20:70])
            + f"  {random_text(6, 10)}",
        ),
        (8, " ".join(passage)),
        (9, "la " * 300),
        (10, "la " * 50),
        (10**13, random_text(-1, 30_000) + " end"),
        (None, " ".join(passage)),
        (10**12 - 2, " ".join(passage[:60])),
        *edge_case_rows(),
    ]
    result = assert_matches_brute_force(spark, data, 50)
    assert [result[doc_id].n_removed for doc_id in (5, 6, 7, 8, 9, 10)] == [
        0,
        0,
        50,
        120,
        0,
        50,
    ]
    assert [tuple(span) for span in result[7].removed] == [(10, 60)]


@pytest.mark.parametrize("shard_words", [40, 40_000])
def test_overlapping_repeats_and_skewed_anchors(spark, shard_words):
    rng = random.Random(0)
    data = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(60))))
        for n in rng.sample(range(1000), 150)
    ]
    data += [
        (
            1000 + n,
            f"{random_text(n, 5, 3)} {random_text(0, 9)} {random_text(-n, 5, 3)}",
        )
        for n in range(120)
    ]
    assert_matches_brute_force(spark, data, 7, shard_words=shard_words)


@pytest.mark.parametrize("hot_id", [None, 5])
def test_skewed_document_ids(spark, hot_id):
    passage = random_text(0, 20)
    data = [(hot_id, f"{random_text(n, n % 9)} {passage}") for n in range(1, 60)] + [
        (hot_id, f"{passage} again")
    ] * 60
    data += [(1, passage[:70]), (9, f"{passage} again")]
    assert_matches_brute_force(spark, data, 7, shard_words=40)


@pytest.mark.parametrize("data", [[], [(1, "short"), (2, None)]])
def test_empty_table_or_texts_shorter_than_window(spark, data):
    assert_matches_brute_force(spark, data, 50)
