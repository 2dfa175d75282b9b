from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from stationlens.llm.chunk_recipes import split_into_chunks, find_exact_duplicates
from tests.llm.corpus import documents, edge_case_rows, random_text

SENTENCES = [random_text(n, 6) + "." for n in range(400)]


@pytest.mark.parametrize("digest_bits", [64, 1])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, digest_bits):
    text = "".join(SENTENCES)
    variants = [
        text,
        text,
        text + " ",
        text.upper(),
        "".join(reversed(SENTENCES)),
        text + text,
        "a",
        "b",
        "c",
        "a",
    ]
    data = [*enumerate(variants), *edge_case_rows()]
    groups = defaultdict(list)
    for doc_id, text in data:
        groups[sha256((text or "").encode()).hexdigest()].append(doc_id)

    result = find_exact_duplicates(
        documents(spark, data), digest_bits=digest_bits
    ).collect()

    keep_ids = {
        digest: max((n for n in ids if n is not None), default=None)
        for digest, ids in groups.items()
    }
    expected = [
        (n, keep_ids[digest], len(ids), digest)
        for digest, ids in groups.items()
        for n in ids
    ]
    assert Counter(
        (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in result
    ) == Counter(expected)
    assert Counter(
        (row.text_sha256, row.doc_id) for row in result if row.kept
    ) == Counter(keep_ids.items())


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = {
        1: "".join(SENTENCES),
        2: "A new opening. " + "".join(SENTENCES),
        3: "y" * 100_000,
        4: "",
    }
    chunks_by_id = defaultdict(list)
    for row in (
        split_into_chunks(documents(spark, list(texts.items())))
        .orderBy("place")
        .collect()
    ):
        chunks_by_id[row.key.doc_id].append(row.chunk)
    assert {doc_id: "".join(chunks) for doc_id, chunks in chunks_by_id.items()} == texts
    assert (
        len(chunks_by_id[1]) > 10
        and len(set(chunks_by_id[1]) - set(chunks_by_id[2])) <= 1
    )
    assert max(map(len, chunks_by_id[3])) <= 64 * 256


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
