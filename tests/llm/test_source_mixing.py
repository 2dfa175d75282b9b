import random
from collections import Counter, defaultdict

import pytest

from stationlens.llm.queries import build_training_mix
from stationlens.llm.source_mixing import mix_sources, apply_mix
from tests.llm.corpus import documents, edge_case_rows, random_text, split_words
from tests.support import make_df, settings

SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def test_sampled_sizes_are_within_one_document_of_targets(spark):
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["a", "B", "é", "\uffff", "😀", "", None]
    data = [
        (n, random_text(n, rng.randrange(200)), rng.choice(sources)) for n in range(900)
    ]
    data += [(*row, "odd") for row in edge_case_rows()] + [(901, None, "wordless")]
    sizes = Counter()
    for _, text, source in data:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = build_training_mix(documents(spark, data, SCHEMA)).collect()

    expected = Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in data
    )
    assert Counter((row.doc_id, row.size, row.source) for row in result) == expected
    by_source = defaultdict(list)
    for row in result:
        by_source[row.source].append(row)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.taken == row.copies * row.size
            and abs(row.copies - row.target / (row.source_size or 1)) < 1
        )
    for source, rows in by_source.items():
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            row.size for row in rows
        )
    assert Counter(
        build_training_mix(documents(spark, data[::-1], SCHEMA)).collect()
    ) == Counter(result)


def test_apply_mix_upsamples_whole_rows(spark):
    data = [
        (1, "a b", "twice"),
        (1, "a b", "twice"),
        (None, "c", None),
        (3, "d e f g h", "unweighted"),
    ]
    docs = documents(spark, data, SCHEMA)
    weights = make_df(
        spark,
        "source string, weight double",
        [("twice", 1.0), (None, 1.0), ("absent", 9.0)],
    )
    mixed_docs = apply_mix(docs, mix_sources(docs, weights, volume=5))
    assert mixed_docs.columns == docs.columns
    assert Counter(row[:3] for row in mixed_docs.collect()) == {data[0]: 4, data[2]: 2}


def test_empty_table(spark):
    assert build_training_mix(documents(spark, [], SCHEMA)).collect() == []
