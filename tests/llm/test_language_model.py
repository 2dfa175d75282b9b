import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from stationlens.llm import queries
from stationlens.llm.language_model import score_documents, train_language_model
from stationlens.llm.maxent import N_SYMBOLS, MaxEnt, init_weights
from stationlens.llm.words import Words
from tests.llm.corpus import documents, edge_case_rows, sample, split_words
from tests.support import assert_rows_equal, sample_folder


def reference_tokenize(text):
    return [
        *split_words(
            (text or "").translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
        ),
        None,
    ]


def reference_scores(train_data, data):
    """Return the ID, token count, in-vocabulary token count and unigram base score of each row."""
    counts = Counter(
        token for _, text in train_data for token in reference_tokenize(text)
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    doc_token_counts = [
        (doc_id, [counts[token] for token in reference_tokenize(text)])
        for doc_id, text in data
    ]
    return [
        (
            n,
            len(cs),
            sum(c > 0 for c in cs),
            sum(math.log10((c + 0.1) / total) for c in cs),
        )
        for n, cs in doc_token_counts
    ]


def make_trigram_text(seed):
    """Generate trigrams whose first word determines the third but is independent of the second."""
    rng = random.Random(seed)
    return " ".join(
        f"open{n} gap{rng.randrange(4)} shut{n}" for n in rng.choices(range(8), k=200)
    )


def test_counts_are_exact_and_skip_gram_features_are_learned(spark):
    train_data = [(n, make_trigram_text(n)) for n in range(800)] + edge_case_rows()
    corrupted_text = (
        make_trigram_text(-1)
        .replace("shut1", "shut_")
        .replace("shut2", "shut1")
        .replace("shut_", "shut2")
    )
    data = [
        (1, make_trigram_text(-1)),
        (2, corrupted_text),
        (3, "OPEN1 Unknown ÉTÉ"),
        *edge_case_rows(),
    ]
    model = train_language_model(documents(spark, train_data), merges=2)

    scores = score_documents(documents(spark, data), model, broadcast_words=15).cache()

    assert_rows_equal(scores.drop("score"), reference_scores(train_data, data))
    by_id = {row.doc_id: row for row in scores.collect()}
    assert all(-math.inf < row.score < 0 for row in by_id.values())
    entropy = 200 * math.log10(8 * 4)
    assert entropy < -by_id[1].score < 1.3 * entropy < -by_id[1].base_score
    assert by_id[2].score < by_id[1].score - 20


def test_model_beats_unigram_baseline_on_held_out_documents(spark):
    data = [(row["doc_id"], row["text"]) for row in sample("documents", "sf0.01")]
    train_data = [row for row in data if zlib.crc32(str(row[0]).encode()) % 10]

    scores = queries.lm_scoring(spark, sample_folder("sf0.01")).cache()

    assert_rows_equal(
        scores.select("doc_id", "n_tokens", "n_known", "base_score"),
        reference_scores(train_data, data),
    )
    held_out = scores.filter("held_out").collect()
    assert len(held_out) == len(data) - len(train_data)
    assert {row.train_tokens for row in held_out} == {
        sum(len(reference_tokenize(text)) for _, text in train_data)
    }
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9


def test_factored_softmax_sums_to_one():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=init_weights(8).shape).astype(np.float32)
    model = MaxEnt(None, rng.uniform(1, 100, N_SYMBOLS), weights)
    sequence = np.column_stack(
        [np.tile([7, 300, 999], (N_SYMBOLS, 1)), np.arange(N_SYMBOLS)]
    ).ravel()
    log_probs = model.log_probabilities(sequence, np.arange(3, len(sequence), 4))
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_words_split_on_ascii_whitespace_only():
    texts = [(text or "").encode() for _, text in edge_case_rows()]
    texts += [b"abcdefgh" * n + suffix for n in range(6) for suffix in (b"", b"!")]
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.strings().to_pylist() == expected and list(words.counts) == [
        len(text.split()) for text in texts
    ]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []), merges=1)
    assert score_documents(documents(spark, []), model).collect() == []
    assert_rows_equal(
        score_documents(documents(spark, [(1, "a b")]), model).drop("score"),
        [(1, 3, 0, 0.0)],
    )
