"""Train a hashed maximum-entropy language model on a corpus and score documents with it.

A text is tokenized into words, with A-Z lower-cased, followed by an end-of-text token. The model in
:mod:`stationlens.llm.maxent` predicts each token's symbol. Words that share a symbol split its probability in
proportion to their smoothed counts, with one pseudocount reserved for out-of-vocabulary words. Word counts are exact
and cover the whole vocabulary, which remains a distributed table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from stationlens.llm.documents import doc_id, utf8_text
from stationlens.llm.maxent import (
    END_SYMBOL,
    N_COMMON_WORDS,
    N_SYMBOLS,
    MaxEnt,
    SymbolTable,
    init_weights,
)
from stationlens.llm.words import (
    LOWER_CASE,
    Words,
    list_array,
    lookup_indices,
    iter_text_blocks,
)
from stationlens.session import get_shuffle_partitions
from stationlens.sources.scratch import materialize

SMOOTHING = 0.1

_COUNT_BLOCK_BYTES = 4 << 20
_TOKENS_PER_TASK = 3_000_000
_WEIGHT_SLICES = 64


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``counts`` holds the ``count`` of each ``word``. ``n_tokens`` and ``n_distinct`` include the end-of-text token.
    """

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    symbols: SymbolTable
    masses: np.ndarray
    weights: np.ndarray


def train_language_model(
    documents_df: DataFrame, merges: int = 4, hash_bits: int = 16
) -> LanguageModel:
    """Count all words, then train for one epoch with parameter averaging.

    Documents are hashed into ``merges`` shards, processed in sequence. For each shard, tasks start from the same
    weights and take gradient steps on their partitions, and the results are averaged in a shuffle. Ids are ignored
    and duplicate rows all count. Empty input produces a model for which every word is out of vocabulary.
    """
    spark = documents_df.sparkSession
    texts_df = documents_df.select(utf8_text())
    counts_df = texts_df.mapInArrow(_count_words, "word binary, count long")
    counts_df = materialize(
        counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    symbol_table = SymbolTable(
        _get_most_frequent_words(counts_df, N_COMMON_WORDS)["word"].to_pylist()
    )
    token_counts, distinct_counts = _count_symbols(counts_df, symbol_table)
    token_counts[END_SYMBOL] = n_texts = documents_df.count()
    distinct_counts[END_SYMBOL] = n_texts > 0
    masses = token_counts + SMOOTHING * (distinct_counts + 1)

    weights = init_weights(hash_bits)
    # Each task shuffles a full copy of the weights, so give it enough tokens to amortize that cost.
    n_tasks = min(
        token_counts.sum() // (merges * _TOKENS_PER_TASK) + 1,
        get_shuffle_partitions(spark),
    )
    for shard in range(merges):
        shard_df = texts_df.filter(
            pmod(xxhash64("text"), lit(merges)) == shard
        ).coalesce(int(n_tasks))
        weights = _train_and_average_weights(shard_df, symbol_table, masses, weights)
    return LanguageModel(
        counts_df,
        n_texts,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        symbol_table,
        masses,
        weights,
    )


def score_documents(
    documents_df: DataFrame, model: LanguageModel, broadcast_words: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` and ``score`` for every row.

    Both scores are log10 probabilities of the text: ``score`` uses the full model and ``base_score`` only smoothed
    unigram counts. An empty text has just the end-of-text token. Null ids and duplicate rows are scored normally.

    Counts for up to ``broadcast_words`` frequent short words are broadcast, so hot keys are resolved without a
    shuffle. The remaining words are joined to their counts, so this setting never changes the result.
    """
    frequent_counts = _get_most_frequent_words(
        model.counts, broadcast_words
    ).combine_chunks()
    model_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        (frequent_counts, model.weights)
    )
    symbol_table = model.symbols
    masses = model.masses
    end_log_count = math.log10(model.n_texts + SMOOTHING)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_counts, weights = model_broadcast.value
        frequent_words = frequent_counts["word"].combine_chunks()
        frequent_log_counts = np.log10(
            np.append(frequent_counts["count"], 0) + SMOOTHING
        )
        maxent = MaxEnt(symbol_table, masses, weights)
        for block in iter_text_blocks(batches, _COUNT_BLOCK_BYTES):
            words = Words(block["text"].to_pylist(), LOWER_CASE)
            strings = words.strings()
            encoded = strings.dictionary_encode()
            frequent_idx = lookup_indices(frequent_words, encoded.dictionary)[
                encoded.indices.to_numpy()
            ]
            rare_positions = np.flatnonzero(frequent_idx < 0)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_words": words.counts,
                    "log_counts": np.bincount(
                        words.owners, frequent_log_counts[frequent_idx], len(block)
                    )
                    + end_log_count,
                    "log_shares": maxent.log_shares(words) / math.log(10),
                    "rare": list_array(
                        strings.take(rare_positions),
                        np.searchsorted(rare_positions, words.bounds),
                    ),
                }
            )

    schema = "doc_id long, n_words long, log_counts double, log_shares double, rare array<binary>"
    scored_df = documents_df.select(doc_id(), utf8_text()).mapInArrow(
        score_partition, schema
    )
    scored_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))
    rare_df = scored_df.select("row", explode("rare").alias("word")).join(
        model.counts.hint("shuffle_hash"), "word"
    )
    # Rare words were initially scored as out of vocabulary, so correct for their actual counts.
    correction = F.sum(log10(col("count") / SMOOTHING + 1))
    rare_df = rare_df.groupBy("row").agg(
        count("*").alias("n_rare"), correction.alias("log_rare")
    )
    joined_df = (
        scored_df.withColumn("n_head", col("n_words") - size("rare"))
        .drop("rare")
        .join(rare_df, "row", "left")
    )

    n_tokens = col("n_words") + 1
    log_counts = col("log_counts") + coalesce("log_rare", lit(0))
    return joined_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_head") + coalesce("n_rare", lit(0)) + int(model.n_texts > 0)).alias(
            "n_known"
        ),
        (
            log_counts
            - n_tokens * math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
        ).alias("base_score"),
        (log_counts + col("log_shares")).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _COUNT_BLOCK_BYTES):
        word_counts = (
            Words(block["text"].to_pylist(), LOWER_CASE).strings().value_counts()
        )
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _get_most_frequent_words(counts_df: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` of the most frequent words of at most 64 bytes.

    The frequency cutoff comes from a histogram, which avoids sorting the full vocabulary.
    """
    short_words_df = counts_df.filter(length("word") <= 64)
    histogram = (
        short_words_df.groupBy("count")
        .agg(count("*").alias("n"))
        .orderBy(desc("count"))
        .limit(max_words)
        .toArrow()
    )
    top_counts = histogram["count"].to_numpy()[
        histogram["n"].to_numpy().cumsum() <= max_words
    ]
    frequent_df = short_words_df.filter(
        col("count") >= int(top_counts[-1]) if len(top_counts) else lit(False)
    )
    return frequent_df.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )


def _count_symbols(counts_df: DataFrame, symbol_table: SymbolTable) -> np.ndarray:
    """Return the token count and distinct word count for each symbol."""

    def assign_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "symbol": symbol_table.of(Words(batch["word"].to_numpy(False))),
                    "count": batch["count"],
                }
            )

    totals = np.zeros((2, N_SYMBOLS), np.int64)
    by_symbol = counts_df.mapInArrow(assign_symbols, "symbol long, count long").groupBy(
        "symbol"
    )
    for symbol, *symbol_counts in by_symbol.agg(F.sum("count"), count("*")).collect():
        totals[:, symbol] = symbol_counts
    return totals


def _train_and_average_weights(
    texts_df: DataFrame,
    symbol_table: SymbolTable,
    masses: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Train a copy of the weights on each partition and return their average, weighted by token count."""
    weights_broadcast = texts_df.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = weights_broadcast.value.copy()
        maxent = MaxEnt(symbol_table, masses, local_weights)
        n_tokens = sum(
            maxent.learn(Words(block["text"].to_pylist(), LOWER_CASE))
            for block in iter_text_blocks(batches)
        )
        if n_tokens:
            for slice_idx, weight_slice in enumerate(
                np.array_split(local_weights.ravel(), _WEIGHT_SLICES)
            ):
                yield pa.record_batch(
                    {
                        "slice": [slice_idx],
                        "n_tokens": [n_tokens],
                        "weights": [weight_slice.tobytes()],
                    }
                )

    def average_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_tokens = 0.0, 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            weighted_sum += (
                np.frombuffer(row["weights"], np.float32).astype(float)
                * row["n_tokens"]
            )
            n_tokens += row["n_tokens"]
        yield pa.record_batch(
            {
                "slice": [row["slice"]],
                "weights": [(weighted_sum / n_tokens).astype(np.float32).tobytes()],
            }
        )

    local_weights_df = texts_df.mapInArrow(
        train_partition, "slice long, n_tokens long, weights binary"
    )
    slices = sorted(
        local_weights_df.groupBy("slice")
        .applyInArrow(average_slice, "slice long, weights binary")
        .collect()
    )
    weights_broadcast.destroy()
    averaged = np.frombuffer(b"".join(row.weights for row in slices), np.float32)
    return averaged.reshape(weights.shape) if slices else weights
