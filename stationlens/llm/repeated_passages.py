"""Remove passages that already occur in an earlier document, using sharded Aho-Corasick automata.

Matching every text against every shard would be quadratic in the corpus size. Instead, each window of words gets an
*anchor* (a minimizer): the minimum hash of its n-grams, so equal windows have equal anchors. Consecutive windows with
the same anchor form a *stretch*, which is routed to the one shard whose automaton can match it. A stretch whose anchor
occurs in no other document cannot match and is not sent to any shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    lit,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stationlens.llm.documents import doc_id, utf8_text
from stationlens.llm.words import (
    Words,
    chain,
    run_start_mask,
    mix64,
    reduce_sliding_windows,
    iter_text_blocks,
)
from stationlens.sources.scratch import materialize

_MAX_ORDER = 2**63 - 1
# Composite key that distinguishes rows even when ids are duplicated or null.
_ROW_KEY_COLUMNS = ["order", "text_hash"]
# An anchor with more than this many shards' worth of words is salted across as many shards as it needs.
_HOT_ANCHOR_THRESHOLD = 2


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, shard_words: int = 40_000
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining words, joined by single spaces), ``n_words``,
    ``n_removed`` and ``removed`` (the removed spans, as word offsets). Windows are matched against the original input.

    Texts shorter than a window keep all their words, and repeats within a document are preserved. Rows with the same
    id are not deduplicated against each other, and a null id is treated as the largest. ``shard_words`` controls the
    automaton size and does not affect the result.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    matcher = _WindowMatcher(window)
    order = coalesce(doc_id(), lit(_MAX_ORDER)).alias("order")
    texts = documents.select(doc_id(), order, utf8_text()).withColumn(
        "text_hash", xxhash64("text")
    )

    # Find the anchors shared by multiple documents and the number of shards their stretches need.
    anchors = materialize(
        texts.mapInArrow(
            matcher.anchors, "order long, text_hash long, anchor long, n_words int"
        )
    )
    is_shared = (F.min("order") < F.max("order")).alias("shared")
    anchor_stats = anchors.groupBy("anchor").agg(
        F.sum("n_words").alias("load"), is_shared
    )
    shards_needed = ceil(col("load") / shard_words)
    n_salts = (
        when(shards_needed > _HOT_ANCHOR_THRESHOLD, shards_needed)
        .otherwise(1)
        .alias("salts")
    )
    shared_anchors = materialize(
        anchor_stats.filter("shared").select("anchor", "load", n_salts)
    )
    total_words, max_salts = shared_anchors.agg(F.sum("load"), F.max("salts")).first()
    router = _ShardRouter(matcher, math.ceil((total_words or 1) / shard_words))

    # Route the stretches to shards. Both joins with the texts use the same key, so Spark shuffles the texts once.
    anchor_set = collect_set(struct("anchor", "salts")).alias("shared")
    row_anchors = (
        anchors.join(shared_anchors, "anchor").groupBy(_ROW_KEY_COLUMNS).agg(anchor_set)
    )
    schema = "order long, text_hash long, shard long, crowded boolean, start long, text binary"
    shards = (
        texts.join(row_anchors.hint("shuffle_hash"), _ROW_KEY_COLUMNS)
        .mapInArrow(router.stretches, schema)
        .groupBy("shard")
    )

    # Each shard identifies its repeated passages, compiles them into an automaton and finds their occurrences.
    schema = "order long, text_hash long, start long, end long"
    if (max_salts or 1) > 1:
        first_seen = shards.applyInArrow(
            lambda shard: matcher.first_uses(shard),
            "shard long, seen long, text binary",
        )
        matches = shards.cogroup(
            _find_earliest_across_shards(first_seen).groupBy("shard")
        ).applyInArrow(
            lambda shard, earlier_windows: matcher.locate(shard, earlier_windows),
            schema,
        )
    else:
        matches = shards.applyInArrow(lambda shard: matcher.locate(shard), schema)

    # Join the matched spans back to their texts.
    spans = matches.groupBy(_ROW_KEY_COLUMNS).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    with_spans = texts.join(
        spans.hint("shuffle_hash"), _ROW_KEY_COLUMNS, "left"
    ).select("doc_id", "text", "spans")
    schema = "doc_id long, text binary, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    return with_spans.mapInArrow(_remove_spans_from_batches, schema).withColumn(
        "text", col("text").cast("string")
    )


def _find_earliest_across_shards(first_seen: DataFrame) -> DataFrame:
    """Return each shard's windows that occur earlier in another shard, with their earliest ``order``.

    Hot anchors are salted, so each shard sees only some of their stretches.
    """
    first_seen = first_seen.withColumn("digest", sha2("text", 256))
    earliest = first_seen.groupBy("digest").agg(F.min("seen").alias("order"))
    return (
        first_seen.join(earliest, "digest")
        .filter("`order` < seen")
        .select("shard", "order", "text")
    )


@dataclass(frozen=True)
class _WindowMatcher:
    width: int

    def stretches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, first word index and window count of each stretch."""
        ngram_size = math.ceil(self.width / 3)
        starts = words.window_starts(self.width)
        anchors = reduce_sliding_windows(
            reduce_sliding_windows(words.hashes(), ngram_size),
            self.width - ngram_size + 1,
            np.minimum,
        )[starts]
        run_starts = np.flatnonzero(
            run_start_mask(anchors) | run_start_mask(starts - np.arange(len(starts)))
        )
        return (
            mix64(anchors[run_starts]).view(np.int64),
            starts[run_starts],
            np.diff(run_starts, append=len(starts)),
        )

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = Words(block["text"].to_pylist())
            anchors, starts, n_windows = self.stretches(words)
            row_keys = {
                name: block[name].take(words.owners[starts])
                for name in _ROW_KEY_COLUMNS
            }
            yield pa.record_batch(
                row_keys
                | {
                    "anchor": anchors,
                    "n_words": (n_windows + self.width - 1).astype(np.int32),
                }
            )

    def first_uses(self, shard: pa.Table) -> pa.Table:
        """Return the shard's distinct hot-anchor windows, with the order of each one's first document as ``seen``."""
        shard = shard.filter(shard["crowded"]).sort_by("order")
        words = Words(shard["text"].to_pylist())
        starts = words.window_starts(self.width)
        starts = starts[
            np.sort(
                np.unique(
                    reduce_sliding_windows(words.hashes(), self.width)[starts],
                    return_index=True,
                )[1]
            )
        ]
        first_seen = (
            shard.select(["shard", "order"])
            .take(words.owners[starts])
            .rename_columns({"order": "seen"})
        )
        return first_seen.append_column(
            "text", pa.array(words.phrases(starts, starts + self.width), pa.binary())
        )

    def locate(self, *tables: pa.Table) -> pa.Table:
        """Build an automaton from a shard's repeated passages and find their occurrences in later documents."""
        shard = pa.concat_tables(tables, promote_options="default").sort_by("order")
        words = Words(shard["text"].to_pylist())
        # Dictionary-encode the words, so matches are exact and the automaton has a state per word, not per character.
        symbols = tuple(words.strings().dictionary_encode().indices.to_numpy().tolist())
        automaton = ahocorasick.Automaton(
            ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE
        )
        for first_word, end, earliest_order in self._recurring_passages(
            words, shard["order"].to_numpy()
        ):
            automaton.add_word(
                symbols[first_word:end], (earliest_order, end - first_word)
            )

        matches = []
        if len(automaton):
            automaton.make_automaton()
            columns = (
                shard[name].to_pylist() for name in ("order", "text_hash", "start")
            )
            offsets = words.bounds.tolist()
            for order, text_hash, start, first_word, end in zip(
                *columns, offsets, offsets[1:]
            ):
                # Rows with a null start only record a window's earliest occurrence in another shard.
                if start is not None:
                    for last_word, (earliest_order, length) in automaton.iter(
                        symbols[first_word:end]
                    ):
                        if earliest_order < order:
                            matches.append(
                                (
                                    order,
                                    text_hash,
                                    start + last_word + 1 - length,
                                    start + last_word + 1,
                                )
                            )
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, 4).T),
            ["order", "text_hash", "start", "end"],
        )

    def _recurring_passages(
        self, words: Words, orders: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return the start, end and earliest document order of each passage repeated in a later document.

        Texts must be sorted by ascending order. The original windows are split wherever any repeat starts or ends,
        so each repeat consists of whole passages.
        """
        starts = words.window_starts(self.width)
        _, first_indices, inverse = np.unique(
            reduce_sliding_windows(words.hashes(), self.width)[starts],
            return_index=True,
            return_inverse=True,
        )
        word_orders = orders[words.owners]
        original_starts = starts[first_indices][inverse]
        is_repeat = word_orders[original_starts] < word_orders[starts]
        starts = starts[is_repeat]
        original_starts = original_starts[is_repeat]
        indices = np.arange(len(starts))
        is_run_start = run_start_mask(starts - indices) | run_start_mask(
            original_starts - indices
        )
        has_repeat, is_boundary = np.zeros((2, len(word_orders) + 1), bool)
        has_repeat[original_starts] = is_boundary[original_starts[is_run_start]] = (
            is_boundary[original_starts[np.roll(is_run_start, -1)] + 1]
        ) = True
        bounds = np.flatnonzero(is_boundary)
        selected = np.flatnonzero(has_repeat[bounds])
        return zip(
            bounds[selected].tolist(),
            (bounds[selected + 1] + self.width - 1).tolist(),
            word_orders[bounds[selected]].tolist(),
        )


@dataclass(frozen=True)
class _ShardRouter:
    """Extracts the stretches whose anchors appear in the ``shared`` column and assigns them to shards."""

    windows: _WindowMatcher
    n_shards: int

    def stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(_deduplicate_rows(batches)):
            words = Words(block["text"].to_pylist())
            anchors, starts, n_windows = self.windows.stretches(words)
            shared_anchors, n_salts = (
                field.to_numpy()
                for field in block["shared"].flatten().sort(by="anchor").flatten()
            )
            indices = np.searchsorted(shared_anchors, anchors).clip(
                max=len(shared_anchors) - 1
            )
            is_shared = shared_anchors[indices] == anchors
            anchors, starts, n_windows, n_salts = (
                x[is_shared] for x in (anchors, starts, n_windows, n_salts[indices])
            )

            row_indices = words.owners[starts]
            row_keys = {
                name: block[name].to_numpy()[row_indices] for name in _ROW_KEY_COLUMNS
            }
            row_hashes = mix64(
                chain(*(values.view(np.uint64) for values in row_keys.values()))
            ).view(np.int64)
            yield pa.record_batch(
                row_keys
                | {
                    "shard": (anchors % self.n_shards + row_hashes % n_salts)
                    % self.n_shards,
                    "crowded": n_salts > 1,
                    "start": starts - words.bounds[row_indices],
                    "text": pa.array(
                        words.phrases(
                            starts, starts + n_windows + self.windows.width - 1
                        ),
                        pa.binary(),
                    ),
                }
            )


def _deduplicate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition by row key. Salting cannot spread identical rows, so only one of them is matched."""
    seen = set()
    for batch in batches:
        index_by_key = {
            key: index
            for index, key in enumerate(
                zip(*(batch[name].to_pylist() for name in _ROW_KEY_COLUMNS))
            )
        }
        yield batch.take(
            pa.array(
                [index for key, index in index_by_key.items() if key not in seen],
                pa.int64(),
            )
        )
        seen.update(index_by_key)


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for block in iter_text_blocks(batches):
        texts, n_words, n_removed, removed = zip(
            *map(_remove_spans, block["text"].to_pylist(), block["spans"].to_pylist())
        )
        columns = {
            "doc_id": block["doc_id"],
            "text": texts,
            "n_words": n_words,
            "n_removed": n_removed,
        }
        yield pa.record_batch(columns | {"removed": pa.array(removed, spans_type)})


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[bytes, int, int, list[dict]]:
    """Remove sorted word spans and return the new text, original word count, removed word count and merged spans."""
    words = text.split()
    kept_words = []
    merged_spans = []
    cursor = 0
    for span in spans or ():
        if not merged_spans or span["start"] > cursor:
            kept_words += words[cursor : span["start"]]
            merged_spans.append({"start": span["start"]})
        merged_spans[-1]["end"] = cursor = max(cursor, span["end"])
    kept_words += words[cursor:]
    return b" ".join(kept_words), len(words), len(words) - len(kept_words), merged_spans
