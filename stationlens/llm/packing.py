"""Best-fit packing of documents into fixed-capacity sequences, planned from a histogram of piece lengths.

There are at most ``capacity`` distinct lengths, so the plan size is independent of the corpus size. Each piece is
then assigned to a slot by its rank among the pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from stationlens.llm.documents import doc_id, utf8_text
from stationlens.llm.tokenizing import ID_TYPE, BroadcastTokenizer
from stationlens.llm.words import binary_array, sizes_to_offsets, concat_ranges
from stationlens.operators.lookup import Lookup
from stationlens.sources.scratch import materialize


class Slots(NamedTuple):
    """Slots in consecutive sequences, ``each`` per sequence, for pieces of one length starting at ``first_rank``."""

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    each: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing on a length histogram, filling each run of equally full sequences in one step."""
    plan = []
    # Runs are (free space, first sequence, count), sorted by free space. Start with one empty sequence per piece.
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space, first_sequence, n_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, count - n_placed)
            n_filled = min(n_sequences, (count - n_placed) // per_sequence)
            plan.append(
                Slots(
                    length,
                    n_placed,
                    first_sequence,
                    n_filled,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_placed += n_filled * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, n_filled))
            if n_filled < n_sequences:
                insort(
                    runs,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )
    return plan


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (offset in the document), ``length``, ``ids``
    (little-endian uint32), ``task`` (partition id) and ``turn`` (rank among the partition's pieces of that length).
    Ranking within partitions avoids sorting the pieces of a frequent length. An empty text yields only the end id.
    Duplicate rows and rows with a null id are processed like any other row.
    """
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path, end_id)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_counts = [0] * (capacity + 1)
        for block, ids, n_ids in tokenizer.encode(batches):
            n_pieces = -(-n_ids // capacity)
            row_indices = np.repeat(np.arange(len(n_ids)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_ids), n_pieces)
            lengths = np.minimum(
                n_ids[row_indices] - piece_indices * capacity, capacity
            )
            local_ranks = []
            for length in lengths.tolist():
                local_ranks.append(length_counts[length])
                length_counts[length] += 1
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": binary_array(
                        ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize
                    ),
                    "task": np.full(len(row_indices), TaskContext.get().partitionId()),
                    "turn": local_ranks,
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary, task long, turn long"
    return materialize(
        documents.select(doc_id(), utf8_text()).mapInArrow(split_partition, schema)
    )


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing ``task`` and ``turn``.

    ``pieces`` must be the complete output of :func:`tokenize_and_split`. Pieces of equal length are assigned to slots
    in read order. Extra columns are passed through.
    """
    spark = pieces.sparkSession
    expected_count = (F.max("turn") + 1).alias("turns")
    counts = materialize(
        pieces.groupBy("length", "task").agg(
            F.count("*").alias("count"), expected_count
        )
    )
    histogram = counts.groupBy("length").sum("count", "turns").collect()
    if any(
        length > capacity or count != n_expected
        for length, count, n_expected in histogram
    ):
        raise ValueError(
            f"these are not the pieces of one cut to a capacity of {capacity}"
        )
    plan = plan_slots({length: count for length, count, _ in histogram}, capacity)

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    ranked = Lookup(
        counts.select("length", "task", rank_offset.alias("before")), "length", "task"
    ).attach(pieces)
    # The plan size is bounded: each length splits at most two runs, and a sequence holds fewer than
    # sqrt(2 * capacity) distinct lengths.
    slots = spark.createDataFrame(
        pa.table(list(np.array(plan, np.int64).reshape(-1, 6).T), list(Slots._fields))
    )
    slot = col("before") + col("turn") - col("first_rank")
    per_sequence = col("each")
    assigned = ranked.join(broadcast(slots), "length").filter(
        (slot >= 0) & (slot < col("n_sequences") * per_sequence)
    )
    sequence_id = (
        col("first_sequence") + call_function("div", slot, per_sequence)
    ).alias("sequence_id")
    offset = (col("first_offset") + slot % per_sequence * col("length")).alias("offset")
    return assigned.select(*pieces.drop("task", "turn").columns, sequence_id, offset)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(sorted_pieces.ids, lit(b""), lambda acc, x: concat(acc, x)).alias(
        "ids"
    )
    return pieces.groupBy("sequence_id").agg(
        ids,
        sorted_pieces.doc_id.alias("doc_ids"),
        sorted_pieces.offset.alias("offsets"),
    )
