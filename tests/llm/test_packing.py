from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationlens.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from tests.llm.corpus import documents, edge_case_rows, random_text, tokenizer_path


def reference_best_fit(lengths, capacity):
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 25)))
def test_histogram_plan_matches_per_item_best_fit(histogram):
    sequence_lengths = Counter()
    for slots in plan_slots(histogram, 40):
        for sequence_id in range(
            slots.first_sequence, slots.first_sequence + slots.n_sequences
        ):
            assert sequence_lengths[sequence_id] == slots.first_offset
            sequence_lengths[sequence_id] += slots.each * slots.length
    assert sorted(sequence_lengths.values()) == reference_best_fit(
        Counter(histogram).elements(), 40
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 4097)}, 4096))
        < 20_000
    )


def test_pieces_reconstruct_documents_and_pack_without_gaps(spark, either_size):
    data = (
        [(n, random_text(n, n % 60)) for n in range(300)]
        + [(300 + n, "same length") for n in range(200)]
        + edge_case_rows()
    )
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k"))
    capacity = 128
    expected = Counter()
    for doc_id, text in data:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            expected[
                doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()
            ] += 1

    pieces = pack_pieces(
        tokenize_and_split(
            documents(spark, data), tokenizer_path("word_bpe_49k"), 1, capacity
        ),
        capacity,
    )

    result = pieces.orderBy("offset").collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in result) == expected
    sequences = defaultdict(bytes)
    for row in result:
        assert 4 * row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.ids
    sequence_lengths = sorted(len(ids) // 4 for ids in sequences.values())
    assert sequence_lengths == reference_best_fit(
        [row.length for row in result], capacity
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(pieces).collect()
    } == sequences


def test_empty_table(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                documents(spark, []), tokenizer_path("word_bpe_49k"), end_id=1
            )
        ).collect()
        == []
    )


def test_rejects_missing_duplicate_or_oversized_pieces(spark):
    pieces = tokenize_and_split(
        documents(spark, [(1, random_text(1, 40))]),
        tokenizer_path("word_bpe_49k"),
        end_id=1,
        capacity=8,
    )
    for invalid_pieces, capacity in (
        (pieces.filter("piece > 0"), 8),
        (pieces.union(pieces), 8),
        (pieces, 7),
    ):
        with pytest.raises(ValueError, match="not the pieces of one cut"):
            pack_pieces(invalid_pieces, capacity)
