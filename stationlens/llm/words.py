"""Vectorized tokenization and word hashing for blocks of texts. Words are delimited by ASCII whitespace."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_WHITESPACE = b"\t\n\v\f\r"
_UPPERCASE = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()

# Byte translation tables for text normalization. Each maps every separator to a space.
NORMALIZE_WHITESPACE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
LOWER_CASE = NORMALIZE_WHITESPACE.translate(
    bytes.maketrans(_UPPERCASE, _UPPERCASE.lower())
)
NO_PUNCTUATION = NORMALIZE_WHITESPACE.translate(
    bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
)

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``n_bytes`` of ``text`` each, without splitting any text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 64
        starts = np.flatnonzero(run_start_mask((sizes.cumsum() - sizes) // n_bytes))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


class Words:
    """Tokenized UTF-8 texts, with words indexed across all texts. Text ``i`` starts at word index ``bounds[i]``."""

    def __init__(
        self, texts: Sequence[bytes], translation_table: bytes = NORMALIZE_WHITESPACE
    ) -> None:
        self._bytes = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self._inside = np.frombuffer(self._bytes, np.uint8) != ord(" ")
        edges = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = edges[0::2] + 1
        self.lengths = edges[1::2] - edges[0::2]
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = mix64(
            self.packed(self.starts, self.lengths)
            ^ self.lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ self.packed(self.starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        spans = zip(self.starts[pending].tolist(), self.lengths[pending].tolist())
        hashes[pending] = np.array(
            [xxhash.xxh64_intdigest(self._bytes[pos : pos + n]) for pos, n in spans],
            np.uint64,
        )
        return hashes

    def packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a little-endian uint64."""
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)
        return uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")

    def strings(self) -> pa.BinaryArray:
        return binary_array(
            self._bytes.translate(None, b" "), sizes_to_offsets(self.lengths)
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each ``[start, end)`` index range, joined by single spaces."""
        joined = np.frombuffer(self._bytes, np.uint8)[1:][
            self._inside[1:] | self._inside[:-1]
        ].tobytes()
        offsets = sizes_to_offsets(self.lengths + 1)
        return [
            joined[start : end - 1]
            for start, end in zip(offsets[starts].tolist(), offsets[ends].tolist())
        ]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = values ^ values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * GOLDEN_GAMMA + second)


def reduce_sliding_windows(
    values: np.ndarray, window_size: int, combine: Callable = chain
) -> np.ndarray:
    """Reduce each sliding window with ``combine`` in O(log ``window_size``) steps. Hashes each window by default."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending with the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lookup_indices(vocabulary: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return the index of each key in ``vocabulary``, or -1 if it is missing.

    ``keys`` must be distinct. The hash table is built only on ``keys``, which is expected to be the smaller array.
    """
    hits = pc.index_in(vocabulary, keys)
    indices = np.full(len(keys), -1)
    indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
        hits.is_valid()
    ).to_numpy()
    return indices
