"""Elias-Fano coding: ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each, with random access.

The low bits of each value are bit-packed. Its high bits plus its index give the position of a set bit in a bit vector.
A rank directory stores the number of set bits before each block, so ``select`` can find the i-th without a full scan.
"""

import struct

import numpy as np

# Header fields: value count, low bits per value, number of bit vector blocks.
_HEADER_FORMAT = "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BLOCK_BITS = 256


def encode_ascending(values: np.ndarray) -> bytes:
    """Encode non-decreasing unsigned integers as a header, rank directory, bit vector and packed low bits."""
    values = values.astype(np.uint64)
    count = len(values)
    n_low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    set_bit_positions = (values >> np.uint64(n_low_bits)).astype(np.int64) + np.arange(
        count
    )
    n_blocks = int(set_bit_positions[-1]) // _BLOCK_BITS + 1 if count else 0
    bit_vector = np.zeros(n_blocks * _BLOCK_BITS, bool)
    bit_vector[set_bit_positions] = True
    rank_directory = np.searchsorted(
        set_bit_positions, np.arange(n_blocks) * _BLOCK_BITS
    ).astype("<u4")
    low = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(count, 8), 1, n_low_bits, "little"
    )
    packed = (
        np.packbits(bits, bitorder="little").tobytes() for bits in (bit_vector, low)
    )
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, count, n_low_bits, n_blocks),
            rank_directory.tobytes(),
            *packed,
        ]
    )


class EliasFano:
    """Random-access reader for the output of :func:`encode_ascending`. Decodes only the requested values."""

    def __init__(self, data: bytes) -> None:
        self._count, self._low_bits, n_blocks = struct.unpack_from(_HEADER_FORMAT, data)
        self._directory = np.frombuffer(data, "<u4", n_blocks, _HEADER_BYTES)
        payload = np.frombuffer(data, np.uint8)[
            _HEADER_BYTES + self._directory.nbytes :
        ]
        bit_vector, self._low = np.split(payload, [n_blocks * _BLOCK_BITS // 8])
        self._blocks = bit_vector.reshape(n_blocks, _BLOCK_BITS // 8)

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` as unsigned 64-bit integers."""
        block_idx = np.searchsorted(self._directory, indices, "right") - 1
        ranks_in_block = np.unpackbits(
            self._blocks[block_idx], 1, bitorder="little"
        ).cumsum(1, dtype=np.int16)
        offsets_in_block = (
            ranks_in_block <= (indices - self._directory[block_idx])[:, None]
        ).sum(1)
        high = (block_idx * _BLOCK_BITS + offsets_in_block - indices).astype(np.uint64)
        bit_positions = indices[:, None] * self._low_bits + np.arange(self._low_bits)
        low = (self._low[bit_positions >> 3] >> (bit_positions & 7) & 1) << np.arange(
            self._low_bits
        )
        return high << np.uint64(self._low_bits) | low.sum(1).astype(np.uint64)
