"""Batch tokenization. Most words recur, so each worker caches their token ids to avoid tokenizing them again."""

import json
import re
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stationlens.llm.words import (
    binary_array,
    sizes_to_offsets,
    lookup_indices,
    iter_text_blocks,
)

ID_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")
# UTF-8 lead bytes that never start a whitespace character. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_VISIBLE_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_PUNCTUATION = b".,;:!?"
# Options that make a special token's matching depend on the surrounding text.
_CONTEXT_RULES = ("lstrip", "rstrip", "single_word")
_PROBE_TEXT = f"It's  two\tWords, 3.50 or 12; \n\n isn't it?! (e\u0301 \u0301x)\u00a0 \u4e16\u754c\r\nend. {_LETTERS} a\nb "


class BroadcastTokenizer:
    """A ``tokenizers`` file that is read on the driver and broadcast once to each executor."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield (block, token ids, token count per text), appending the end id to each text. Runs inside a task."""
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            ids, offsets = worker_state["encoder"].encode(block["text"].to_pylist())
            yield block, np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1


class Encoder:
    """Caching encoder that produces the same ids as tokenizing each full text without adding special tokens.

    Byte-level tokenizers pre-tokenize text into words before applying merges. For these, texts are split at a subset
    of the same boundaries, and each piece's ids are stored in a size-bounded cache. Other tokenizers encode full texts.
    """

    def __init__(self, definition: str, memory_bytes: int = _CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory_bytes = memory_bytes
        self._pieces = self._ids = pa.array([], pa.binary())

        config = json.loads(definition)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._visible = _build_byte_mask(
            _VISIBLE_BYTES.translate(None, bytes(token[0] for token in added_tokens))
        )
        self.cuts_texts = (
            "ByteLevel" in json.dumps(config["pre_tokenizer"])
            and not any(
                token[rule]
                for token in config["added_tokens"]
                for rule in _CONTEXT_RULES
            )
            and not set(b"".join(added_tokens))
            & set(_PUNCTUATION + string.whitespace.encode())
        )
        if self.cuts_texts:
            self._spelling = {ord(char): self._spell(char) for char in " " + _LETTERS}
            self.cuts_texts = (
                self.encode([_PROBE_TEXT.encode()])[0].tolist()
                == self._ask([_PROBE_TEXT])[0]
            )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, along with each text's offset into it."""
        if not self.cuts_texts:
            return _flatten_with_offsets(
                self._ask([text.decode(errors="replace") for text in texts])
            )
        buffer = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        split_points = self._cuts(buffer, text_offsets)
        pieces = binary_array(buffer, split_points).dictionary_encode()
        ids = self._recall(pieces.dictionary).take(pieces.indices)
        _, piece_offsets, data = ids.buffers()
        first_pieces = np.searchsorted(split_points, text_offsets)
        token_offsets = (
            np.frombuffer(piece_offsets, np.int32, len(split_points))[first_pieces]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(
            data or b"", ID_TYPE, token_offsets[-1]
        ), token_offsets.astype(np.int64)

    def _cuts(self, buffer: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the concatenated texts.

        Splits at text boundaries, before punctuation that follows a word, and before the last space or newline that
        precedes a word. A space stays attached to the word, while a newline becomes its own piece.
        """
        data = np.frombuffer(buffer, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        separators = separators[
            self._visible[data[separators + 1]] & ~is_boundary[separators + 1]
        ]
        punctuation = np.flatnonzero(
            np.frombuffer(buffer.translate(_IS_PUNCTUATION.tobytes()), bool)
        )
        punctuation = punctuation[_IS_ALPHANUMERIC[data[punctuation - 1]]]
        is_boundary[punctuation] = is_boundary[separators] = is_boundary[
            separators[data[separators] != ord(" ")] + 1
        ] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        cache_indices = lookup_indices(self._pieces, pieces)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        new_pieces = pieces.take(cache_misses)
        ids, offsets = _flatten_with_offsets(
            self._learn(
                [piece.decode(errors="replace") for piece in new_pieces.to_numpy(False)]
            )
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays(
            [self._ids, binary_array(ids, offsets * ID_TYPE.itemsize)]
        )
        cached_ids = self._ids.take(cache_indices)
        if self._pieces.nbytes + self._ids.nbytes > self._memory_bytes:
            # Frequent words tend to be cached first, so evict the newer half.
            self._pieces, self._ids = (
                self._pieces[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return cached_ids

    def _learn(self, pieces: list[str]) -> list[list[int]]:
        """Tokenize uncached pieces. Plain words need no pre-tokenization, so they take a fast path to the model."""
        is_plain = [
            _PLAIN_WORD_PATTERN.fullmatch(piece) is not None for piece in pieces
        ]
        fallback_ids = iter(
            self._ask([piece for piece, plain in zip(pieces, is_plain) if not plain])
        )
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        return [
            (
                [token.id for token in tokenize(piece.translate(translation_table))]
                if plain
                else next(fallback_ids)
            )
            for piece, plain in zip(pieces, is_plain)
        ]

    def _ask(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def _spell(self, char: str) -> str:
        """Normalize and pre-tokenize a character into the form the tokenizer's model expects."""
        normalizer = self._tokenizer.normalizer
        normalized = normalizer.normalize_str(char) if normalizer else char
        return "".join(
            part
            for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )


def _flatten_with_offsets(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), sizes_to_offsets(
        list(map(len, id_lists))
    )


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_PUNCTUATION = _build_byte_mask(_PUNCTUATION)
_IS_ALPHANUMERIC = _build_byte_mask((string.ascii_letters + string.digits).encode())
