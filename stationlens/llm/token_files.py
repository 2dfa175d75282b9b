"""Read and write token ids as binary files that a trainer can memory-map.

File layout (little-endian):

1. the concatenated token ids of its documents, as uint16 if the vocabulary fits and uint32 otherwise;
2. the document offsets into that array, Elias-Fano encoded;
3. the document ids relative to the first one, also Elias-Fano encoded;
4. a footer with the sizes of these sections.

A Parquet ``manifest`` in the same directory lists the files in order. Each task attempt uses a unique file name and
only successful attempts are recorded in the manifest, so a lost executor cannot corrupt the corpus.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from stationlens.llm.documents import doc_id, utf8_text
from stationlens.llm.elias_fano import EliasFano, encode_ascending
from stationlens.llm.tokenizing import ID_TYPE, BroadcastTokenizer
from stationlens.llm.words import binary_array, run_start_mask, sizes_to_offsets
from stationlens.session import get_shuffle_partitions

# Footer fields: first document id, byte sizes of the three sections, bytes per token id, and magic bytes.
_FOOTER_FORMAT = "<qQQQI4s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC_BYTES = b"EFT1"
_RANGE_BYTES = 64
_DOCUMENT_BATCH_SIZE = 4096
_ID_BATCH_SIZE = 1 << 20


def write_token_files(
    documents: DataFrame, output_dir: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``doc_id`` order, one file per partition.

    ``output_dir`` must be accessible from every executor and must not already contain a corpus. An empty text yields
    only the end id. Rows with duplicate ids are all written, ordered by text, and rows with a null id come last.
    """
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path, end_id)
    id_type = np.dtype("<u2") if tokenizer.largest_id < 1 << 16 else ID_TYPE

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = tokenizer.encode(batches)
        if (first_block := next(blocks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.tokens"
        doc_ids = []
        token_counts = []
        filesystem, path = _resolve_filesystem(output_dir)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{file_name}") as file:
            for block, ids, n_ids in chain([first_block], blocks):
                file.write(ids.astype(id_type).tobytes())
                doc_ids.append(block["doc_id"].drop_null().to_numpy().copy())
                token_counts.append(n_ids)
            offsets = sizes_to_offsets(np.concatenate(token_counts))
            file.write(
                _serialize_index(offsets, np.concatenate(doc_ids), id_type.itemsize)
            )
        entry = {
            "part": partition_id,
            "file": file_name,
            "n_documents": len(offsets) - 1,
            "n_tokens": offsets[-1],
        }
        yield pa.RecordBatch.from_pylist([entry])

    id_order = col("doc_id").asc_nulls_last()
    # A text prefix spreads rows with a skewed id across partitions while keeping the range partitioner's sample small.
    partitioned = documents.select(doc_id(), utf8_text()).repartitionByRange(
        id_order, substring("text", 1, _RANGE_BYTES)
    )
    sorted_docs = partitioned.sortWithinPartitions(id_order, "text")
    manifest = sorted_docs.mapInArrow(
        write_partition, "part long, file string, n_documents long, n_tokens long"
    )
    # This unpartitioned window processes only one row per task.
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    manifest.withColumn("start", start).write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(input_dir)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
                yield from TokenFileReader(file).batches(entry["start"])

    manifest = spark.read.parquet(f"{input_dir}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    return manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFileReader:
    """Provides random access by index to the documents in an open token file."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = struct.unpack(
            _FOOTER_FORMAT, file.read_at(_FOOTER_BYTES, file.size() - _FOOTER_BYTES)
        )
        (
            self._first_id,
            tokens_size,
            offsets_size,
            doc_ids_size,
            bytes_per_token,
            magic,
        ) = footer
        if magic != _MAGIC_BYTES:
            raise ValueError("not a complete token file")
        self._file = file
        self._id_type = np.dtype(f"<u{bytes_per_token}")
        self._bounds = EliasFano(file.read_at(offsets_size, tokens_size))
        self._names = EliasFano(file.read_at(doc_ids_size, tokens_size + offsets_size))

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        return self._ids(*self._bounds.select(np.array([index, index + 1])).tolist())

    def batches(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in bounded-size batches. ``base_offset`` is the token count of the preceding files."""
        for batch_start in range(0, len(self), _DOCUMENT_BATCH_SIZE):
            indices = np.arange(
                batch_start, min(batch_start + _DOCUMENT_BATCH_SIZE, len(self)) + 1
            )
            offsets = self._bounds.select(indices).astype(np.int64)
            split_points = [
                *np.flatnonzero(run_start_mask(offsets[:-1] // _ID_BATCH_SIZE)),
                len(indices) - 1,
            ]
            for low, high in zip(split_points, split_points[1:]):
                batch_offsets = offsets[low : high + 1]
                ids = self._ids(batch_offsets[0], batch_offsets[-1]).astype(ID_TYPE)
                yield pa.record_batch(
                    {
                        "doc_id": self._doc_ids(indices[low:high]),
                        "start": base_offset + batch_offsets[:-1],
                        "n_tokens": np.diff(batch_offsets),
                        "ids": binary_array(
                            ids, (batch_offsets - batch_offsets[0]) * ID_TYPE.itemsize
                        ),
                    }
                )

    def _ids(self, start: int, end: int) -> np.ndarray:
        itemsize = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at((end - start) * itemsize, start * itemsize),
            self._id_type,
        )

    def _doc_ids(self, indices: np.ndarray) -> pa.Array:
        non_null_ids = (
            self._names.select(indices[indices < len(self._names)]).view(np.int64)
            + self._first_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(indices) - len(non_null_ids), pa.int64()),
            ]
        )


def _serialize_index(
    offsets: np.ndarray, doc_ids: np.ndarray, bytes_per_token: int
) -> bytes:
    """Serialize the document offsets, document ids and footer that follow the token ids in a file."""
    first_id = doc_ids[0] if len(doc_ids) else 0
    encoded_offsets = encode_ascending(offsets)
    encoded_doc_ids = encode_ascending((doc_ids - first_id).view(np.uint64))
    footer = struct.pack(
        _FOOTER_FORMAT,
        first_id,
        offsets[-1] * bytes_per_token,
        len(encoded_offsets),
        len(encoded_doc_ids),
        bytes_per_token,
        _MAGIC_BYTES,
    )
    return encoded_offsets + encoded_doc_ids + footer


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style directory path or URI to a PyArrow filesystem and path."""
    if ":/" not in directory:
        return fs.LocalFileSystem(), str(Path(directory).absolute())
    return fs.FileSystem.from_uri(directory.replace("s3a://", "s3://"))
