"""Exact duplicates, found by comparing recipes: the ordered identifiers of a text's content-defined chunks.

Chunks cross the network once, to verify their identifiers. After that only recipes move, at about a hundredth of the
size of their texts. Everything here is built-in SQL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stationlens.llm.documents import row_key, text
from stationlens.operators.lookup import Lookup
from stationlens.sources.scratch import materialize

# A sentence or a line, or at most 256 characters of one. The matches tile a text.
_SENTENCE_PATTERN = r"[^.\n]{0,255}+[.\n]?"
_MAX_CHUNK_FACTOR = 4


def split_into_chunks(documents: DataFrame, sentences_per_chunk: int = 16) -> DataFrame:
    """Cut each text into a ``chunk`` per ``place``, beside the row's ``key`` and ``text_sha256``.

    A chunk begins at each sentence whose hash is a multiple of ``sentences_per_chunk``, so an edit moves only the
    cuts next to it. None has more than four times that many sentences. An empty text is one empty chunk.
    """
    sentences = col("sentences")
    starts = col("starts")

    def is_start(number):
        return (number == 1) | (
            xxhash64(element_at(sentences, number)) % sentences_per_chunk == 0
        )

    def end_of(index):
        return coalesce(get(starts, index + 1), size(sentences) + 1)

    def subdivide(start, index):
        return sequence(
            start, end_of(index) - 1, lit(_MAX_CHUNK_FACTOR * sentences_per_chunk)
        )

    def chunk(start, index):
        return concat_ws("", F.slice(sentences, start, end_of(index) - start))

    split = regexp_extract_all(text(), lit(_SENTENCE_PATTERN), 0).alias("sentences")
    return (
        documents.select(row_key(), sha2(text(), 256).alias("text_sha256"), split)
        .withColumn("starts", F.filter(sequence(lit(1), size(sentences)), is_start))
        .withColumn("starts", flatten(transform(starts, subdivide)))
        .select(
            "key",
            "text_sha256",
            posexplode_outer(transform(starts, chunk)).alias("place", "chunk"),
        )
    )


def build_chunk_recipes(
    documents: DataFrame, sentences_per_chunk: int = 16, digest_bits: int = 64
) -> DataFrame:
    """The ``recipe`` of each distinct row, with its ``key``, ``text_sha256`` and number of ``copies``.

    A chunk's identifier is its digest, once the distinct chunks have shown that no other shares it. Chunks that do
    share one are spelt out beside it. Recipes are therefore equal exactly if texts are, whatever ``digest_bits`` is.
    """
    digest = shiftrightunsigned(xxhash64("chunk"), 64 - digest_bits).alias("digest")
    pieces = split_into_chunks(documents, sentences_per_chunk)
    digests = (
        pieces.select("chunk")
        .distinct()
        .groupBy(digest)
        .agg(count("*").alias("variants"))
    )
    checked = Lookup(digests.filter("variants > 1"), "digest").attach(
        pieces.select("*", digest), "left"
    )
    identifier = struct(
        "place", "digest", when(col("variants") > 1, col("chunk")).alias("spelling")
    )
    return checked.groupBy("key", "text_sha256").agg(
        sort_array(collect_set(identifier)).alias("recipe"),
        count_if(col("place") == 0).alias("copies"),
    )


def find_exact_duplicates(
    documents: DataFrame, sentences_per_chunk: int = 16, digest_bits: int = 64
) -> DataFrame:
    """Group identical texts, and keep the row with the largest id of each group.

    Returns, for every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the row's ``key``.
    Null and empty texts are one group. Repeated rows all count, and only one of them is kept. A null id ranks below
    all others.
    """
    rows = materialize(build_chunk_recipes(documents, sentences_per_chunk, digest_bits))
    groups = rows.groupBy("recipe").agg(
        F.max("key.doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    # With both sides stored, adaptive execution is free to split the partition of a huge group.
    joined = rows.join(materialize(groups), "recipe").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    kept = col("key.doc_id").eqNullSafe(col("keep_id")) & (col("copy") == 1)
    return joined.select(
        "key.doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", "key"
    )
