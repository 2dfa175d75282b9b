"""Named queries over a directory of corpus tables. Each applies one operator to a full table with production settings.

The tables are ``documents``, ``labels``, ``embeddings`` and ``pages``, each stored as ``<name>.parquet``. Tokenizer
files are read from ``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from stationlens.llm.chunk_recipes import find_exact_duplicates
from stationlens.llm.language_model import score_documents, train_language_model
from stationlens.llm.near_duplicates import cluster_near_duplicates
from stationlens.llm.packing import tokenize_and_split, pack_pieces
from stationlens.llm.repeated_passages import remove_repeated_passages
from stationlens.llm.source_mixing import assign_cyclic_weights, mix_sources
from stationlens.llm.token_files import read_token_files, write_token_files
from stationlens.llm.toxicity import SeverityModel, fit_severity_model, grade_documents
from stationlens.llm.url_filter import ALLOW, BLOCK, classify_urls
from stationlens.llm.vector_search import quantize, top_inner_products
from stationlens.sources.scratch import new_scratch_path

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, returning word counts and a checksum."""
    cleaned = remove_repeated_passages(
        read_table(spark, tables, "documents"), window=50
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents with identical text, marking the latest in each group as the one to keep."""
    return find_exact_duplicates(read_table(spark, tables, "documents")).drop("key")


def lm_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's log probability under a language model trained on the corpus with a 10% holdout."""
    documents = read_table(spark, tables, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = train_language_model(documents.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = score_documents(documents, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mixing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix = build_training_mix(read_table(spark, tables, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_output(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset, length and checksum."""
    output = output or new_scratch_path(spark, "tokens")
    documents = read_table(spark, tables, "documents")
    write_token_files(
        documents, output, _tokenizer("byte_bpe_50k", tokenizer_dir), end_id=2
    )
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents, marking the earliest in each cluster as the one to keep."""
    return cluster_near_duplicates(read_table(spark, tables, "documents")).drop("key")


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's expected severity with a model trained on the labelled documents."""
    return grade_documents(
        read_table(spark, tables, "documents"), train_severity_model(spark, tables)
    )


def top_k_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 5 embeddings by inner product, using every 50th embedding as a query."""
    vectors = quantize(read_table(spark, tables, "embeddings"), scale=256)
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def url_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the reason."""
    return classify_urls(read_table(spark, tables, "pages"), URL_RULES)


def best_fit_packing(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_training_sequences(
        read_table(spark, tables, "documents"), tokenizer_dir
    ).drop("ids")


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def train_severity_model(spark: SparkSession, tables: str) -> SeverityModel:
    """Train the toxicity model on the labelled documents in the ``tables`` directory."""
    labels = read_table(spark, tables, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return fit_severity_model(read_table(spark, tables, "documents"), labels)


def build_training_mix(documents: DataFrame) -> DataFrame:
    """Build a mix 1.5 times the corpus size, with cyclic source weights 5, 2, 1 and at most two epochs per source."""
    return mix_sources(
        documents, assign_cyclic_weights(documents, (5, 2, 1)), volume=1.5, max_epochs=2
    )


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each piece with its token ids and their checksum."""
    pieces = tokenize_and_split(
        documents, _tokenizer("word_bpe_49k", tokenizer_dir), end_id=1, capacity=4096
    )
    packed = pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), capacity=4096)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], f"{name}.json")
