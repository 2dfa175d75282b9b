"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, sample_folder

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row size count order start length score copies group node _range a.b".split()
)


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows(first_id: int = 10**12) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, duplicate rows, duplicate IDs and null IDs."""
    texts = [
        None,
        "",
        " \t\r\n",
        "Größe\u00a0世界 \x1c 😀\vÉtÉ\x00",
        "x" * 70_000,
        random_text(-1, 30_000),
        "tie",
        "tie",
    ]
    duplicate_row = (first_id - 1, random_text(-2, 70))
    duplicate_id_rows = [
        (first_id - 2, random_text(-3, 60)),
        (first_id - 2, random_text(-4, 60)),
    ]
    null_id_rows = [(None, random_text(-5, 55)), (None, None)]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        *null_id_rows,
        (-7, "tie"),
    ]


def documents(
    spark: SparkSession,
    data: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    return (
        make_df(spark, schema, data)
        .repartition(3)
        .select("*", *[lit("other").alias(name) for name in CONFLICTING_COLUMNS])
    )


def sample(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_folder(scale)}/{table}.parquet").to_pylist()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
