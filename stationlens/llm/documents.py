"""Column expressions for document tables, and helpers for filtering them by an operator's results."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, xxhash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# All fields are nullable to match materialized keys. Casting a join key would prevent reuse of the join's partitioning.
KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def utf8_text() -> Column:
    return text().cast("binary").alias("text")


def row_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes different texts with null or duplicate ids."""
    return struct(doc_id(), xxhash64(text())).cast(KEY_TYPE).alias("key")


def select_one_per_key(documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``documents_df``, with all its columns, for each ``key`` in ``keys_df``."""
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    matched_df = documents_df.withColumn(key_col, row_key()).join(
        keys_df.select(col("key").alias(key_col)), key_col, "left_semi"
    )
    numbered_df = matched_df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return numbered_df.filter(col(row_number_col) == 1).drop(key_col, row_number_col)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"
