"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the table directory. All stages but the last
return rows of their input with every column unchanged, including any extra columns. Null text is treated as empty,
rows are not dropped for having a null id or source, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stationlens.llm import queries
from stationlens.llm.chunk_recipes import find_exact_duplicates
from stationlens.llm.documents import select_one_per_key
from stationlens.llm.near_duplicates import cluster_near_duplicates
from stationlens.llm.source_mixing import apply_mix
from stationlens.llm.toxicity import remove_toxic_documents
from stationlens.session import get_spark_session
from stationlens.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Duplicate rows get the same outcome."""
    return remove_toxic_documents(docs, queries.train_severity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return select_one_per_key(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate cluster."""
    return select_one_per_key(docs, cluster_near_duplicates(docs).filter("kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Upsampled documents keep their ids."""
    return apply_mix(docs, queries.build_training_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row, including duplicates, into sequences. Returns one row per packed piece."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--save", required=True, help="a new Parquet folder for the packed pieces"
    )
    options = parser.parse_args()
    run(get_spark_session("corpus pipeline"), options.tables).write.parquet(
        options.save
    )


if __name__ == "__main__":
    main()
