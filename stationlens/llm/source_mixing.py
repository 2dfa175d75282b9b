"""Mixing sources to target weights by systematic sampling. Everything here is built-in SQL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stationlens.llm.documents import (
    KEY_TYPE,
    WORD_PATTERN,
    row_key,
    text,
    temp_column_name,
)
from stationlens.llm.running_totals import with_exclusive_running_total
from stationlens.operators.lookup import Lookup
from stationlens.sources.scratch import materialize

# Expected copies are summed as decimals, so the sums do not depend on how the rows are partitioned.
_DECIMALS = 9
_COPIES_TYPE = f"decimal(16, {_DECIMALS})"


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Each ``source`` with a ``weight`` from the repeating ``cycle``, in order of code points with null last."""
    sources = materialize(documents.select(_source_column()).distinct())
    numbered = with_exclusive_running_total(
        sources, lit(0), [col("source").asc_nulls_last()], lit(1), "turn"
    )
    weight = get(
        lit([float(weight) for weight in cycle]), (col("turn") % len(cycle)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Decide how many ``copies`` of each document go into a mix of ``volume`` times the words of the corpus.

    ``weights`` gives each ``source`` a ``weight``. Sources share the words by weight, but none gives more than
    ``max_epochs`` times its own; the excess goes to the others. Within a source, the documents' expected copies are
    laid end to end from one random offset, and a document is taken once for each integer that it crosses. They lie in
    order of size, which keeps a source's words within its longest document of the target.

    Returns, for every row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies``,
    ``taken`` words and the row's ``key``. Null is a source like any other. A source without words or without a
    positive weight gives nothing. Repeated rows and null ids are sampled like the rest, ties in size are broken by a
    hash of the row, and the same ``seed`` gives the same mix.
    """
    size = regexp_count(text(), lit(WORD_PATTERN)).cast("long").alias("size")
    sized = materialize(documents.select(row_key(), _source_join_key(), size))
    sources = sized.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weighted = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    targets = _with_targets(
        materialize(sources.join(weighted, "origin", "left")), volume, max_epochs
    )

    expected = (
        coalesce(try_divide("target", "source_size"), lit(0))
        .cast(_COPIES_TYPE)
        .alias("expected")
    )
    rows = Lookup(
        targets.select("origin", "source_size", "target", expected), "origin"
    ).attach(sized)
    order = [col("size"), xxhash64(lit(seed), "key")]
    laid_out = with_exclusive_running_total(
        rows, col("origin"), order, col("expected"), "before"
    )

    offset = (
        pmod(xxhash64(lit(seed), "origin"), lit(10**_DECIMALS)) / 10**_DECIMALS
    ).cast(_COPIES_TYPE)
    start = col("before").cast(f"decimal(30, {_DECIMALS})") + offset
    copies = (
        (floor(start + col("expected")) - floor(start)).cast("long").alias("copies")
    )
    taken = (copies * col("size")).alias("taken")
    return laid_out.select(
        "key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies,
        taken,
        "key",
    )


def apply_mix(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Each row of ``documents``, with all its columns, as often as the result of :func:`mix_sources` takes it."""
    key, row = temp_column_name(), temp_column_name()

    def with_source(of_row: Column) -> Column:
        return (
            struct(of_row, _source_column())
            .cast(f"struct<key: {KEY_TYPE}, source: string>")
            .alias(key)
        )

    taken = (
        mix.filter("copies > 0")
        .groupBy(with_source(col("key")))
        .agg(F.sum("copies").alias("copies"))
    )
    rows = documents.select(with_source(row_key()), struct("*").alias(row))
    # Repeated rows share a key, so one of them stands for the copies of all.
    chosen = rows.join(taken.hint("merge"), key).dropDuplicates([key])
    return chosen.select(row, explode(sequence(lit(1), "copies"))).select(f"{row}.*")


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _source_join_key() -> Column:
    """The source in a form that joins even if it is null."""
    return struct(_source_column()).alias("origin")


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Raise the words per unit of weight until the sources below their caps make up for those at them."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        full = cap <= weight * level
        words_left = F.sum("source_size") * float(volume) - F.sum(
            when(full, cap).otherwise(0)
        )
        raised = sources.agg(
            try_divide(words_left, F.sum(when(~full, weight)))
        ).first()[0]
        if raised is None or raised <= level * (1 + 1e-14):
            return sources.withColumn(
                "target", least(cap, coalesce(weight, lit(0)) * level)
            )
        level = raised
