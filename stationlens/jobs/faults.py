"""Quarantine and strict-mode handling for invalid input records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from stationlens.sources.outputs import Outputs
from stationlens.sources.scratch import checkpoint
from stationlens.sources.wide_files import (
    QUARANTINE_COLUMNS,
    LOCATION_COLUMNS,
    get_rejected_rows,
)


class InputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined or excluded."""


def quarantine_invalid_records(
    outputs: Outputs, *rejected_dfs: DataFrame, strict: bool = False
) -> None:
    """Write rejected text file records to the ``quarantine`` table. If ``strict``, raise on the first one."""
    outputs.replace("quarantine", reduce(DataFrame.unionByName, rejected_dfs))
    if strict:
        _raise_if_quarantined(outputs)


def write_entries(
    outputs: Outputs, entries: DataFrame, columns: Sequence[str], strict: bool = False
) -> None:
    """Write entries with a rejection ``reason`` to ``quarantine`` and the rest to ``readings``, in a single pass."""
    is_rejected = col("reason").isNotNull().cast("int")
    outputs.replace_several(
        entries, is_rejected, {"readings": columns, "quarantine": QUARANTINE_COLUMNS}
    )
    if strict:
        _raise_if_quarantined(outputs)


def aggregate_entries(
    entries: DataFrame,
    predicate: Column,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> tuple[DataFrame, DataFrame]:
    """In one pass, aggregate readings matching ``predicate`` and extract rejected records, each as its own group."""
    is_rejected = col("reason").isNotNull()
    quarantine_keys = [
        when(is_rejected, col(name)).alias(name) for name in QUARANTINE_COLUMNS
    ]
    aggregated = checkpoint(
        entries.filter(is_rejected | predicate)
        .groupBy(*keys, *quarantine_keys)
        .agg(*agg_exprs)
    )
    return aggregated.filter(~is_rejected).drop(*QUARANTINE_COLUMNS), get_rejected_rows(
        aggregated
    )


def _raise_if_quarantined(outputs: Outputs) -> None:
    if row := outputs.read("quarantine").orderBy(*LOCATION_COLUMNS).first():
        location = f"{row.file_name}, line {row.line_no}" + (
            f", column {row.column_no}" if row.column_no else ""
        )
        raise InputError(f"{row.reason} in {location}: {row.raw!r}")
