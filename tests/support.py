"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stationlens.operators.local_time import LocalClock
from stationlens.plans.sql import with_shared_ctes
from stationlens.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_reading_ids = count(10**9)


class Reading(NamedTuple):
    reading_id: int
    station_id: int
    city: str | None
    observed_at: datetime | None
    temperature: float | None
    description: str | None
    received_at: datetime


def make_timestamp(text: str, **offset: float) -> datetime:
    return datetime.fromisoformat(text) + timedelta(**offset)


def make_reading(
    city, observed_at, temperature=280.0, description="mist", station=1, delay_hours=0.1
) -> Reading:
    """Build a reading with a unique ID."""
    observed_at = (
        make_timestamp(observed_at) if isinstance(observed_at, str) else observed_at
    )
    received_at = (observed_at or make_timestamp("2017-01-01")) + timedelta(
        hours=delay_hours
    )
    return Reading(
        next(_reading_ids),
        station,
        city,
        observed_at,
        temperature,
        description,
        received_at,
    )


def make_line_rows(files: dict[str, Sequence[str]]) -> list[tuple]:
    """Build a ``(file_name, line_no, line)`` row for each line, numbered from 1 within each file."""
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_arrow_table(schema: str, data: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL schema string."""
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(","))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in data], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, data: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, data), SCHEMAS.get(schema, schema)
    )


def clock(
    spark: SparkSession, *cities: str, zone: str = "UTC", nation: str = "Avalon"
) -> LocalClock:
    city_rows = [(city, zone, nation, 45.0) for city in cities]
    return LocalClock(
        make_df(
            spark, "city string, time_zone string, nation string, lat double", city_rows
        )
    )


def write_tables(folder: Path, base: str | None = None, **data: Sequence[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet, appending ``data`` to the rows from ``base``, if given."""
    for name in SCHEMAS:
        table = make_arrow_table(name, data.get(name, []))
        if base:
            table = pa.concat_tables(
                [pq.read_table(f"{base}/{name}.parquet").cast(table.schema), table]
            )
        # Parquet min/max statistics exclude NaN, so DuckDB would wrongly infer that NaN passes a range filter.
        pq.write_table(table, folder / f"{name}.parquet", write_statistics=False)
    return str(folder)


def sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def run_sql(folder: str, statement: str) -> pa.Table:
    return _connect_duckdb(folder).sql(statement).to_arrow_table()


def select(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs and return its sorted rows."""
    return rows(run_sql(folder, with_shared_ctes(query)))


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    table = _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(actual: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    table = actual.toArrow()
    columns = [
        pa.array([row[index] for row in expected], field.type)
        for index, field in enumerate(table.schema)
    ]
    assert all(
        len(row) == len(columns) for row in expected
    ), f"the columns are {table.column_names}"
    _assert_same_rows(table, pa.table(columns, table.column_names))


def assert_table_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the column names, column types and rows match."""
    table = actual.toArrow()
    assert [(f.name, _type_name(f.type)) for f in table.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    _assert_same_rows(table, expected)


def _assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-8,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            for pair in zip(actual_col.to_pylist(), expected_col.to_pylist()):
                assert _is_close(
                    *pair
                ), f"{name}: got {pair[0]!r}, expected {pair[1]!r}"


def _sort_table(table: pa.Table) -> pa.Table:
    keys = [field for field in table.schema if not pa.types.is_nested(field.type)]
    return table.sort_by(
        [
            (key.name, "ascending")
            for key in sorted(keys, key=lambda key: key.type == pa.float64())
        ]
    )


def _type_name(dtype: pa.DataType) -> str:
    return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-8)
    return got == wanted
