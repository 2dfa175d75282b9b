"""A job's output directory: named Parquet tables and text reports that are committed atomically."""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from stationlens.functions.clock import epoch_periods
from stationlens.operators.gathering import PARTITION_COLUMN
from stationlens.session import with_setting
from stationlens.sources.files import Folder
from stationlens.sources.text import write_lines

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""
_MANIFESTS_DIR = "_manifests"
_EMPTY_MANIFEST = json.dumps({"outputs": {}, "batches": {}, "settings": {}})


def partition_by_date(time_col: Column | str, days: int) -> Column:
    """Return a partition expression that maps a timestamp to the start date of its ``days``-day period."""
    return date_from_unix_date(epoch_periods(time_col, days) * days)


def partition_by_city(buckets: int) -> Column:
    """Return a partition expression that hashes ``city`` into the given number of buckets."""
    return pmod(xxhash64("city"), lit(buckets))


def list_partition_names(df: DataFrame, partition_expr: Column) -> list[str]:
    """Return the distinct partition values in ``df`` as strings."""
    return [
        row[0]
        for row in df.select(partition_expr.alias("name"))
        .distinct()
        .selectExpr("string(name)")
        .collect()
    ]


class Outputs:
    """Versioned store for the outputs under one path. Supports a single writer at a time.

    Spark writes every change to a new subdirectory. Exiting a ``with`` block commits the changes by adding one
    small manifest that lists the current subdirectories, so a job that fails midway leaves the previous version
    readable. Nothing is overwritten or deleted.

    A table may be partitioned by a non-null date, number or simple string. A merge then reads and rewrites only the
    affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        manifest_files = [
            name
            for name in self._root.children(_MANIFESTS_DIR)
            if name.endswith(".json")
        ]
        self._version = max(
            (int(name.removesuffix(".json")) for name in manifest_files), default=0
        )
        self._published = (
            self._root.read_text(_manifest_path(self._version))
            if self._version
            else _EMPTY_MANIFEST
        )
        self._state = json.loads(self._published)

    def __enter__(self) -> "Outputs":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is not None:
            self._state = json.loads(self._published)
        elif json.dumps(self._state) != self._published:
            self._publish()

    def __contains__(self, name: str) -> bool:
        return name in self._state["outputs"]

    @property
    def names(self) -> list[str]:
        return sorted(self._state["outputs"])

    def partitions(self, name: str) -> list[str]:
        """Return a table's partition names, sorted."""
        return sorted(self._stored(name))

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return an output's current data directories, optionally limited to ``partitions``."""
        selected = self.partitions(name) if partitions is None else partitions
        return [
            self._root / folder
            for key in selected
            for folder in self._stored(name).get(key, [])
        ]

    def superseded_folders(self, name: str) -> list[str]:
        """Return stale directories from earlier versions and failed jobs, safe to delete once they have no readers."""
        in_use = {
            folder.partition(f"/{_PARTITION_COLUMN}=")[0]
            for output in self.names
            for folder in self.folders(output)
        }
        older_dirs = [
            child
            for child in self._root.children(name)
            if child < f"v{self._version + 1:08d}"
        ]
        return [
            folder
            for child in older_dirs
            if (folder := self._root / f"{name}/{child}") not in in_use
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, a subset of its partitions, or the lines of a report."""
        folders = self.folders(name, partitions)
        metadata = self._state["outputs"][name]
        schema = StructType.fromJson(metadata["schema"])
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.load(
            folders, metadata["format"], schema, recursiveFileLookup=True
        )

    def claim(self, source: str, batch_id: int = 0) -> bool:
        """Mark a named batch, or a source's next batch ID, as applied by this commit. Return False if already applied."""
        if self._state["batches"].get(source, -1) >= batch_id:
            return False
        self._state["batches"][source] = batch_id
        return True

    def pin(self, **settings: object) -> None:
        """Record the settings that the stored tables depend on. Raise ``ValueError`` if a recorded value differs."""
        for name, value in settings.items():
            if (stored := self._state["settings"].setdefault(name, str(value))) != str(
                value
            ):
                raise ValueError(
                    f"{self._root.path} was built with {name}={stored}, not {value}"
                )

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if name not in self:
            self._define(name, "parquet", schema, {})

    def replace(
        self, name: str, df: DataFrame, partition_expr: Column | None = None
    ) -> None:
        """Replace the table's contents with ``df``."""
        self._define(name, "parquet", df.schema, self._write(name, df, partition_expr))

    def replace_several(
        self, df: DataFrame, table_index: Column, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Like :meth:`append_several`, but replace the contents of each table."""
        for name, columns in tables.items():
            self._define(name, "parquet", df.select(*columns).schema, {})
        self.append_several(df, table_index, tables)

    def append_several(
        self, df: DataFrame, table_index: Column, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Append to several ``tables``, each with its own columns, in one pass.

        Rows are routed by the zero-based ``table_index``. All files are written under the first table's directory.
        """
        indices_by_column = {
            name: [i for i, columns in enumerate(tables.values()) if name in columns]
            for name in df.columns
        }
        masked_cols = [
            when(col(_PARTITION_COLUMN).isin(indices), col(name)).alias(name)
            for name, indices in indices_by_column.items()
            if indices
        ]
        folder = self._fresh_folder(next(iter(tables)))
        routed_df = df.withColumn(_PARTITION_COLUMN, table_index).select(
            *masked_cols, _PARTITION_COLUMN
        )
        # One concurrent writer per table lets each task skip sorting its rows by table.
        with with_setting(
            df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", len(tables) + 1
        ):
            routed_df.write.partitionBy(_PARTITION_COLUMN).parquet(self._root / folder)
        written_partitions = self._partitions_in(folder)
        for i, (name, columns) in enumerate(tables.items()):
            self.create(name, df.select(*columns).schema)
            self._stored(name).setdefault(_UNPARTITIONED, []).extend(
                written_partitions.get(str(i), [])
            )

    def replace_text(
        self, name: str, lines_df: DataFrame, per: Sequence[str] = ()
    ) -> None:
        """Replace a report with ``lines_df``, written as one text file or one per value of the ``per`` columns."""
        folder = self._fresh_folder(name)
        write_lines(lines_df, self._root / folder, per)
        self._define(
            name, "text", lines_df.select("line").schema, {_UNPARTITIONED: [folder]}
        )

    def append(
        self, name: str, df: DataFrame, partition_expr: Column | None = None
    ) -> None:
        """Append ``df`` to the table. Data already repartitioned for writing is not shuffled again."""
        self.create(name, df.drop(PARTITION_COLUMN).schema)
        for key, folders in self._write(name, df, partition_expr).items():
            self._stored(name).setdefault(key, []).extend(folders)

    def rewrite(
        self,
        name: str,
        partitions: Collection[str],
        df: DataFrame,
        partition_expr: Column | None,
    ) -> None:
        """Drop ``partitions`` from the table and append ``df``."""
        self.create(name, df.schema)
        for key in partitions:
            self._stored(name).pop(key, None)
        self.append(name, df, partition_expr)

    def merge(
        self,
        name: str,
        df: DataFrame,
        merge_fn: MergeFunction,
        partition_expr: Column | None = None,
    ) -> list[str]:
        """Replace the partitions affected by ``df`` with ``merge_fn(existing_df, df)`` and return their names."""
        self.create(name, df.schema)
        affected_partitions = (
            [_UNPARTITIONED]
            if partition_expr is None
            else list_partition_names(df, partition_expr)
        )
        if affected_partitions:
            self.rewrite(
                name,
                affected_partitions,
                merge_fn(self.read(name, affected_partitions), df),
                partition_expr,
            )
        return affected_partitions

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_expr: Column | None = None,
    ) -> list[str]:
        """Upsert ``df`` via :meth:`merge`, replacing existing rows that match on ``keys``."""
        return self.merge(
            name,
            df,
            lambda existing_df, new_df: new_df.unionByName(
                existing_df.join(new_df, list(keys), "left_anti")
            ),
            partition_expr,
        )

    def _stored(self, name: str) -> dict[str, list[str]]:
        if name not in self:
            raise LookupError(f"{self._root.path} holds no output named {name!r}")
        return self._state["outputs"][name]["folders"]

    def _define(
        self,
        name: str,
        file_format: str,
        schema: StructType,
        folders: dict[str, list[str]],
    ) -> None:
        self._state["outputs"][name] = {
            "format": file_format,
            "schema": schema.jsonValue(),
            "folders": folders,
        }

    def _fresh_folder(self, name: str) -> str:
        return f"{name}/v{self._version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _write(
        self, name: str, df: DataFrame, partition_expr: Column | None
    ) -> dict[str, list[str]]:
        folder = self._fresh_folder(name)
        if partition_expr is None:
            df.write.parquet(self._root / folder)
            return {_UNPARTITIONED: [folder]}
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        keyed_df = df.withColumn(_PARTITION_COLUMN, partition_expr)
        balanced_df = (
            keyed_df.drop(PARTITION_COLUMN)
            if PARTITION_COLUMN in df.columns
            else keyed_df.hint("rebalance", _PARTITION_COLUMN)
        )
        balanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(self._root / folder)
        return self._partitions_in(folder)

    def _partitions_in(self, folder: str) -> dict[str, list[str]]:
        partition_dirs = [
            child
            for child in self._root.children(folder)
            if child.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            child.partition("=")[2]: [f"{folder}/{child}"] for child in partition_dirs
        }

    def _publish(self) -> None:
        manifest_json = json.dumps(self._state)
        if not self._root.create_text(_manifest_path(self._version + 1), manifest_json):
            raise RuntimeError(
                f"another job published to {self._root.path} in the meantime"
            )
        self._version, self._published = self._version + 1, manifest_json


def _manifest_path(version: int) -> str:
    return f"{_MANIFESTS_DIR}/{version:08d}.json"
