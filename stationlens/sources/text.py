"""Read and write text files as tables of numbered lines: ``file_name``, ``line_no`` (1-based) and ``line``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substr,
    translate,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)

from stationlens.operators.lookup import Lookup
from stationlens.operators.numbering import add_row_number_across_blocks, add_row_number
from stationlens.session import get_shuffle_partitions
from stationlens.sources.files import Folder
from stationlens.sources.scratch import materialize

# Sidecar Parquet table in an output directory that lists values too long to use as subdirectory names.
LONG_NAMES_DIR = "_names"

_EMPTY_NAME = "~"
_DIGEST_PREFIX = "~~"
_MAX_NAME_LENGTH = 200
_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files, directories or globs. Large files are split across tasks, and line order is preserved."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines_df = number_lines(
        with_origin(spark.read.text(paths, recursiveFileLookup=True))
    )
    if len(paths) == 1 and (folder := Folder(spark, paths[0])).has(LONG_NAMES_DIR):
        return _with_full_names(
            lines_df, spark.read.parquet(folder / f"{LONG_NAMES_DIR}/*")
        )
    return lines_df


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List the ``file_name`` and escaped ``glob`` of each file :func:`read_lines` would read, without opening it."""
    files_df = spark.read.load(
        paths if isinstance(paths, str) else list(paths),
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files_df.select(
        _file_name(),
        regexp_replace(_file_path(), r"[*?\[\]{}\\]", r"\\$0").alias("glob"),
    )


def with_origin(text_df: DataFrame) -> DataFrame:
    """Add the source file name and block offset to each line of a batch or streaming text source.

    The name is the file's path, unless :func:`write_lines` wrote it under a ``file_name`` partition.
    """
    line = col("value")
    # The reader strips the byte order mark (BOM) from line 1 only, but concatenated files have one before every header.
    has_bom = line.startswith(_BYTE_ORDER_MARK) & ~line.rlike(r"\A.\d")
    stripped_line = when(has_bom, substr(line, lit(2))).otherwise(line)
    return text_df.select(
        _file_name(),
        col("_metadata.file_block_start").alias("_block"),
        stripped_line.alias("line"),
    )


def number_lines(
    text_df: DataFrame, land: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Number the unshuffled lines from :func:`with_origin`. The input is read once and materialized by ``land``."""
    materialized_df = land(text_df.withColumn("_row", monotonically_increasing_id()))
    return add_row_number_across_blocks(
        materialized_df, ["file_name"], "line_no"
    ).select("file_name", "line_no", "line")


def write_lines(lines_df: DataFrame, output_dir: str, per: Sequence[str] = ()) -> None:
    """Write ``line``, ordered by ``line_no``, to a new directory as one file or one per value of the ``per`` columns.

    A value too long for a subdirectory name is replaced by its hash and recorded in :data:`LONG_NAMES_DIR`.
    """
    encoded_df = lines_df.select(
        *[_to_folder_name(col(key)).alias(key) for key in per], "line_no", "line"
    )
    # Creating many small files is slow, so use a fixed number of tasks rather than one based on data size.
    partitioned_df = (
        encoded_df.repartition(get_shuffle_partitions(lines_df.sparkSession), *per)
        if per
        else encoded_df.repartition(1)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*per, "line_no").drop("line_no")
    sorted_df.write.partitionBy(*per).option("maxRecordsPerFile", 0).text(output_dir)
    if per and not (long_names_df := _find_long_names(lines_df, per)).isEmpty():
        long_names_df.write.parquet(f"{output_dir}/{LONG_NAMES_DIR}")


def with_stored_locations(df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Restore long file names and non-contiguous line numbers on rows read from a written copy of ``lines_df``."""
    df = _with_full_names(df, _find_long_names(lines_df, ["file_name"]))
    has_gaps = (F.min("line_no") != 1) | (F.max("line_no") != count("*"))
    files_with_gaps = Lookup(
        lines_df.groupBy("file_name")
        .agg(has_gaps.alias("has_gaps"))
        .filter("has_gaps"),
        "file_name",
    )
    if files_with_gaps.is_empty:
        return df
    original_df = files_with_gaps.attach(
        lines_df.select("file_name", col("line_no").alias("stored_no"))
    )
    line_no_lookup = Lookup(
        add_row_number(original_df, ["file_name"], [col("stored_no")], "line_no"),
        "file_name",
        "line_no",
    )
    return (
        line_no_lookup.attach(df, "left")
        .withColumn("line_no", coalesce("stored_no", "line_no"))
        .select(*df.columns)
    )


def build_header_lookup(lines_df: DataFrame, **derived_cols: Column) -> Lookup:
    """Build a lookup of each file's lowest-numbered line: ``file_name``, ``header_no``, ``header`` and ``n_lines``.

    ``derived_cols`` are added to the result. This takes one pass, plus a second only for files that have no line 1.
    """
    line_no = col("line_no")
    by_file_and_header = lines_df.groupBy(
        "file_name", when(line_no == 1, col("line")).alias("header")
    )
    by_file = by_file_and_header.agg(
        F.min(line_no).alias("line_no"), count("*").alias("n")
    ).groupBy("file_name")
    agg_exprs = (
        F.min(line_no).alias("header_no"),
        min_by("header", line_no).alias("header"),
        F.sum("n").alias("n_lines"),
    )
    header_lookup = Lookup(
        by_file.agg(*agg_exprs).withColumns(derived_cols), "file_name"
    )
    fallback_df = header_lookup.rows.filter("header IS NULL").withColumn(
        "line_no", col("header_no")
    )
    if fallback_df.isEmpty():
        return header_lookup
    fallback_df = (
        Lookup(fallback_df, "file_name", "line_no")
        .attach(lines_df)
        .withColumn("header", col("line"))
    )
    fallback_df = fallback_df.withColumns(derived_cols).select(
        *header_lookup.rows.columns
    )
    return Lookup(
        header_lookup.rows.filter("header IS NOT NULL").union(fallback_df), "file_name"
    )


def _file_path() -> Column:
    return url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))


def _file_name() -> Column:
    partition_value = nullif(
        regexp_extract(_file_path(), r"/file_name=([^/]+)/[^/]+\z", 1), lit("")
    )
    return coalesce(_from_folder_name(partition_value), _file_path()).alias("file_name")


def _find_long_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value in ``columns`` that is too long for a directory name, as ``name`` and its hashed ``folder``."""
    names_df = (
        df.select(*columns)
        .distinct()
        .select(explode(array(*[col(c).cast("string") for c in columns])))
    )
    encoded_df = names_df.select(
        _to_folder_name(col("col")).alias("folder"), col("col").alias("name")
    )
    return encoded_df.filter(col("folder").startswith(_DIGEST_PREFIX)).distinct()


def _with_full_names(df: DataFrame, long_names_df: DataFrame) -> DataFrame:
    name_lookup = Lookup(long_names_df.toDF("file_name", "_name"), "file_name")
    return (
        name_lookup.attach(df, "left")
        .withColumn("file_name", coalesce("_name", "file_name"))
        .select(*df.columns)
    )


def _to_folder_name(value: Column) -> Column:
    """URL-encode a value as a short, portable ASCII name, with ``~`` for ``%`` so that Spark does not re-escape it."""
    encoded = translate(url_encode(value), "%", "~")
    digest = concat(lit(_DIGEST_PREFIX), sha2(value, 256))
    return (
        when(octet_length(encoded) > _MAX_NAME_LENGTH, digest)
        .when(value == "", _EMPTY_NAME)
        .otherwise(encoded)
    )


def _from_folder_name(name: Column) -> Column:
    decoded = try_url_decode(translate(name, "~", "%"))
    return (
        when(name == _EMPTY_NAME, "")
        .when(name.startswith(_DIGEST_PREFIX), name)
        .otherwise(decoded)
    )
