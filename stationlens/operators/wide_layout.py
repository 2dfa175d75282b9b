"""Format feed temperatures as the lines of wide-format files, with one file per nation and UTC month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    floor,
    get,
    inline,
    lit,
    repeat,
    size,
    sort_array,
    struct,
    substring,
    to_date,
    transform,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from stationlens.functions.clock import epoch_hours, from_epoch_hours
from stationlens.operators.climate import filter_valid_temperatures
from stationlens.operators.gathering import (
    PARTITION_COLUMN,
    repartition_by_keys,
    repartition_by_period,
)
from stationlens.operators.lookup import Lookup
from stationlens.operators.numbering import top_k_per_group, add_row_number
from stationlens.sources.scratch import materialize

FILE_KEYS = ("nation", "month")
TIME_LABEL = "datetime"

# Sentinel hour that sorts the header before every data row.
_HEADER_HOUR = -(2**31)


def build_hourly_cells(readings: DataFrame, nations: DataFrame) -> DataFrame:
    """Select the first valid temperature per city and hour, dropping cities whose names are not valid in a header.

    Each row holds one city-month as ``hours`` and ``temperatures`` arrays, so that joins do not repeat the names.
    """
    valid_cities = (
        nations.select("city", "nation")
        .dropna()
        .filter(col("city").rlike(r"\A[^,\r\n]+\z"))
    )
    valid_readings = filter_valid_temperatures(readings).select(
        "city", "observed_at", "reading_id", "temperature"
    )
    month = trunc(to_date("observed_at"), "month").alias("month")
    with_hour = repartition_by_period(
        valid_readings, unix_date(month), "city"
    ).withColumn("hour", epoch_hours("observed_at"))
    first_per_hour = top_k_per_group(
        with_hour,
        ["hour", "city", PARTITION_COLUMN],
        ["observed_at", desc("reading_id")],
    )
    cells = sort_array(collect_list(struct("hour", "temperature"))).alias("cells")
    monthly_cells = first_per_hour.groupBy("city", month, PARTITION_COLUMN).agg(cells)
    monthly_arrays = monthly_cells.selectExpr(
        "city", "month", "cells.hour AS hours", "cells.temperature AS temperatures"
    )
    # A city has at most one row per month, so no city is a hot key.
    return Lookup(valid_cities, "city").attach(monthly_arrays, n_facts=lit(1))


def format_wide_lines(cells: DataFrame) -> DataFrame:
    """Format each file's numbered lines: a header of sorted city names, then one line per hour that has data.

    Cities are never pivoted into columns and empty cells produce no rows, so the cost scales with the number of readings.
    """
    cells = materialize(cells)
    cities = cells.select(*FILE_KEYS, "city").distinct()
    column_lookup = Lookup(
        add_row_number(cities, FILE_KEYS, [col("city")], "column"), *FILE_KEYS, "city"
    )

    header_fields = column_lookup.rows.withColumn(
        "hour", lit(_HEADER_HOUR)
    ).withColumnRenamed("city", "text")
    exploded_cells = inline(arrays_zip("hours", "temperatures")).alias("hour", "text")
    value_fields = column_lookup.attach(cells, n_facts=lit(1)).select(
        *FILE_KEYS, "column", exploded_cells
    )
    fields = header_fields.unionByName(
        value_fields.withColumn(
            "text", col("text").cast("decimal(5, 2)").cast("string")
        )
    )

    # A file has at most 745 hours including the header, so line numbers can come from a sorted array of them.
    distinct_hours = cells.select(
        *FILE_KEYS, explode(array_prepend("hours", _HEADER_HOUR)).alias("hour")
    ).distinct()
    column_counts = column_lookup.rows.groupBy(*FILE_KEYS).agg(
        F.max("column").alias("width")
    )
    hours_per_file = distinct_hours.groupBy(*FILE_KEYS).agg(
        sort_array(collect_list("hour")).alias("hours")
    )
    populated_fields = sort_array(collect_list(struct("column", "text"))).alias(
        "filled"
    )
    n_cells = cells.agg(F.sum(size("hours"))).first()[0] or 0
    by_line = repartition_by_keys(
        fields, *FILE_KEYS, floor(col("hour") / 24), n_rows=n_cells
    ).groupBy("hour", *FILE_KEYS, PARTITION_COLUMN)
    layout_lookup = Lookup(
        hours_per_file.join(column_counts, list(FILE_KEYS)), *FILE_KEYS
    )
    lines = layout_lookup.attach(
        by_line.agg(populated_fields), n_facts=col("width") * size("hours")
    )
    return lines.select(
        "nation",
        substring(col("month").cast("string"), 1, len("yyyy-MM")).alias("month"),
        array_position("hours", col("hour")).cast("int").alias("line_no"),
        _format_line().alias("line"),
    )


def _format_line() -> Column:
    """Build a CSV line from the timestamp and the sparse ``filled`` fields, padding empty columns with commas."""

    def repeat_commas(count: Column) -> Column:
        return repeat(lit(","), count.cast("int"))

    def pad_field(field: Column, index: Column) -> Column:
        return concat(
            repeat_commas(field.column - zeroifnull(get("filled", index - 1).column)),
            field.text,
        )

    hour = col("hour")
    return concat(
        when(hour == _HEADER_HOUR, TIME_LABEL).otherwise(
            from_epoch_hours(hour).cast("string")
        ),
        array_join(transform("filled", pad_field), ""),
        repeat_commas(col("width") - element_at("filled", -1).column),
    )
