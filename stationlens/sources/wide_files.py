"""Parse the archive's wide format: comma-separated files with one line per UTC timestamp and one column per city."""

from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_insert,
    array_remove,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from stationlens.functions.parsing import (
    with_column_computed_once,
    count_fields,
    parse_leading_utc,
    parse_number,
    split_fields,
)
from stationlens.functions.weather import has_valid_temperature
from stationlens.operators.lookup import Lookup
from stationlens.operators.partitioning import ensure_min_partitions
from stationlens.rules import VALID_KELVIN
from stationlens.sources.text import build_header_lookup

LOCATION_COLUMNS = ("file_name", "line_no", "column_no")
QUARANTINE_COLUMNS = (*LOCATION_COLUMNS, "reason", "raw")

# Keep adjacent lines together when repartitioning, so that their cells still benefit from map-side aggregation.
_LINES_PER_RUN = 64


class WideFiles:
    """Parser for any number of wide-format files of one measure, given as numbered lines.

    Each file is parsed against its own header. City names are stored as values and never become column names, so
    they may contain any text, be duplicated, and differ between files.
    """

    def __init__(self, lines_df: DataFrame) -> None:
        self._headers = build_header_lookup(
            lines_df, cities=_drop_first_field(split_fields(col("header")))
        )
        self._cities: Lookup | None = None
        self._carried: list[str] = []
        self._lines = ensure_min_partitions(
            lines_df, "file_name", floor(col("line_no") / _LINES_PER_RUN)
        )

    def placed_by(self, city_lookup: Lookup) -> "WideFiles":
        """Return a copy that enriches each cell with its city's lookup columns, which are null for unmatched cities.

        This never shuffles the cells. A lookup that is too large to broadcast is joined to the header names instead,
        and each header then stores the lookup columns as arrays.
        """
        enriched = copy(self)
        enriched._cities = city_lookup
        if not city_lookup.fits_broadcast:
            enriched._carried = [
                name for name in city_lookup.rows.columns if name != "city"
            ]
            city_attributes = sort_array(
                collect_list(struct("column_no", *enriched._carried))
            ).alias("places")
            files_df = (
                self.columns()
                .join(city_lookup.rows, "city", "left")
                .groupBy("file_name")
                .agg(city_attributes)
            )
            arrays_df = files_df.select(
                "file_name", *[f"places.{name}" for name in enriched._carried]
            )
            enriched._headers = Lookup(
                self._headers.rows.join(arrays_df, "file_name", "left"), "file_name"
            )
        return enriched

    def columns(self) -> DataFrame:
        """Return every header name with its location, including empty and duplicate names."""
        names_df = self._headers.rows.select(
            "file_name", "header_no", posexplode("cities").alias("index", "city")
        )
        return names_df.select(
            "file_name",
            col("header_no").alias("line_no"),
            (col("index") + 1).alias("column_no"),
            "city",
        )

    def header_summary(self) -> DataFrame:
        """Return each file's ``cities``, its distinct name count and its duplicate names (``repeated``).

        A duplicate name may refer to two different cities, so the names in such a file are not reliable join keys
        for the nation lookup, and ``use_lookup`` is false.
        """
        names = col("names")
        files_df = with_column_computed_once(
            self._headers.rows, "names", sort_array(array_remove("cities", ""))
        )
        duplicates = array_distinct(
            F.filter(names, lambda name, index: name == get(names, index + 1))
        )
        n_distinct = size(array_distinct(names))
        return files_df.select(
            "file_name",
            "cities",
            n_distinct.alias("n_distinct"),
            duplicates.alias("repeated"),
            (n_distinct == size(names)).alias("use_lookup"),
        )

    def distinct_cities(self) -> DataFrame:
        """Return all distinct non-empty names. ``use_lookup`` is false for a name in any header that has duplicates."""
        return (
            self.cities()
            .groupBy("city")
            .agg(bool_and("use_lookup").alias("use_lookup"))
        )

    def cities(self) -> DataFrame:
        """Return each file's distinct non-empty names, with the file's ``use_lookup`` flag."""
        names = array_distinct(array_remove("cities", ""))
        return self.header_summary().select(
            "file_name", explode(names).alias("city"), "use_lookup"
        )

    def body(self) -> DataFrame:
        """Return the lines after each header, with the header's ``cities`` and the line's ``fault``, if any.

        ``observed_at`` is null for lines that yield no readings. Lines with too few or too many fields still yield
        the readings they contain.
        """
        line, header = col("line"), col("header")
        body_df = self._headers.attach(self._lines, n_facts=col("n_lines")).filter(
            col("line_no") > col("header_no")
        )
        timestamped_df = with_column_computed_once(
            body_df, "observed_at", when(line != header, parse_leading_utc(line))
        )
        field_count_diff = count_fields(line) - 1 - size("cities")
        fault = (
            when(line == header, "repeated_header")
            .when(line == "", "blank")
            .when(col("observed_at").isNull(), "bad_time")
            .when(
                field_count_diff != 0,
                when(field_count_diff < 0, "short_line").otherwise("long_line"),
            )
        )
        header_cols = "cities", *self._carried
        return timestamped_df.select(
            "file_name",
            "line_no",
            "line",
            *header_cols,
            "observed_at",
            fault.alias("fault"),
        )

    def rows(self) -> DataFrame:
        """Return the lines with a valid timestamp, split into ``cells``."""
        timestamped_df = self.body().filter(col("observed_at").isNotNull())
        cells = _drop_first_field(split_fields(col("line")))
        return timestamped_df.select(
            "file_name", "line_no", "observed_at", "cities", cells.alias("cells")
        )

    def cells(self) -> DataFrame:
        """Return one row per ``raw`` cell that has a matching header field, even if either is empty."""
        timestamped_df = self.body().filter(col("observed_at").isNotNull())
        cells_df = self._unpivot(
            timestamped_df, _drop_first_field(split_fields(col("line")))
        )
        return cells_df.filter(col("city").isNotNull() & col("raw").isNotNull()).drop(
            "fault"
        )

    def entries(self, only: Column | None = None) -> DataFrame:
        """Return readings and malformed lines in one pass. Malformed lines have ``column_no`` 0 and a ``reason``.

        Well-formed lines that fail the ``only`` predicate are skipped without being split.
        """
        line = col("line")
        fault = col("fault")
        n_cities = size("cities")
        lines_df = with_column_computed_once(self.body(), "fault", fault)
        cells = when(
            col("observed_at").isNotNull(), _drop_first_field(split_fields(line))
        ).otherwise(array())
        # Append a malformed line's raw text as an extra cell, which has no matching header name.
        cells = when(fault.isNull(), cells).otherwise(
            array_insert(F.slice(cells, 1, n_cities), n_cities + 1, line)
        )
        is_raw_line = col("city").isNull()
        return (
            self._unpivot(
                lines_df if only is None else lines_df.filter(fault.isNotNull() | only),
                cells,
            )
            .filter(is_raw_line | (col("city") != "") & (col("raw") != ""))
            .withColumn("column_no", when(is_raw_line, 0).otherwise(col("column_no")))
            .withColumn("reason", when(is_raw_line, fault))
            .drop("fault")
        )

    def readings(self) -> DataFrame:
        """Return non-empty cells with non-empty city names. Lines, columns and files are not deduplicated."""
        return self.cells().filter((col("city") != "") & (col("raw") != ""))

    def descriptions(self) -> DataFrame:
        """Return the readings as unmodified weather descriptions."""
        return self.readings().withColumnRenamed("raw", "description")

    def checked_temperatures(
        self, valid_range: tuple[float, float] = VALID_KELVIN
    ) -> DataFrame:
        """Parse the readings as temperatures, with a rejection ``reason`` for each invalid one."""
        return with_temperatures(self.readings(), valid_range)

    def temperatures(
        self, valid_range: tuple[float, float] = VALID_KELVIN
    ) -> DataFrame:
        """Return the numeric readings within ``valid_range``."""
        return (
            self.checked_temperatures(valid_range)
            .filter(has_valid_temperature(valid_range))
            .drop("raw", "reason")
        )

    def header_faults(
        self, city_lookup: Lookup, need_nation: bool = False
    ) -> DataFrame:
        """Return header names that are empty, not in ``city_lookup``, or missing a required ``nation``."""
        names_df = self.columns().withColumns(
            {"raw": col("city"), "city": nullif("city", lit(""))}
        )
        reason = when(col("raw") == "", "empty_name").otherwise("no_position")
        rejected_df = get_rejected_rows(
            city_lookup.attach(names_df, "left_anti").withColumn("reason", reason)
        )
        if not need_nation:
            return rejected_df
        nation_checked_df = city_lookup.attach(names_df).withColumn(
            "reason", when(col("nation").isNull(), "no_nation")
        )
        return rejected_df.union(get_rejected_rows(nation_checked_df))

    def line_faults(self) -> DataFrame:
        """Return malformed lines, each with its first validation error and ``column_no`` 0."""
        renamed_df = self.body().withColumnsRenamed({"fault": "reason", "line": "raw"})
        return get_rejected_rows(renamed_df.withColumn("column_no", lit(0)))

    def temperature_faults(
        self, valid_range: tuple[float, float] = VALID_KELVIN
    ) -> DataFrame:
        """Return readings that are non-numeric or outside ``valid_range``."""
        return get_rejected_rows(self.checked_temperatures(valid_range))

    def _unpivot(self, lines_df: DataFrame, cells: Column) -> DataFrame:
        zipped = arrays_zip("cities", cells.alias("cells"), *self._carried)
        unpivoted_df = lines_df.select(
            "*", posexplode(zipped).alias("index", "pair")
        ).select(
            "file_name",
            "line_no",
            (col("index") + 1).alias("column_no"),
            col("pair.cities").alias("city"),
            "observed_at",
            col("pair.cells").alias("raw"),
            "fault",
            *[f"pair.{name}" for name in self._carried],
        )
        return (
            self._cities.attach(unpivoted_df, "left")
            if self._cities and self._cities.fits_broadcast
            else unpivoted_df
        )


def with_temperatures(
    cells_df: DataFrame, valid_range: tuple[float, float] = VALID_KELVIN
) -> DataFrame:
    """Parse ``raw`` into ``temperature`` and set a ``reason`` on invalid rows that do not already have one."""
    parsed_df = with_column_computed_once(
        cells_df, "temperature", parse_number(col("raw"))
    )
    reason = when(col("temperature").isNull(), "not_number")
    reason = reason.when(~has_valid_temperature(valid_range), "out_of_range")
    return parsed_df.withColumn(
        "reason", coalesce("reason", reason) if "reason" in cells_df.columns else reason
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that have a rejection ``reason``, in the quarantine table schema."""
    return validated_df.filter(col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def _drop_first_field(fields: Column) -> Column:
    # Use a length that no line can reach; computing the actual size would split the line a second time.
    return F.slice(fields, 2, 2**30)
