"""Format the clear-spring and ranking reports as numbered lines in fixed text layouts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    posexplode,
    sort_array,
    struct,
)

from stationlens.rules import COMPARED_DECIMALS, SeasonRule

# Downstream consumers depend on these exact formats, including the trailing spaces.
YEAR_LINE_FORMAT = "Year: %d  Cities: <  %s   >"
CITY_SEPARATOR = "   "
NATION_TITLE_FORMAT = "Nation: %s   Ranking Year %d"
TABLE_SEPARATOR = "-" * 57
TABLE_HEADER_FORMAT = "%4s %15s %10s %10s %s "
TABLE_LABELS = ("RANK", "CITY", "VALUE", "YEAR")
TABLE_WIDTHS = (4, 15, 10, 10)


def format_year_lines(cities_per_year: DataFrame) -> DataFrame:
    """Format each year's cities as one line, numbered in ascending year order."""
    line = format_string(YEAR_LINE_FORMAT, "year", array_join("cities", CITY_SEPARATOR))
    line_no = array_position(
        cities_per_year.agg(sort_array(collect_list("year"))).scalar(), col("year")
    )
    return cities_per_year.select(
        line_no.cast("int").alias("line_no"), "year", line.alias("line")
    )


def format_ranking_lines(
    top_cities: DataFrame, rule: SeasonRule = SeasonRule()
) -> DataFrame:
    """Format one fixed-width table per nation. A city that was not ranked in the previous year shows a dash."""
    rounded_difference = F.round(
        col("difference").cast(f"decimal(30, {COMPARED_DECIMALS})"), 2
    )
    fields = (
        col("rank"),
        col("city"),
        rounded_difference,
        coalesce(col("previous_rank").cast("string"), lit("-")),
    )
    row = concat(
        *[
            _format_cell(field.cast("string"), width)
            for field, width in zip(fields, TABLE_WIDTHS)
        ]
    )
    rows = sort_array(collect_list(struct("rank", row.alias("line"))))

    title = format_string(NATION_TITLE_FORMAT, "nation", lit(rule.year))
    header = lit(
        [
            TABLE_SEPARATOR,
            TABLE_HEADER_FORMAT % (*TABLE_LABELS, rule.previous_year),
            TABLE_SEPARATOR,
        ]
    )
    table = concat(array(title), header, col("rows.line"), lit([TABLE_SEPARATOR]))
    lines = (
        top_cities.groupBy("nation")
        .agg(rows.alias("rows"))
        .select("nation", posexplode(table))
    )
    return lines.select(
        "nation", (col("pos") + 1).alias("line_no"), col("col").alias("line")
    )


def _format_cell(text: Column, width: int) -> Column:
    """Left-pad ``text`` to ``width`` characters without truncating it, then append a space."""
    return concat(lpad(text, greatest(length(text), lit(width)), " "), lit(" "))
