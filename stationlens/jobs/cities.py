"""Jobs that maintain the city reference tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from stationlens.jobs.faults import InputError, quarantine_invalid_records
from stationlens.operators import geography
from stationlens.operators.lookup import Lookup
from stationlens.sources.coordinate_files import (
    get_anchor_entries,
    format_anchors,
    parse_attributes,
    get_rejected_lines,
)
from stationlens.sources.outputs import Outputs
from stationlens.sources.zone_table import parse_zone_table

_MAX_NAMES_IN_ERROR = 20


def build_city_table(
    city_names: DataFrame,
    attributes: DataFrame,
    anchors: DataFrame,
    known_nations: DataFrame,
    gazetteer: DataFrame,
    path: str,
    strict: bool = False,
) -> Outputs:
    """Overwrite ``cities`` with the coordinates, time zone and nation of each city.

    Cities without coordinates are listed in ``unplaced``. If ``strict``, they fail the job and the existing tables
    are left unchanged.
    """
    cities = city_names.select("city").filter(col("city") != "").distinct()
    city_zones = geography.with_zone(
        cities.join(geography.positions(attributes), "city", "left"), anchors
    )
    with Outputs(city_names.sparkSession, path) as outputs:
        outputs.replace(
            "cities",
            geography.with_nation(
                city_zones.select("city", "lat", "lon", "time_zone"),
                known_nations,
                gazetteer,
            ),
        )
        unmatched = outputs.read("cities").filter(col("lat").isNull()).select("city")
        if strict and (
            examples := [
                row.city for row in unmatched.orderBy("city").take(_MAX_NAMES_IN_ERROR)
            ]
        ):
            raise InputError(
                f"cities without a position ({unmatched.count()} in all): {examples}"
            )
        outputs.replace("unplaced", unmatched)
    return outputs


def merge_positions(
    attributes: DataFrame, update_lines: DataFrame, path: str, strict: bool = False
) -> Outputs:
    """Upsert incoming coordinate files into the ``positions`` table, which is initialized from ``attributes``.

    The last valid line per city wins and no rows are deleted. ``change`` records each city's change type in this run.
    """
    parsed = parse_attributes(update_lines)
    point = struct("lat", "lon")
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted").when(new != old, "moved").otherwise("unchanged")
    )
    with Outputs(attributes.sparkSession, path) as outputs:
        quarantine_invalid_records(outputs, get_rejected_lines(parsed), strict=strict)
        if "positions" not in outputs:
            outputs.replace("positions", geography.positions(attributes))
        existing = outputs.read("positions").select("city", point.alias("old"))
        updates = geography.get_delivered_positions(parsed).select(
            "city", point.alias("new")
        )
        merged = existing.join(updates, "city", "full").withColumn(
            "point", coalesce(new, old)
        )
        outputs.replace(
            "positions", merged.select("city", "point.*", change_type.alias("change"))
        )
    return outputs


def backfill_nation_lookup(
    known_nations: DataFrame, responses: DataFrame, path: str
) -> Outputs:
    """Append newly geocoded cities to the ``lookup`` table, which is initialized from ``known_nations``.

    Uses each city's latest response that contains a country. Existing entries are never overwritten.
    """
    with Outputs(known_nations.sparkSession, path) as outputs:
        if "lookup" not in outputs:
            lineage_cols = {
                "origin": lit("lookup"),
                "response_id": lit(None).cast("long"),
            }
            outputs.replace(
                "lookup",
                known_nations.select("city", "nation").withColumns(lineage_cols),
            )
        unmatched = Lookup(outputs.read("lookup").select("city"), "city").attach(
            responses, "left_anti"
        )
        geocoded = geography.with_country(unmatched).dropna(subset="country")
        latest = geocoded.groupBy("city").agg(
            F.max(struct("fetched_at", "response_id", "country")).alias("latest")
        )
        lookup_cols = (
            col("latest.country").alias("nation"),
            lit("geocoder").alias("origin"),
            "latest.response_id",
        )
        outputs.append("lookup", latest.select("city", *lookup_cols))
    return outputs


def import_zone_table(lines: DataFrame, path: str, strict: bool = False) -> Outputs:
    """Convert the lines of a ``zone.tab`` file to the ``anchors`` table and the ``anchor_file`` used by the analyses.

    Lines without coordinates or a zone go to ``quarantine``. If ``strict``, they fail the job instead.
    """
    parsed = parse_zone_table(lines)
    with Outputs(lines.sparkSession, path) as outputs:
        quarantine_invalid_records(outputs, get_rejected_lines(parsed), strict=strict)
        outputs.replace("anchors", get_anchor_entries(parsed))
        outputs.replace_text("anchor_file", format_anchors(outputs.read("anchors")))
    return outputs
