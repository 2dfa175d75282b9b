"""Resolution of city coordinates, time zones and nations. Names are always matched exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    lit,
    lower,
    max_by,
    nullif,
    radians,
    sin,
    struct,
    trim,
    when,
)

from stationlens.functions.geocoder import extract_country_name
from stationlens.functions.parsing import with_column_computed_once, is_finite
from stationlens.functions.weather import planar_distance
from stationlens.operators.lookup import Lookup
from stationlens.operators.nearest import NearestSearch, nearest_join
from stationlens.rules import COMPARED_DECIMALS

EARTH_RADIUS_KM = 6371


def positions(attributes: DataFrame, order_by: Column | str = "entry_no") -> DataFrame:
    """Return each city's ``lat`` and ``lon`` from its latest entry in which both coordinates are finite."""
    valid_entries = attributes.filter(col("city").isNotNull() & _has_coordinates())
    return valid_entries.groupBy("city").agg(
        *[max_by(axis, order_by).alias(axis) for axis in ("lat", "lon")]
    )


def get_delivered_positions(parsed_lines: DataFrame) -> DataFrame:
    """Return :func:`positions` from delivered coordinate files. File names must sort in delivery order."""
    return positions(parsed_lines, struct("file_name", "line_no"))


def compute_entry_distances(attributes: DataFrame) -> DataFrame:
    """Compute the ``distance`` from each valid entry to its city's position.

    A large distance suggests a typo or a different city with the same name.
    """
    latest_positions = Lookup(
        positions(attributes).toDF("city", "final_lat", "final_lon"), "city"
    )
    distance = planar_distance(
        *[col(name) for name in ("lat", "lon", "final_lat", "final_lon")]
    )
    return latest_positions.attach(attributes.filter(_has_coordinates())).select(
        "entry_no", "city", distance.alias("distance")
    )


def with_zone(cities: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add the ``time_zone``, ``anchor_no`` and ``distance`` of each city's nearest anchor.

    Ties are broken by the lowest ``anchor_no``.
    """
    targets = anchors.select("anchor_no", "time_zone", "lat", "lon")
    return nearest_join(cities, targets, ["city"], "anchor_no").drop("rank")


def find_spherical_zone_mismatches(cities: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return cities whose ``time_zone`` differs from the ``spherical_zone`` chosen by great-circle distance.

    Planar distance overstates east-west distances away from the equator and does not wrap at the antimeridian. Chord
    length increases with great-circle distance, so a 3D nearest-neighbour search finds the true nearest anchor.
    """
    lat, lon = radians("lat"), radians("lon")
    unit_vector = array(cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)).alias("_at")
    targets = anchors.select(
        col("anchor_no").alias("_id"),
        unit_vector,
        col("time_zone").alias("spherical_zone"),
    )
    points = with_zone(cities, anchors).select("city", "time_zone", unit_vector)
    nearest_anchors = NearestSearch(
        ["city"], decimals=COMPARED_DECIMALS, dimensions=3
    ).join(points, targets)
    mismatches = nearest_anchors.filter(col("time_zone") != col("spherical_zone"))
    distance_km = 2 * EARTH_RADIUS_KM * asin(col("distance") / 2)
    return mismatches.select(
        "city", "time_zone", "spherical_zone", distance_km.alias("kilometres")
    )


def with_nearest_place(
    cities: DataFrame,
    gazetteer: DataFrame,
    key_cols: Sequence[str] = ("city",),
    only: Column | None = None,
) -> DataFrame:
    """Add the ``place_id``, ``geocoded_nation`` and ``distance`` of the nearest place with a non-null nation."""
    places = gazetteer.filter(col("nation").isNotNull())
    targets = places.select(
        "place_id", col("nation").alias("geocoded_nation"), "lat", "lon"
    )
    return nearest_join(cities, targets, key_cols, "place_id", only=only).drop("rank")


def with_nation(
    cities: DataFrame, known_nations: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Add ``nation`` and ``nation_source`` from the lookup table, falling back to the gazetteer and then to null.

    Only lookup misses are geocoded. If ``cities`` has a ``use_lookup`` column, rows where it is false skip the lookup;
    a city may then appear once with each value.
    """
    key_cols = ["city"]
    joined = cities.join(known_nations.select("city", "nation"), "city", "left")
    if "use_lookup" in cities.columns:
        key_cols.append("use_lookup")
        joined = joined.withColumn("nation", when(col("use_lookup"), col("nation")))
    known = col("nation")
    geocoded = col("geocoded_nation")
    source = when(known.isNotNull(), "lookup").when(geocoded.isNotNull(), "gazetteer")
    return with_nearest_place(joined, gazetteer, key_cols, only=known.isNull()).select(
        *cities.columns,
        coalesce(known, geocoded).alias("nation"),
        source.alias("nation_source")
    )


def resolve_nations_per_file(
    file_cities: DataFrame,
    city_positions: DataFrame,
    known_nations: DataFrame,
    gazetteer: DataFrame,
) -> DataFrame:
    """Resolve the nation of each city in each wide file, using that file's ``use_lookup`` setting.

    Cities are deduplicated across files to avoid repeated geocoding.
    """
    distinct_cities = (
        file_cities.select("city", "use_lookup")
        .distinct()
        .join(city_positions, "city", "left")
    )
    city_nations = with_nation(distinct_cities, known_nations, gazetteer).drop(
        "lat", "lon"
    )
    resolved = Lookup(city_nations, "city", "use_lookup").attach(file_cities)
    source = coalesce("nation_source", lit("unresolved"))
    return resolved.select("file_name", "city", "nation", source.alias("source"))


def compute_coordinate_coverage(
    readings: DataFrame, attributes: DataFrame
) -> DataFrame:
    """For each city in the feed, return its position and its entry and distinct position counts in ``attributes``."""
    point = when(_has_coordinates(), struct("lat", "lon"))
    entry_stats = attributes.groupBy("city").agg(
        F.max(when(_has_coordinates(), struct("entry_no", "lat", "lon"))).alias("last"),
        count("*").alias("n_entries"),
        count_distinct(point).alias("n_positions"),
    )
    reading_counts = (
        readings.filter(col("city").isNotNull())
        .groupBy("city")
        .agg(count("*").alias("n_readings"))
    )
    coverage = reading_counts.join(entry_stats, "city", "left").fillna(
        0, ["n_entries", "n_positions"]
    )
    return coverage.select("city", "n_readings", "last.*", "n_entries", "n_positions")


def compute_nation_coverage(readings: DataFrame, nations: DataFrame) -> DataFrame:
    """Count cities, stations and readings per nation. Readings without a nation are grouped under null."""
    station_counts = readings.groupBy("city", "station_id").count()
    return (
        Lookup(nations, "city")
        .attach(station_counts, "left")
        .groupBy("nation")
        .agg(
            count_distinct("city").alias("n_cities"),
            count_distinct("station_id").alias("n_stations"),
            F.sum("count").alias("n_readings"),
        )
    )


def find_lookup_mismatches(
    city_positions: DataFrame, known_nations: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return lookup entries that differ from the geocoded nation, classified as ``spelling`` or ``conflict``."""
    known = col("known_nation")
    geocoded = col("geocoded_nation")
    entries = city_positions.join(
        known_nations.withColumnRenamed("nation", "known_nation"), "city"
    )
    mismatch_kind = when(
        lower(trim(known)) == lower(trim(geocoded)), "spelling"
    ).otherwise("conflict")
    mismatches = with_nearest_place(entries, gazetteer).filter(known != geocoded)
    return mismatches.select(
        "city", known, geocoded, "distance", mismatch_kind.alias("kind")
    )


def with_country(responses: DataFrame) -> DataFrame:
    """Add the ``country`` of each geocoder response and a ``status``: ``ok``, ``no_country`` or ``malformed``."""
    country_name = col("_name")
    status = (
        when(country_name.isNull(), "malformed")
        .when(country_name == "", "no_country")
        .otherwise("ok")
    )
    parsed = with_column_computed_once(
        responses, "_name", extract_country_name(col("xml"))
    )
    return parsed.withColumns(
        {"country": nullif(country_name, lit("")), "status": status}
    ).drop("_name")


def _has_coordinates() -> Column:
    return is_finite(col("lat")) & is_finite(col("lon"))
