"""Queries for city geography: coordinates, time zones, nations and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationlens.functions import weather
from stationlens.jobs import cities
from stationlens.operators import geography
from stationlens.operators.agglomerations import find_agglomerations
from stationlens.operators.local_time import LocalClock
from stationlens.operators.nearest import find_nearest_neighbours
from stationlens.plans.dataset import Dataset
from stationlens.sources import coordinate_files
from stationlens.sources.scratch import new_scratch_path


def scan_city_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line of the incoming coordinate files by field position and flag it as accepted or rejected."""
    return coordinate_files.parse_attributes(
        Dataset(spark, folder).table("attribute_lines")
    ).drop("line")


def lookup_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the coordinates of each feed city, flagging missing or conflicting entries."""
    return geography.compute_coordinate_coverage(
        *Dataset(spark, folder).tables("readings", "city_attributes")
    )


def planar_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance in degrees from each city list entry to its city's resolved coordinates."""
    return geography.compute_entry_distances(
        Dataset(spark, folder).table("city_attributes")
    )


def nearest_timezone(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time zone of the anchor nearest to each listed city."""
    dataset = Dataset(spark, folder)
    return dataset.with_zone(dataset.positions()).select(
        "city", "anchor_no", "time_zone", "distance"
    )


def spherical_timezone_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the cities whose time zone would change if great-circle distance were used."""
    dataset = Dataset(spark, folder)
    return geography.find_spherical_zone_mismatches(
        dataset.positions(), dataset.table("zone_anchors")
    )


def reverse_geocode_nation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nation of the gazetteer place nearest to each listed city."""
    dataset = Dataset(spark, folder)
    nearest = geography.with_nearest_place(
        dataset.positions(), dataset.table("gazetteer")
    )
    return nearest.select(
        "city", "place_id", col("geocoded_nation").alias("nation"), "distance"
    )


def resolve_nation(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the nation of each temperature file's cities by lookup, falling back to geocoding.

    The lookup is skipped if the header contains a duplicate name.
    """
    dataset = Dataset(spark, folder)
    reference_tables = dataset.tables("known_nations", "gazetteer")
    return geography.resolve_nations_per_file(
        dataset.temperature_files().cities(), dataset.positions(), *reference_tables
    )


def extract_country_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the country from each stored geocoder response, with a status that explains missing values."""
    responses = geography.with_country(
        Dataset(spark, folder).table("geocoder_responses")
    )
    return responses.select("response_id", "city", "country", "status")


def distinct_nations(spark: SparkSession, folder: str) -> DataFrame:
    """List the nations in the feed with their city, station and row counts."""
    dataset = Dataset(spark, folder)
    return geography.compute_nation_coverage(
        dataset.feed(), dataset.known_cities().select("city", "nation")
    )


def nation_source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale or misspelt lookup entries by comparing them with the gazetteer."""
    dataset = Dataset(spark, folder)
    return geography.find_lookup_mismatches(
        dataset.positions(), *dataset.tables("known_nations", "gazetteer")
    )


def enrich_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each feed row with its time zone, nation, local time, season and midday flag."""
    dataset = Dataset(spark, folder)
    clock = LocalClock(
        dataset.with_zone(dataset.known_cities()).select("city", "time_zone", "nation")
    )
    enriched = clock.annotate(dataset.feed()).withColumns(
        {"season": weather.season(), "midday": weather.is_midday()}
    )
    return enriched.select(
        "reading_id",
        "city",
        "observed_at",
        "time_zone",
        "nation",
        "ts_local",
        "season",
        "midday",
    )


def nearest_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each listed city, excluding the city itself."""
    return find_nearest_neighbours(Dataset(spark, folder).positions(), "city", k=5)


def city_agglomerations(spark: SparkSession, folder: str) -> DataFrame:
    """Find aliases and urban areas as connected components, linking cities at most 0.02 degrees apart."""
    return find_agglomerations(Dataset(spark, folder).positions())


def city_dimension_build(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the city dimension: coordinates, time zone and nation of every city in the feed or an archive header."""
    output = output or new_scratch_path(spark, "cities")
    dataset = Dataset(spark, folder)
    headers = (
        dataset.temperature_files()
        .columns()
        .unionByName(dataset.description_files().columns())
    )
    city_names = dataset.feed().select("city").unionByName(headers.select("city"))
    reference_tables = dataset.tables(
        "city_attributes", "zone_anchors", "known_nations", "gazetteer"
    )
    return cities.build_city_table(
        city_names, *reference_tables, output, strict=strict
    ).read("cities")


def city_attributes_merge(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert the incoming coordinate files into the stored positions, flagging new and moved cities."""
    output = output or new_scratch_path(spark, "positions")
    inputs = Dataset(spark, folder).tables("city_attributes", "attribute_lines")
    return cities.merge_positions(*inputs, output, strict=strict).read("positions")


def nation_lookup_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill the stored nation lookup from geocoder responses, so that later runs geocode fewer cities."""
    output = output or new_scratch_path(spark, "lookup")
    inputs = Dataset(spark, folder).tables("known_nations", "geocoder_responses")
    return cities.backfill_nation_lookup(*inputs, output).read("lookup")
