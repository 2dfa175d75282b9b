"""Time zone id handling. Ids that are not in the IANA database fall back to UTC."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    convert_timezone,
    lit,
    split,
    str_to_map,
    when,
)

# IANA ids missing from Java's available zone ids, mapped to equivalent zones.
_ALIASES = {
    "EST": "America/Panama",
    "Factory": "Etc/UTC",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


@cache
def zone_ids() -> tuple[str, ...]:
    """Return the sorted IANA ids that Spark supports (roughly 600)."""
    java = SparkSession.active()._jvm.java
    available_ids = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    return tuple(
        sorted(zone for zone in available_ids if not zone.startswith("SystemV/"))
    )


def zone_index(zone: Column) -> Column:
    """Return the zone's 1-based index in :func:`zone_ids`, or 0 if unknown. It is a cheaper join key than the id."""
    return array_position(
        split(lit(",".join(zone_ids())), ","), _resolve_alias(zone)
    ).cast("int")


def is_known_zone(zone: Column) -> Column:
    """Check whether the zone exactly matches an id in the IANA database."""
    return zone_index(zone) > 0


def normalize_zone(zone: Column) -> Column:
    """Normalize a raw zone id for :func:`to_local`, resolving aliases and mapping unknown ids to UTC."""
    return when(~is_known_zone(zone), "UTC").otherwise(_resolve_alias(zone))


def to_local(utc: Column, zone: Column) -> Column:
    """Convert UTC to local time, including daylight saving. Expects a zone id from :func:`normalize_zone`."""
    return convert_timezone(lit("UTC"), zone, utc)


def _resolve_alias(zone: Column) -> Column:
    aliases = str_to_map(
        lit(",".join(f"{alias}:{target}" for alias, target in _ALIASES.items()))
    )
    return coalesce(aliases[zone], zone)
