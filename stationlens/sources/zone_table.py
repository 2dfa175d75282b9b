"""Parse the IANA time zone database's ``zone.tab`` file: tab-separated country code, coordinates and zone ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    get,
    lit,
    nullif,
    regexp_extract,
    rpad,
    substr,
    when,
)

from stationlens.functions.parsing import split_fields

# ISO 6709 latitude and longitude: signed degrees and minutes, with seconds in both or neither.
_COORDINATES_PATTERN = r"\A(?:[+-]\d{4}[+-]\d{5}|[+-]\d{6}[+-]\d{7})\z"
_ANGLES_PATTERN = r"([+-]\d+)([+-]\d+)"


def parse_zone_table(lines_df: DataFrame) -> DataFrame:
    """Parse ``time_zone``, ``lat`` and ``lon`` from each line, skipping comments and empty lines.

    A line is ``accepted`` if it has all three. The zone ID is not validated, and extra fields are ignored.
    """
    line = col("line")
    raw_coords, zone_id = (get(split_fields(line, "\t"), index) for index in (1, 2))
    lat, lon = (
        regexp_extract(
            when(raw_coords.rlike(_COORDINATES_PATTERN), raw_coords),
            _ANGLES_PATTERN,
            group,
        )
        for group in (1, 2)
    )
    parsed_df = lines_df.filter((line != "") & ~line.startswith("#")).withColumns(
        {
            "time_zone": nullif(zone_id, lit("")),
            "lat": _to_decimal_degrees(lat, 2),
            "lon": _to_decimal_degrees(lon, 3),
        }
    )
    return parsed_df.withColumn(
        "accepted", col("time_zone").isNotNull() & col("lat").isNotNull()
    )


def _to_decimal_degrees(angle: Column, degree_digits: int) -> Column:
    digits = rpad(substr(angle, lit(2)), degree_digits + 4, "0").cast("int")
    magnitude = (
        floor(digits / 10_000) + floor(digits / 100) % 100 / 60 + digits % 100 / 3600
    )
    return when(angle.startswith("-"), 0 - magnitude).otherwise(magnitude)
