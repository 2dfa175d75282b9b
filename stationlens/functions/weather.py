"""Column expressions shared by all analyses. Readings have ``city``, ``observed_at`` and a measurement column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, sqrt, when, year

from stationlens.functions.clock import hours
from stationlens.rules import COMPARED_DECIMALS, VALID_KELVIN, SeasonRule


def has_valid_temperature(valid_range: tuple[float, float] = VALID_KELVIN) -> Column:
    """Check that the temperature is in range, which excludes null and NaN. Out-of-range values are never corrected."""
    return col("temperature").between(*valid_range)


def has_description() -> Column:
    """Check that the description is neither null nor empty."""
    return col("description") != ""


def has_city_and_time() -> Column:
    """Check that ``city`` and ``observed_at`` are both non-null."""
    return col("city").isNotNull() & col("observed_at").isNotNull()


def is_late_arrival(allowed_hours: float) -> Column:
    """Check whether the reading was received more than ``allowed_hours`` after its event time."""
    return col("received_at") - col("observed_at") > hours(allowed_hours)


def calendar_parts() -> dict[str, Column]:
    """Return the local year, month (1-12), day and hour (0-23) as a mapping for ``withColumns``."""
    date = col("local_date")
    return {
        "year": year(date),
        "month": F.month(date),
        "day": dayofmonth(date),
        "hour": col("local_hour"),
    }


def is_midday(rule: SeasonRule = SeasonRule()) -> Column:
    """Check whether ``local_hour`` is within the rule's midday hours."""
    return col("local_hour").between(*rule.hours)


def season(rule: SeasonRule = SeasonRule()) -> Column:
    """Map the month of ``local_date`` to ``winter``, ``summer`` or null."""
    month = F.month("local_date")
    return when(month.isin(*rule.winter_months), "winter").when(
        month.isin(*rule.summer_months), "summer"
    )


def round_for_ordering(number: Column | str) -> Column:
    """Round a computed value so that floating-point error does not affect the sort order."""
    return F.round(number, COMPARED_DECIMALS)


def planar_distance(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the Euclidean distance in degrees, without wrapping at the antimeridian."""
    delta_lat = lat - other_lat
    delta_lon = lon - other_lon
    return sqrt(delta_lat * delta_lat + delta_lon * delta_lon)
