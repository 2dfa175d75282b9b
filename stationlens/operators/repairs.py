"""Propose repairs for temperature cells that were rejected only because of formatting or unit errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    date_sub,
    explode,
    floor,
    log10,
    regexp_extract,
    sequence,
    to_date,
    try_divide,
    when,
)

from stationlens.functions.parsing import parse_number
from stationlens.functions.weather import round_for_ordering, has_valid_temperature
from stationlens.operators.climate import compute_daily_means
from stationlens.operators.lookup import Lookup
from stationlens.rules import FREEZING_KELVIN
from stationlens.sources.scratch import materialize
from stationlens.sources.wide_files import LOCATION_COLUMNS


def propose_repairs(
    cells: DataFrame, tolerance_kelvin: float = 15, context_days: int = 3
) -> DataFrame:
    """Reparse rejected cells: strip a ``unit_suffix``, convert ``celsius``, or restore a decimal point (``lost_point``).

    ``cells`` holds temperature cells with their validation results. Every proposal that is a valid temperature is
    returned. Its ``status`` compares it with the average of the city's daily means up to ``context_days`` before and
    after: ``confirmed`` within the tolerance, ``contradicted`` outside it, and ``unconfirmed`` if there are no daily
    means. The analyses never apply these repairs.
    """
    parsed_value = col("temperature")
    rescaled_value = try_divide(parsed_value, F.pow(10, floor(log10(parsed_value)) - 2))
    repair_type = (
        when(parsed_value.isNull(), "unit_suffix")
        .when(parsed_value < 1000, "celsius")
        .otherwise("lost_point")
    )
    repaired_value = (
        when(
            parsed_value.isNull(), parse_number(regexp_extract("raw", r"\A(.*)K\z", 1))
        )
        .when(parsed_value < 1000, parsed_value + FREEZING_KELVIN)
        .otherwise(rescaled_value)
    )
    rejected = cells.filter(col("reason").isNotNull()).withColumn(
        "utc_date", to_date("observed_at")
    )
    repaired = rejected.withColumns(
        {"repair": repair_type, "temperature": repaired_value}
    )
    proposals = materialize(repaired.filter(has_valid_temperature()))

    day_keys = ["city", "utc_date"]
    context_date = explode(
        sequence(date_sub("utc_date", context_days), date_add("utc_date", context_days))
    )
    date_pairs = (
        proposals.select(*day_keys)
        .distinct()
        .select("*", context_date)
        .toDF("city", "centre", "utc_date")
    )
    context_by_day = (
        compute_daily_means(cells)
        .join(date_pairs, day_keys)
        .groupBy("city", col("centre").alias("utc_date"))
    )
    within_tolerance = (
        round_for_ordering(F.abs(col("temperature") - col("usual"))) <= tolerance_kelvin
    )
    status = (
        when(within_tolerance, "confirmed")
        .when(~within_tolerance, "contradicted")
        .otherwise("unconfirmed")
        .alias("status")
    )
    with_baseline = Lookup(
        context_by_day.agg(avg("t_mean").alias("usual")), *day_keys
    ).attach(proposals, "left")
    return with_baseline.select(
        *LOCATION_COLUMNS, "city", "observed_at", "raw", "repair", "temperature", status
    )
