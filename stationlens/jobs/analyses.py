"""The clear-sky and seasonal ranking analyses, which read wide-format files and write text reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, nullif, size, year

from stationlens.functions.parsing import has_non_number
from stationlens.functions.weather import has_valid_temperature, is_midday, season
from stationlens.jobs.faults import (
    InputError,
    quarantine_invalid_records,
    aggregate_entries,
)
from stationlens.operators import clear_sky, geography, reports, seasons
from stationlens.operators.local_time import (
    LocalClock,
    is_in_local_period,
    utc_period_prefilter,
)
from stationlens.rules import ClearSkyRule, SeasonRule
from stationlens.sources.outputs import Outputs
from stationlens.sources.scratch import checkpoint
from stationlens.sources.wide_files import WideFiles, with_temperatures


def find_clear_sky_cities(
    descriptions: WideFiles,
    attributes: DataFrame,
    anchors: DataFrame,
    path: str,
    rule: ClearSkyRule = ClearSkyRule(),
    strict: bool = False,
    extra_rejected: Sequence[DataFrame] = (),
) -> Outputs:
    """Find each year's cities with enough clear days in every required month.

    Writes the ``cities`` table (one row per year and city), the text ``report``, and a ``quarantine`` table of
    malformed lines, cities without coordinates and ``extra_rejected``. If ``strict``, any such record fails the job.
    """
    clock = LocalClock(
        geography.with_zone(geography.positions(attributes), anchors).select(
            "city", "time_zone"
        )
    )
    entries = descriptions.placed_by(clock.cities).entries(
        only=utc_period_prefilter(rule.months)
    )
    entries = clock.annotate(
        entries.filter((col("raw") == rule.condition) | col("reason").isNotNull())
    )
    n_clear = count("*").alias("n_clear")
    daily_counts, rejected = aggregate_entries(
        entries, is_in_local_period(rule.months), ["city", "local_date"], [n_clear]
    )
    with Outputs(attributes.sparkSession, path) as outputs:
        quarantine_invalid_records(
            outputs,
            descriptions.header_faults(clock.cities),
            rejected,
            *extra_rejected,
            strict=strict,
        )
        write_clear_sky_report(outputs, clear_sky.qualifying_years(daily_counts, rule))
    return outputs


def rank_seasonal_differences(
    temperatures: WideFiles,
    attributes: DataFrame,
    anchors: DataFrame,
    known_nations: DataFrame,
    gazetteer: DataFrame,
    path: str,
    rule: SeasonRule = SeasonRule(),
    strict: bool = False,
    extra_rejected: Sequence[DataFrame] = (),
) -> Outputs:
    """Find each nation's cities with the largest summer-minus-winter midday temperature difference.

    Cities in any header that contains duplicate names are geocoded instead of looked up. Writes the ``ranking``
    table, a text ``report`` per nation, and a ``quarantine`` table of malformed lines, non-numeric cells, cities
    without coordinates or a nation, and ``extra_rejected``. If ``strict``, any such record fails the job.
    """
    header_cities = temperatures.distinct_cities()
    city_zones = geography.with_zone(
        header_cities.join(geography.positions(attributes), "city"), anchors
    ).drop("distance")
    clock = LocalClock(
        geography.with_nation(city_zones, known_nations, gazetteer).select(
            "city", "time_zone", "nation"
        )
    )
    prefilter = utc_period_prefilter(rule.months, rule.years) | has_non_number(
        col("line")
    )
    entries = with_temperatures(
        temperatures.placed_by(clock.cities).entries(only=prefilter), rule.valid_range
    )
    # Out-of-range values are excluded but not quarantined, because they are not file format errors.
    derived_cols = {
        "reason": nullif("reason", lit("out_of_range")),
        "year": year("local_date"),
        "season": season(rule),
    }
    is_eligible = (
        has_valid_temperature(rule.valid_range)
        & is_midday(rule)
        & is_in_local_period(rule.months, rule.years)
    )
    entries = clock.annotate(entries).withColumns(derived_cols)
    totals, rejected = aggregate_entries(
        entries, is_eligible, ["city", "year", "nation"], seasons.seasonal_agg_exprs()
    )
    with Outputs(attributes.sparkSession, path) as outputs:
        header_errors = temperatures.header_faults(clock.cities, need_nation=True)
        quarantine_invalid_records(
            outputs, header_errors, rejected, *extra_rejected, strict=strict
        )
        write_ranking_report(outputs, seasons.get_top_cities(totals, rule), rule)
    return outputs


def explain_exclusions(
    temperatures: WideFiles,
    attributes: DataFrame,
    anchors: DataFrame,
    known_nations: DataFrame,
    gazetteer: DataFrame,
    path: str,
    rule: SeasonRule = SeasonRule(),
    strict: bool = False,
) -> Outputs:
    """Report which input cities :func:`rank_seasonal_differences` excludes, and why.

    Writes ``cities`` (all cities by year), ``left_out`` (excluded cities with reasons) and ``lookup_misses`` (cities
    whose nation did not come from the lookup table). If ``strict``, a city without a nation fails the job.
    """
    header_cities = temperatures.distinct_cities().join(
        geography.positions(attributes), "city", "left"
    )
    cities = checkpoint(geography.with_nation(header_cities, known_nations, gazetteer))
    if strict and (
        unmatched_row := cities.filter(col("nation").isNull()).orderBy("city").first()
    ):
        raise InputError(f"no_nation: {unmatched_row.city!r}")
    clock = LocalClock(geography.with_zone(cities, anchors).select("city", "time_zone"))
    readings = temperatures.placed_by(clock.cities).temperatures(rule.valid_range)
    totals = seasons.seasonal_totals(
        seasons.filter_midday_readings(readings, clock, rule, rule.years)
    )
    with Outputs(attributes.sparkSession, path) as outputs:
        outputs.replace(
            "cities", seasons.compute_exclusion_reasons(cities, totals, rule)
        )
        outputs.replace("left_out", outputs.read("cities").filter(size("reasons") > 0))
        lookup_misses = cities.filter(~col("nation_source").eqNullSafe("lookup"))
        outputs.replace(
            "lookup_misses", lookup_misses.select("city", "use_lookup", "nation")
        )
    return outputs


def write_clear_sky_report(outputs: Outputs, qualifying_years: DataFrame) -> DataFrame:
    """Overwrite the ``cities`` table and the text ``report``, and return the report lines."""
    outputs.replace("cities", qualifying_years)
    lines = reports.format_year_lines(
        clear_sky.collect_cities_per_year(outputs.read("cities"))
    )
    outputs.replace_text("report", lines)
    return lines


def write_ranking_report(
    outputs: Outputs, top_cities: DataFrame, rule: SeasonRule = SeasonRule()
) -> DataFrame:
    """Overwrite the ``ranking`` table and each nation's text ``report``, and return the report lines."""
    outputs.replace("ranking", top_cities)
    lines = reports.format_ranking_lines(outputs.read("ranking"), rule)
    outputs.replace_text("report", lines, per=["nation"])
    return lines
