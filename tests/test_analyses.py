"""Tests for the clear-sky and seasonal ranking rules, using hand-computed expected results."""

from stationlens.operators import clear_sky, geography, reports, seasons
from stationlens.rules import SeasonRule
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    clock,
    make_df,
    make_reading,
)

CLEAR = "sky is clear"
TOTALS_SCHEMA = "city string, year int, nation string, summer_sum double, summer_count int, winter_sum double, winter_count int"


def make_spring_readings(
    city, days=(15, 15, 15), per_day=18, description=CLEAR, year=2017
):
    return [
        make_reading(
            city,
            make_timestamp(f"{year}-0{month}-01", days=day),
            description=description,
        )
        for month, n_days in zip((3, 4, 5), days)
        for day in range(n_days)
    ] * per_day


def compute_differences(spark, readings, rule=SeasonRule()):
    midday = seasons.filter_midday_readings(
        make_df(spark, "readings", readings), clock(spark, "A", "B", "C"), rule
    )
    return seasons.compute_seasonal_differences(seasons.seasonal_totals(midday))


def make_totals_df(spark, diffs_by_year: dict[int, dict[str, float]], nation="Avalon"):
    data = [
        (city, year, nation, diff, 1, 0.0, 1)
        for year, diffs in diffs_by_year.items()
        for city, diff in diffs.items()
    ]
    return make_df(spark, TOTALS_SCHEMA, data)


def test_clear_spring_requires_both_thresholds_in_every_month(spark):
    cases = {
        "just enough": {},
        "a reading short": {"per_day": 17},
        "a day short": {"days": (31, 30, 14)},
        "a month missing": {"days": (31, 0, 31)},
        "other case": {"description": "Sky is Clear"},
        "trailing space": {"description": CLEAR + " ", "year": 2016},
    }
    readings = make_df(
        spark,
        "readings",
        [
            row
            for city, case in cases.items()
            for row in make_spring_readings(city, **case)
        ],
    )
    city_years = clear_sky.qualifying_years(
        clear_sky.find_clear_days(readings, clock(spark, *cases))
    )
    assert_rows_equal(
        clear_sky.collect_cities_per_year(city_years), [(2017, ["just enough"])]
    )


def test_city_years_are_sorted_numbered_and_chunked(spark):
    city_years = make_df(
        spark,
        "year int, city string",
        [(2017, "a"), (2017, "B"), (2016, "Z"), (2017, "A")],
    ).repartition(3)
    expected = [(1, 2016, "Z"), (2, 2017, "A"), (3, 2017, "B"), (4, 2017, "a")]
    assert [
        tuple(row) for row in clear_sky.sort_for_report(city_years).collect()
    ] == expected
    assert_rows_equal(
        clear_sky.collect_chunked_city_lists(city_years, part_size=2),
        [(2016, 1, ["Z"]), (2017, 1, ["A", "B"]), (2017, 2, ["a"])],
    )


def test_seasonal_differences_are_signed_and_use_pooled_means(spark):
    readings = [make_reading("A", "2017-06-01 12:00", 300.0)] * 3 + [
        make_reading("A", "2017-07-01 12:00", 304.0),
        make_reading("A", "2017-01-01 12:00", 280.0),
        make_reading("A", "2017-05-01 12:00", 200.0),
        make_reading("B", "2017-09-30 12:00", 280.0),
        make_reading("B", "2017-04-30 12:00", 295.0),
        make_reading("C", "2017-06-01 12:00", 290.0),
    ]
    assert_rows_equal(
        compute_differences(spark, readings).select("city", "difference"),
        [("A", 21.0), ("B", -15.0), ("C", None)],
    )


def test_midday_and_temperature_bounds_are_inclusive(spark):
    readings = [
        make_reading("A", f"2017-06-01 {time}")
        for time in ("11:59:59", "12:00", "15:59:59", "16:00")
    ]
    readings += [
        make_reading("B", "2017-06-01 12:00", kelvin)
        for kelvin in (173.14, 173.15, 373.15, 373.16, float("nan"))
    ]
    assert_rows_equal(
        compute_differences(spark, readings).select("city", "summer_count"),
        [("A", 2), ("B", 2)],
    )


def test_month_in_both_seasons_counts_as_winter(spark):
    result = compute_differences(
        spark, [make_reading("A", "2017-06-01 12:00")], SeasonRule(winter_months=(6,))
    )
    assert_rows_equal(result.select("summer_count", "winter_count"), [(0, 1)])


def test_previous_year_ranks_use_full_ranking(spark):
    diffs_by_year = {
        2017: {"A": 9.0, "B": 8.0, "C": 7.0, "D": 6.0},
        2016: {"A": 1.0, "B": 2.0, "D": 4.0, "E": 5.0},
    }
    assert_rows_equal(
        seasons.get_top_cities(make_totals_df(spark, diffs_by_year)),
        [
            ("Avalon", 1, "A", 9.0, 4),
            ("Avalon", 2, "B", 8.0, 3),
            ("Avalon", 3, "C", 7.0, None),
        ],
    )


def test_ranking_ignores_floating_point_error_and_breaks_ties_by_city(spark):
    ranked = seasons.get_top_cities(
        make_totals_df(spark, {2017: {"B": 0.1 + 0.2, "A": 0.3, "a": 0.3}})
    )
    assert_rows_equal(ranked.select("rank", "city"), [(1, "A"), (2, "B"), (3, "a")])


def test_nation_lookup_takes_precedence_unless_disabled(spark):
    cities = [
        ("A", True, 0.0, 0.0),
        ("A", False, 0.0, 0.0),
        ("B", True, 0.0, 0.0),
        ("C", True, None, None),
    ]
    resolved = geography.with_nation(
        make_df(
            spark, "city string, use_lookup boolean, lat double, lon double", cities
        ),
        make_df(spark, "known_nations", [("A", "X")]),
        make_df(
            spark, "gazetteer", [(1, "near", None, 0.0, 0.0), (2, "far", "Y", 5.0, 5.0)]
        ),
    )
    assert_rows_equal(
        resolved.select("city", "use_lookup", "nation"),
        [("A", True, "X"), ("A", False, "Y"), ("B", True, "Y"), ("C", True, None)],
    )


def test_ranking_report_uses_fixed_width_layout(spark):
    diffs_by_year = {
        2017: {"A name longer than its column": 20.125, "𝔘nter": -3.004999999999},
        2016: {"𝔘nter": 1.0},
    }
    lines = reports.format_ranking_lines(
        seasons.get_top_cities(make_totals_df(spark, diffs_by_year))
    ).orderBy("line_no")
    assert [row.line for row in lines.collect()] == [
        "Nation: Avalon   Ranking Year 2017",
        "---------------------------------------------------------",
        "RANK            CITY      VALUE       YEAR 2016 ",
        "---------------------------------------------------------",
        "   1 A name longer than its column      20.13          - ",
        "   2           𝔘nter      -3.01          1 ",
        "---------------------------------------------------------",
    ]
