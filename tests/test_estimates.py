"""Tests comparing approximate and iterative statistics with exact reference results."""

import random
from bisect import bisect_left, bisect_right

import pandas as pd
import pyarrow.parquet as pq
import pytest

from stationlens.operators import estimates
from stationlens.plans import climate
from stationlens.plans.sql import get_query_sql
from stationlens.sources.tables import with_row_id
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    assert_table_equal,
    make_df,
    make_reading,
    rows,
    run_sql,
    select,
    write_tables,
)


def test_quantiles_are_within_rank_error_bound(spark, awkward_tables):
    query = "SELECT city, year(observed_at), list(temperature ORDER BY temperature) FROM feed_temperatures GROUP BY ALL"
    result = rows(climate.approx_temperature_quantiles(spark, awkward_tables))
    for (city, year, n, *quantiles), (*key, values) in zip(
        result, select(awkward_tables, query), strict=True
    ):
        assert [city, year, n] == [*key, len(values)]
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.01) * n
            assert bisect_right(values, value) >= (probability - 0.01) * n


def test_distinct_counts_are_within_five_percent(spark, awkward_tables):
    query = """
        SELECT year(observed_at), month(observed_at), count(*), count(DISTINCT city),
               count(DISTINCT (city, date_trunc('hour', observed_at)))
        FROM readings WHERE city IS NOT NULL AND observed_at IS NOT NULL GROUP BY ROLLUP (1, 2)
    """
    result = rows(climate.approx_city_hour_coverage(spark, awkward_tables))
    for estimated, exact in zip(result, select(awkward_tables, query), strict=True):
        assert estimated[:3] == exact[:3] and estimated[3:] == pytest.approx(
            exact[3:], rel=0.05
        )


def test_finds_frequent_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {
        ("A", "fog"): 9000,
        ("", "1:x"): 130,
        ("𝔘:1", "2"): 130,
        ("𝔘:", "12"): 200,
        ("B", "fog"): 55,
    }
    counts |= {(f"rare {index}", "fog"): 1 for index in range(20_000)}
    pairs = [pair for pair, n in counts.items() for _ in range(n)]
    invalid_pairs = [(None, "fog"), ("A", ""), ("A", None)] * 5000
    readings = make_df(
        spark,
        "city string, description string",
        random.Random(1).sample(pairs, len(pairs)) + invalid_pairs,
    )
    result = {
        (city, description): n
        for city, description, n in rows(
            estimates.find_frequent_conditions(readings.repartition(3))
        )
    }
    assert set(result) == {
        pair for pair, n in counts.items() if n >= 0.004 * len(pairs)
    }
    assert all(
        abs(n - counts[pair]) <= 0.002 * len(pairs) for pair, n in result.items()
    )


def test_frequent_pair_counts_are_within_error_bound(spark, awkward_tables):
    query = "SELECT city, description, count(*) FROM readings WHERE city IS NOT NULL AND description <> '' GROUP BY ALL"
    counts = {row[:2]: row[2] for row in select(awkward_tables, query)}
    result = {
        row[:2]: row[2]
        for row in rows(climate.approx_frequent_conditions(spark, awkward_tables))
    }
    error_bound = 0.002 * sum(counts.values())
    assert {pair for pair, n in counts.items() if n >= 2 * error_bound} <= set(result)
    assert all(
        counts[pair] >= error_bound and abs(n - counts[pair]) <= error_bound
        for pair, n in result.items()
    )


def test_no_frequent_pairs_without_valid_readings(spark):
    assert_rows_equal(
        estimates.find_frequent_conditions(
            make_df(spark, "readings", [make_reading(None, None)]).repartition(3)
        ),
        [],
    )


def test_sampled_means_are_within_tolerance_and_exact_for_small_groups(
    spark, awkward_tables
):
    query = """
        SELECT nation, year, season, count(*), avg(temperature), stddev_pop(temperature) FROM feed_midday GROUP BY ALL
    """
    result = rows(climate.sampled_seasonal_means(spark, awkward_tables))
    for (*key, n_sampled, mean), (*exact_key, exact_mean, stddev) in zip(
        result, select(awkward_tables, query), strict=True
    ):
        assert key == exact_key and n_sampled == min(key[-1], 500)
        assert mean == pytest.approx(
            exact_mean, abs=1e-6 + (0.25 * stddev if n_sampled < key[-1] else 0)
        )


def test_duplicates_are_sampled_independently_regardless_of_partitioning(
    spark, tmp_path
):
    data = [("X", 2017, "summer", 0, 300.0)] * 10_000 + [
        ("X", 2017, "summer", key, 270.0) for key in range(1, 20_001)
    ]
    schema = (
        "nation string, year int, season string, reading_id bigint, temperature double"
    )
    pq.write_table(make_arrow_table(schema, data), tmp_path / "midday")
    midday = with_row_id(spark.read.parquet(str(tmp_path / "midday")))
    baseline = rows(estimates.compute_sample_means(midday))
    assert baseline == rows(estimates.compute_sample_means(midday.repartition(7)))
    assert baseline == rows(estimates.compute_sample_means(midday, margin=0.3))
    assert baseline[0][3:] == (30_000, 500, pytest.approx(280, abs=2))


def test_in_row_and_multi_pass_sigma_clipping_match_reference(
    spark, either_size, tmp_path
):
    rng = random.Random(2)
    temperatures_by_city = {
        "tails": [rng.gauss(280, 1) for _ in range(200)]
        + [285.0, 290.0, 310.0, 370.0, 200.0],
        "constant": [280.1] * 50 + [280.1005, 300.0],
        "single": [280.0],
        "pair": [200.0, 350.0, float("nan")],
    }
    readings = [
        make_reading(city, "2017-01-05", kelvin)
        for city, values in temperatures_by_city.items()
        for kelvin in values
    ]
    tables_dir = write_tables(tmp_path, readings=readings)
    expected = run_sql(tables_dir, get_query_sql("sigma_clipped_means"))
    assert max(expected["rounds"].to_pylist()) >= 2
    assert_table_equal(climate.sigma_clipped_means(spark, tables_dir), expected)


def test_adjusted_means_match_ten_alternating_least_squares_iterations(
    spark, awkward_tables
):
    query = "SELECT nation, station_id, observed_at::DATE, avg(temperature) FROM national_temperatures GROUP BY ALL"
    daily = pd.DataFrame(
        select(awkward_tables, query), columns=["nation", "station", "day", "value"]
    ).assign(effect=0.0)
    for _ in range(10):
        daily["level"] = (
            (daily.value - daily.effect)
            .groupby([daily.nation, daily.station])
            .transform("mean")
        )
        daily["effect"] = (
            (daily.value - daily.level)
            .groupby([daily.nation, daily.day])
            .transform("mean")
        )
    means = daily.groupby(["nation", "station"]).agg(
        n=("day", "size"), raw=("value", "mean"), level=("level", "first")
    )
    expected = list(means.reset_index().itertuples(index=False))
    assert_rows_equal(climate.coverage_adjusted_means(spark, awkward_tables), expected)
