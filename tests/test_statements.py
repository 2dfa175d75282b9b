"""Tests comparing every named query with its reference SQL."""

import os

import pytest

from stationlens.plans import get_query_catalogue
from stationlens.plans.sql import list_sql_queries, get_query_sql
from tests.support import assert_table_equal, run_sql, write_tables

# Together, these cover every large-table code path. Set TEST_ALL_SIZES=1 to run all queries that way (slow).
LARGE_TABLE_QUERIES = [
    "city_agglomerations",
    "clear_sky_cities",
    "copied_series_detection",
    "enrich_observations",
    "nearest_cities",
    "seasonal_ranking",
    "sigma_clipped_means",
]


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, awkward_tables, name):
    expected = run_sql(awkward_tables, get_query_sql(name))
    assert expected.num_rows > 0
    assert_table_equal(get_query_catalogue()[name](spark, awkward_tables), expected)


@pytest.mark.parametrize(
    "name",
    list_sql_queries() if os.environ.get("TEST_ALL_SIZES") else LARGE_TABLE_QUERIES,
)
def test_query_matches_reference_sql_without_broadcast(
    spark, awkward_tables, beyond_limits, name
):
    assert_table_equal(
        get_query_catalogue()[name](spark, awkward_tables),
        run_sql(awkward_tables, get_query_sql(name)),
    )


@pytest.mark.parametrize(
    "name", ["seasonal_ranking", "city_agglomerations", "stream_wide_file_ingest"]
)
def test_empty_tables_produce_empty_result(spark, tmp_path, name):
    tables_dir = write_tables(tmp_path)
    assert_table_equal(
        get_query_catalogue()[name](spark, tables_dir),
        run_sql(tables_dir, get_query_sql(name)),
    )
