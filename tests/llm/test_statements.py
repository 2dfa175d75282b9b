import duckdb
import pytest

from stationlens.llm import queries
from stationlens.llm.sql import statement
from tests.support import assert_table_equal, sample_folder


@pytest.mark.parametrize("name", ["substring_dedup", "exact_dedup", "top_k_search"])
def test_query_matches_reference_sql(spark, name):
    folder = sample_folder("sf0.01")
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    assert_table_equal(
        getattr(queries, name)(spark, folder),
        connection.sql(statement(name)).to_arrow_table(),
    )
