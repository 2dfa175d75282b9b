"""Test the named queries on tables whose content columns are all null or empty."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stationlens.llm import queries
from tests.support import assert_rows_equal

# Expected values for a subset of each query's columns, identical in both output rows.
EXPECTED = {
    "substring_dedup": {"n_words": 0, "n_removed": 0},
    "exact_dedup": {"keep_id": 50, "group_size": 2},
    "lm_scoring": {"n_tokens": 1, "n_known": 1},
    "source_mixing": {"size": 0, "source_size": 0, "target": 0.0, "taken": 0},
    "token_output": {"n_tokens": 1},
    "near_dedup": {"class_id": 0, "class_size": 2},
    "toxicity": {"grade": 0, "toxic": False},
    "top_k_search": {"rank": 1, "score": 0},
    "url_filter": {"host": "", "path": "", "rule": None, "verdict": "allow"},
    "best_fit_packing": {"piece": 0, "length": 1, "sequence_id": 0},
}


@pytest.fixture(scope="module")
def blank_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("blank")
    ids = [0, 50]
    blanks = [None, ""]
    tables = {
        "documents": {"doc_id": ids, "text": blanks, "source": blanks},
        "labels": {"doc_id": ids, "toxic": [0, 1]},
        "pages": {"page_id": ids, "url": blanks},
        "embeddings": {
            "vec_id": [*ids, 100],
            "embedding": pa.array([[], [], None], pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_handles_null_and_empty_values(spark, blank_tables, name):
    result = getattr(queries, name)(spark, blank_tables)
    assert_rows_equal(
        result.select(*EXPECTED[name]), [tuple(EXPECTED[name].values())] * 2
    )
