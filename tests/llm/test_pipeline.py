from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stationlens.llm.queries import read_table
from stationlens.sources.scratch import materialize
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import make_arrow_table, settings

SCHEMA = "doc_id bigint, text string, source string"
CLEAN = [(n, random_text(n, 80), ("web", "books", None)[n % 3]) for n in range(60)]
# Synthetic data: "vilewort" is a placeholder for a toxic term.
TOXIC = [(100 + n, f"{random_text(100 + n, 80)} vilewort", "web") for n in range(20)]
DUPLICATES = [(200, CLEAN[0][1], "web"), (201, CLEAN[1][1] + " more", "web")]
DATA = CLEAN + TOXIC + DUPLICATES + [(*row, "odd") for row in edge_case_rows()]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(n, 0) for n, *_ in CLEAN[:50]] + [(n, 1) for n, *_ in TOXIC[:15]]
    pq.write_table(make_arrow_table(SCHEMA, DATA), folder / "documents.parquet")
    pq.write_table(
        make_arrow_table("doc_id bigint, toxic int", labels), folder / "labels.parquet"
    )
    return str(folder)


def test_stage_outputs_and_end_to_end_run(spark, tables):
    docs, outputs = documents(spark, DATA, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, tables))
        assert docs.dtypes == input_dtypes
        outputs[name] = Counter(row[:3] for row in docs.collect())

    assert outputs["toxicity"] == Counter(DATA) - Counter(TOXIC)
    distinct_texts = sorted({text or "" for _, text, _ in outputs["toxicity"]})
    assert (
        sorted(text or "" for _, text, _ in outputs["exact_dedup"].elements())
        == distinct_texts
    )
    assert (
        DUPLICATES[0] in outputs["exact_dedup"]
        and CLEAN[0] not in outputs["exact_dedup"]
    )
    blank_rows = [row for row in DATA if row[1] and row[1].isspace()]
    assert outputs["near_dedup"] == outputs["exact_dedup"] - Counter(
        DUPLICATES[1:] + blank_rows
    )
    assert (
        set(outputs["source_mixing"]) <= set(outputs["near_dedup"])
        and max(outputs["source_mixing"].values()) == 2
    )
    packed = corpus_pipeline.run(spark, tables).filter("piece = 0").collect()
    assert Counter(row.doc_id for row in packed) == Counter(
        row[0] for row in outputs["source_mixing"].elements()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_empty_output(spark, tables, name, stage):
    assert stage(spark, documents(spark, [], SCHEMA), tables).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:4])
def test_stage_shuffles_documents_once(spark, tables, name, stage):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = stage(spark, read_table(spark, tables, "documents"), tables)
        plan = result._jdf.queryExecution().executedPlan().toString()
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.count("Exchange") == 1, plan
