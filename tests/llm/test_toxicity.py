import random
from collections import Counter

import numpy as np
import pytest

from stationlens.llm.ordinal import SparseMatrix, fit_cumulative_link
from stationlens.llm.queries import read_table
from stationlens.llm.toxicity import (
    fit_severity_model,
    grade_documents,
    remove_toxic_documents,
)
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import make_df, sample_folder

LABELS_SCHEMA = "doc_id bigint, grade int"
# Synthetic toxic terms, indexed by severity grade.
INSULTS = ["", "grumbler", "wretchling", "vilewort"]


def test_ordinal_regression_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    matrix = rng.random((20_000, 4)) < 0.3
    weights = np.array([0, 0.5, 1.5, 3])
    thresholds = np.array([0.5, 2, 4])
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = SparseMatrix(len(matrix), *np.nonzero(matrix), np.ones(matrix.sum()))
    fitted_params = np.concatenate(fit_cumulative_link(features, grades, np.zeros(4)))
    assert fitted_params == pytest.approx([*weights, *thresholds], abs=0.1)


def test_grades_match_term_severity_in_long_documents(spark):
    grades = random.Random(0).choices(range(4), (7, 1, 1, 1), k=600)
    train_data = [
        (n, f"{random_text(n, 30)} {INSULTS[grade]}") for n, grade in enumerate(grades)
    ] + edge_case_rows()
    edge_case_labels = [
        (None, 3),
        (0, None),
        (1, 0),
        (10**12, 0),
        (10**12 - 1, 0),
        (-99, 1),
    ]
    labels = make_df(spark, LABELS_SCHEMA, [*enumerate(grades), *edge_case_labels])
    data = [
        (grade, f"{random_text(-grade, 20_000)} “{insult.upper()}!”")
        for grade, insult in enumerate(INSULTS)
    ]
    data += edge_case_rows()
    model = fit_severity_model(documents(spark, train_data), labels)
    docs = documents(spark, data)

    result = grade_documents(docs, model).collect()

    expected = Counter(
        (doc_id, doc_id if doc_id in range(4) else 0) for doc_id, _ in data
    )
    assert Counter((row.doc_id, row.grade) for row in result) == expected
    assert all(
        abs(row.expected_severity - row.grade) < 0.3 and row.toxic == (row.grade > 0)
        for row in result
    )
    filtered_docs = remove_toxic_documents(docs, model)
    assert filtered_docs.columns == docs.columns
    assert Counter(row[:2] for row in filtered_docs.collect()) == Counter(
        data[:1] + edge_case_rows()
    )


def test_held_out_accuracy_with_binary_labels(spark):
    docs, labels = (
        read_table(spark, sample_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    labels = labels.selectExpr("doc_id", "toxic AS grade", "quality")
    model = fit_severity_model(docs, labels.filter("doc_id % 4 > 0"))
    # Exclude low-quality documents labeled toxic: some have no abusive terms, so the text cannot predict their label.
    held_out = labels.filter("doc_id % 4 = 0 AND (grade = 0 OR quality = 1)")
    predictions = (
        grade_documents(docs, model).select("doc_id", "toxic").join(held_out, "doc_id")
    )
    confusion_matrix = Counter((row.grade, row.toxic) for row in predictions.collect())
    assert len(model.thresholds) == 3
    assert (
        confusion_matrix[1, True]
        >= 0.95 * (confusion_matrix[1, True] + confusion_matrix[1, False])
        > 0
    )
    assert confusion_matrix[0, True] <= 0.005 * confusion_matrix.total()


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_with_empty_or_single_class_labels(spark, labels):
    docs = documents(spark, [(1, "some text")])
    model = fit_severity_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert [tuple(row) for row in grade_documents(docs, model).collect()] == [
        (1, 0.0, 0.0, 0, False)
    ]
    assert grade_documents(documents(spark, []), model).collect() == []
