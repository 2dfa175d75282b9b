"""Document toxicity grading using ordinal regression on full-text word and word-stem features."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log,
    xxhash64,
)

from stationlens.llm.documents import doc_id, utf8_text
from stationlens.llm.ordinal import SparseMatrix, fit_cumulative_link
from stationlens.llm.words import (
    NO_PUNCTUATION,
    Words,
    run_start_mask,
    list_array,
    mix64,
    iter_text_blocks,
)
from stationlens.sources.scratch import materialize

_STEM_BYTES = 5
# Latin-1 punctuation and symbols, general punctuation, and CJK punctuation.
_UNICODE_PUNCTUATION = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")
# The low bits of a term hash are reserved for the text's row index within its block.
_ROW_MASK = (1 << 14) - 1
# Chi-squared critical value for one degree of freedom at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_MIN_LIFT = 3
_FLAG_GRADES = 3


@dataclass(frozen=True)
class SeverityModel:
    """Sorted term hashes, their weights, and the score thresholds between consecutive grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: tuple[float, ...]

    def score(self) -> Column:
        """Return the weighted sum of the term features in each row's ``text``."""

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            blocks = iter_text_blocks([pa.record_batch({"text": texts})])
            scores = [
                _extract_features(block, self.terms).times(self.weights)
                for block in blocks
            ]
            return pa.array(np.concatenate([[], *scores]))

        return score_texts(utf8_text())


def fit_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 100_000,
    n_terms: int = 8192,
) -> SeverityModel:
    """Fit a severity model on ``labels``, which map ``doc_id`` to ``grade`` (0 is clean, higher is more toxic).

    If the labels are binary, flagged documents are graded 1 to 3 by how much abusive language they contain.

    Training uses at most ``sample_size`` labelled documents, sampled by id hash, and the ``n_terms`` terms most
    strongly associated with toxic documents. These two limits bound the data that is broadcast and collected. Null
    ids and grades are ignored, and duplicate labels resolve to the highest grade. If no term is discriminative, or
    either class is missing, the model classifies every document as clean.
    """
    valid_labels = labels.select(doc_id(), col("grade").cast("int")).filter(
        "doc_id IS NOT NULL AND grade >= 0"
    )
    max_grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sampled_labels = max_grades.orderBy(xxhash64("doc_id")).limit(sample_size)
    sample = documents.select(doc_id(), utf8_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(sample.hint("rebalance"))
    n_clean, n_toxic = sample.agg(
        count_if(col("grade") == 0), count_if(col("grade") > 0)
    ).first()
    toxic_terms = (
        _select_toxic_terms(sample, n_clean, n_toxic).take(n_terms)
        if n_clean and n_toxic
        else []
    )
    if not toxic_terms:
        return SeverityModel(np.empty(0, np.int64), np.empty(0), (np.inf,))

    terms, purity = map(np.array, zip(*sorted(toxic_terms)))
    features, grades = _collect_features(sample, terms)
    if grades.max() == 1:
        grades = _flags_to_grades(grades, features.times(purity >= 0.5))
    # Regularize terms more strongly if they also occur in clean documents.
    weights, thresholds = fit_cumulative_link(features, grades, penalties=1.1 - purity)
    return SeverityModel(
        terms[weights > 0], weights[weights > 0], tuple(thresholds.tolist())
    )


def grade_documents(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``toxic_probability``, the median ``grade`` and ``toxic`` per row.

    A document is toxic if the probability of a grade above 0 exceeds 0.5, so ties are clean. Empty texts have no
    terms and get the minimum score. Rows are scored independently, so null ids and duplicates are preserved.
    """
    score = col("score")
    exceedance_probs = [
        1 / (1 + exp(threshold - score)) for threshold in model.thresholds
    ]
    return documents.select(doc_id(), model.score().alias("score")).select(
        "doc_id",
        sum(exceedance_probs).alias("expected_severity"),
        exceedance_probs[0].alias("toxic_probability"),
        sum((score > threshold).cast("int") for threshold in model.thresholds).alias(
            "grade"
        ),
        (score > model.thresholds[0]).alias("toxic"),
    )


def remove_toxic_documents(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Filter out rows that :func:`grade_documents` classifies as toxic. Keeps all columns and does not shuffle."""
    return documents.filter(model.score() <= model.thresholds[0])


def _count_terms(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term hash, row index and frequency of each distinct (term, text) pair, sorted by term hash."""
    texts = (
        text.decode(errors="replace").lower() for text in block["text"].to_pylist()
    )
    texts = (
        text if text.isascii() else _UNICODE_PUNCTUATION.sub(" ", text)
        for text in texts
    )
    words = Words([text.encode() for text in texts], NO_PUNCTUATION)
    stem_idx = np.flatnonzero(words.lengths >= _STEM_BYTES)
    hashes = np.concatenate(
        [words.hashes(), mix64(words.packed(words.starts[stem_idx], _STEM_BYTES))]
    ).view(np.int64)
    rows = np.concatenate([words.owners, words.owners[stem_idx]])
    term_row_keys, counts = np.unique(hashes & ~_ROW_MASK | rows, return_counts=True)
    return term_row_keys & ~_ROW_MASK, term_row_keys & _ROW_MASK, counts


def _extract_features(block: pa.RecordBatch, vocabulary: np.ndarray) -> SparseMatrix:
    terms, rows, counts = _count_terms(block)
    columns = np.searchsorted(vocabulary, terms)
    in_vocabulary = np.append(vocabulary, _ROW_MASK)[columns] == terms
    return SparseMatrix(
        len(block),
        rows[in_vocabulary],
        columns[in_vocabulary],
        1 + np.log(counts[in_vocabulary]),
    )


def _select_toxic_terms(sample: DataFrame, n_clean: int, n_toxic: int) -> DataFrame:
    """Select terms overrepresented in toxic documents by lift and G-test, most significant first."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            terms, rows, _ = _count_terms(block)
            starts = np.flatnonzero(run_start_mask(terms))
            toxic = np.add.reduceat(
                block["grade"].to_numpy()[rows] > 0, starts, dtype=np.int64
            )
            yield pa.record_batch(
                {
                    "term": terms[starts],
                    "all": np.diff(starts, append=len(terms)),
                    "toxic": toxic,
                }
            )

    counts = sample.mapInArrow(
        count_doc_frequencies, "term long, all long, toxic long"
    ).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
    toxic = col("toxic")
    clean = col("all") - col("toxic")
    prior = n_toxic / (n_clean + n_toxic)
    purity = toxic / col("all")
    g_stat = 2 * (
        toxic * log(purity / prior)
        + coalesce(clean * log((1 - purity) / (1 - prior)), lit(0))
    )
    toxic_terms = counts.filter(
        (toxic / n_toxic >= _MIN_LIFT * clean / n_clean)
        & (g_stat >= _CHI_SQUARED_THRESHOLD)
    )
    return toxic_terms.orderBy(g_stat.desc(), "term").select(
        "term", purity.alias("purity")
    )


def _collect_features(
    sample: DataFrame, vocabulary: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the sample's feature matrix and grades to the driver, deduplicated by ``doc_id``."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            features = _extract_features(block, vocabulary)
            order = np.argsort(features.row, kind="stable")
            fields = [
                features.column[order].astype(np.int32),
                features.value[order].astype(np.float32),
            ]
            offsets = np.searchsorted(features.row[order], np.arange(len(block) + 1))
            entries = list_array(
                pa.StructArray.from_arrays(fields, ["column", "value"]), offsets
            )
            yield block.select(["doc_id", "grade"]).append_column("entries", entries)

    rows = sample.mapInArrow(
        featurize,
        "doc_id long, grade int, entries array<struct<column: int, value: float>>",
    )
    rows = (
        rows.groupBy("doc_id", "grade")
        .agg(F.max("entries").alias("entries"))
        .toArrow()
        .sort_by("doc_id")
    )
    entries = rows["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    return (
        SparseMatrix(
            len(rows), entries.value_parent_indices().to_numpy(), columns, values
        ),
        rows["grade"].to_numpy(),
    )


def _flags_to_grades(flags: np.ndarray, abuse_scores: np.ndarray) -> np.ndarray:
    """Assign grade 0 to clean documents and grade flagged documents by abuse score tertile."""
    bin_edges = np.quantile(
        abuse_scores[flags > 0], np.arange(1, _FLAG_GRADES) / _FLAG_GRADES
    )
    return np.unique(
        flags * (1 + np.searchsorted(bin_edges, abuse_scores)), return_inverse=True
    )[1]
