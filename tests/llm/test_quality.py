"""Test text statistics against a brute-force reference and both quality models on held-out labels."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from lakeferry.llm.boosting import BoostingParams, fit_forest
from lakeferry.llm.discriminant import Gaussian, QualityDiscriminant, drop_low_quality
from lakeferry.llm.quality_rules import QualityRules
from lakeferry.llm.queries import is_held_out, quality_scores, quality_verdicts
from lakeferry.llm.text_statistics import _compute_counts, document_counts, examples
from lakeferry.sources.tables import read_table
from tests.comparing import assert_rows_equal, collect_row_counts
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    generate_text,
    read_sample_rows,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(text: str) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def taught(documents, frame):
    """Return training examples of clean text and synthetic low-quality copies with symbols inserted."""
    clean_texts = [generate_text(60 + 40 * seed, seed) for seed in range(40)]
    texts = [*clean_texts, *(text.replace(" ", "### ") for text in clean_texts)]
    labels_df = frame(
        LABEL_SCHEMA,
        *((doc_id, int(doc_id < len(clean_texts))) for doc_id in range(len(texts))),
    )
    return examples(document_counts(documents(enumerate(texts))), labels_df)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*" \n\r\x0b\x1c\xa0#é😀", "a ", "b ", "a b a\n"])
        ).map("".join),
        min_size=1,
    )
)
def test_counts_match_reference(texts):
    actual = [
        tuple(counts[name] for name in BASE_COUNT_COLUMNS)
        for counts in _compute_counts(pa.array(["", *texts])[1:]).to_pylist()
    ]
    assert actual == [reference_counts(text) for text in texts]


def test_examples_exclude_invalid_and_conflicting_labels(odd_docs, frame):
    labels_df = frame(
        LABEL_SCHEMA,
        (1, 0),
        (1, 0),
        (2, None),
        (3, 2),
        (4, 0),
        (4, 1),
        (6, 1),
        (None, 1),
        (99, 1),
    )
    assert_rows_equal(
        examples(document_counts(odd_docs), labels_df).select("doc_id", "label"),
        (1, 0),
        (6, 1),
    )


def test_gaussian_log_density_matches_closed_form():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(9, 4))
    mean = rng.normal(size=4)
    covariance = np.cov(rng.normal(size=(4, 20)))
    squared_distances = [
        (point - mean) @ np.linalg.inv(covariance) @ (point - mean) for point in points
    ]
    expected = (
        np.log(0.3)
        - (np.log(np.linalg.det(covariance)) + np.array(squared_distances)) / 2
    )
    assert Gaussian.of(mean, covariance, 0.3).log_density(points) == pytest.approx(
        expected
    )


def test_discriminant_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path
):
    scored_by_id = {
        row.doc_id: row for row in quality_scores(spark, medium_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored_by_id.items()
    )
    labels = read_sample_rows(medium_dir, "labels", "doc_id", "quality")
    for quality in (0, 1):
        predictions = [
            scored_by_id[doc_id].predicted
            for doc_id, label in labels
            if label == quality and scored_by_id[doc_id].held_out
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0

    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, medium_dir, "labels").withColumn(
        "quality", flipped_quality
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    scores_after_flip = {
        row.doc_id: row.score for row in quality_scores(spark, str(tmp_path)).collect()
    }
    assert scores_after_flip == pytest.approx(
        {doc_id: row.score for doc_id, row in scored_by_id.items()}
    )


def test_discriminant_scores_edge_cases_and_filters_low_quality_text(
    taught, odd_docs, no_docs, documents
):
    model = QualityDiscriminant.fit(taught)
    scores = [
        score
        for (score,) in document_counts(odd_docs)
        .select(model.score(col("counts")))
        .collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    text = generate_text(400, 99)
    docs_df = documents(
        [(1, text), (1, text), (None, text), (2, text.replace(" ", "### "))]
    )
    assert_rows_equal(
        model.accepted(docs_df),
        *((doc_id, text, *CONFLICTING_COLUMN_NAMES) for doc_id in (1, 1, None)),
    )
    assert model.accepted(no_docs).isEmpty()


def test_discriminant_separates_clean_and_noisy_short_texts(
    spark, medium_dir, documents
):
    counts_df = document_counts(read_table(spark, medium_dir, "documents"))
    model = QualityDiscriminant.fit(
        examples(counts_df, read_table(spark, medium_dir, "labels"))
    )
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_sample_rows(
            medium_dir, "labels", "doc_id", "quality"
        )
        if quality
    }
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    prefixes = [
        text.split(" ")[: 3 + doc_id % 25]
        for doc_id, text in rows
        if doc_id in high_quality_ids and len(text) > 500
    ]
    # The low-quality texts are synthetic: the same prefixes with symbols inserted between words.
    docs_df = documents(
        (label, separator.join(words))
        for words in prefixes
        for label, separator in enumerate([" $$$ ", " "])
    )
    accepted_counts = collect_row_counts(model.accepted(docs_df), "doc_id")
    assert accepted_counts[(1,)] >= 0.97 * len(prefixes) and accepted_counts[
        (0,)
    ] <= 0.03 * len(prefixes)


def test_drop_low_quality_matches_fit_then_filter(odd_docs, frame):
    labels_df = frame(LABEL_SCHEMA, (1, 0), (3, 0), (4, 0), (5, 1), (7, 1))
    expected = collect_row_counts(
        QualityDiscriminant.fit(
            examples(document_counts(odd_docs), labels_df)
        ).accepted(odd_docs)
    )
    assert collect_row_counts(
        drop_low_quality(odd_docs, labels_df)
    ) == expected and 0 < expected.total() < len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("labels", [[], [(6, 1)], [(4, 0)]])
def test_discriminant_accepts_all_rows_when_a_class_is_missing(odd_docs, frame, labels):
    model = QualityDiscriminant.fit(
        examples(document_counts(odd_docs), frame(LABEL_SCHEMA, *labels))
    )
    assert collect_row_counts(model.accepted(odd_docs)) == collect_row_counts(odd_docs)


def test_forest_learns_feature_interaction_and_matches_tree_traversal():
    points = np.random.default_rng(0).random((3000, 3))
    labels = (points[:, 0] > 0.3) ^ (points[:, 1] > 0.6)
    forest = fit_forest(points[:2000], labels[:2000].astype(int), np.zeros(3, int))
    assert ((forest.probability(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def reference_probability(point: np.ndarray) -> float:
        margin = forest.bias
        for feature, threshold, leaves in zip(
            forest.feature, forest.threshold, forest.leaves
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if point[feature[node]] > threshold[node] else 1)
            margin += leaves[node - len(feature)]
        return 1 / (1 + np.exp(-margin))

    assert forest.probability(points[:20]) == pytest.approx(
        [reference_probability(point) for point in points[:20]]
    )


@pytest.mark.parametrize("trend", [1, -1, 0])
def test_monotonic_constraint_holds_for_non_monotonic_labels(trend):
    points = np.random.default_rng(1).random((2000, 3))
    labels = (
        np.sin(14 * points[:, 0]) + 2 * trend * (points[:, 0] - 0.5) + points[:, 1]
        > 0.5
    )
    forest = fit_forest(
        points, labels.astype(int), np.array([trend, 0, 0]), BoostingParams(trees=25)
    )
    probabilities = [
        forest.probability(np.c_[np.full(200, value), points[:200, 1:]])
        for value in np.linspace(0, 1, 60)
    ]
    deltas = np.diff(probabilities, axis=0)
    assert ((deltas > 1e-12).any(), (deltas < -1e-12).any()) == (trend >= 0, trend <= 0)


def test_rules_compute_counts_and_verdicts_for_sample_documents(spark, medium_dir):
    verdicts_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, medium_dir).collect()
    }
    for doc_id, text in read_sample_rows(medium_dir, "documents", "doc_id", "text"):
        row = verdicts_by_id[doc_id]
        assert tuple(row[name] for name in BASE_COUNT_COLUMNS) == reference_counts(text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.score >= 0.5)


def test_rules_fit_on_capped_sample_predict_held_out_labels(spark, medium_dir):
    counts_df = document_counts(read_table(spark, medium_dir, "documents"))
    labels_df = read_table(spark, medium_dir, "labels")
    rules = QualityRules.fit(
        examples(counts_df, labels_df.filter(~is_held_out())), max_examples=250
    )
    held_out_df = counts_df.join(labels_df.filter(is_held_out()), "doc_id").withColumn(
        "verdict", rules.verdict(col("counts"))
    )
    confusion_matrix = collect_row_counts(
        held_out_df.filter("NOT verdict.base_failed"), "quality", "verdict.kept"
    )
    assert (
        confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
    )


def test_falls_back_to_base_rules_without_training_examples(odd_docs, no_docs, frame):
    rules = QualityRules.fit(examples(document_counts(no_docs), frame(LABEL_SCHEMA)))
    assert_rows_equal(
        rules.accepted(odd_docs),
        *(
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in EDGE_CASE_ROWS
            if len(row[1] or "") > 200
        ),
    )
    assert rules.accepted(no_docs).isEmpty()
