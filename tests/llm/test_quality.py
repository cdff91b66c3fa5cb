"""Test ordinal regression on data simulated from the model, and the classifier on held-out text."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    create_df,
    sort_rows,
    generate_text,
    read_table_rows,
)
from voltledger.llm import queries
from voltledger.llm.ordinal import OrdinalModel
from voltledger.llm.quality import (
    CLEAN,
    QualityClassifier,
    TrainingSettings,
    grades_from_flags,
)

RATINGS_SCHEMA = "doc_id BIGINT, grade INT"


def generate_graded_text(n):
    """Generate text of grade ``n % 3``: all caps (0), a uniquely suffixed fake insult (1) or clean (2)."""
    text = generate_text(n, random.Random(n).randint(20, 200), vocabulary=300)
    return [text.upper().replace(" ", "!! "), f"{text} grobnak{n}", text][n % 3]


@pytest.fixture(scope="module")
def classifier(spark):
    docs = [(n, generate_graded_text(n)) for n in range(600)] + [
        (0, generate_graded_text(0)),
        (600, None),
    ]
    ratings = [(n, n % 3) for n in range(601)] + [
        (None, 1),
        (2, None),
        (5, 9),
        (0, 2),
        (999, 0),
    ]
    settings = TrainingSettings(max_rows=300)
    return QualityClassifier.train(
        documents(spark, docs), create_df(spark, RATINGS_SCHEMA, ratings), settings
    )


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1.5, 0, 0.7, 0])
    thresholds = np.array([-1, 0.5, 1, 3])
    features = rng.random((20_000, 5)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = OrdinalModel.fit([np.flatnonzero(row) for row in features], grades, 5, 1, 1)
    np.testing.assert_allclose(
        np.bincount(model.features, model.weights, 5), weights, atol=0.1
    )
    np.testing.assert_allclose(model.thresholds, thresholds, atol=0.1)


def test_thresholds_stay_ordered_when_grades_are_missing():
    model = OrdinalModel.fit([np.array([0])] * 50, np.full(50, 3), 4, 1, 1)
    assert np.isfinite(model.thresholds).all() and (np.diff(model.thresholds) > 0).all()
    assert model.weights[0] > model.thresholds[-1]


def test_predicts_grades_for_held_out_texts(spark, classifier):
    docs_df = documents(
        spark, [(n, generate_graded_text(n)) for n in range(1000, 1300)]
    )
    for row in classifier.grade(docs_df, CLEAN).collect():
        assert round(row.expected_grade) == row.doc_id % 3
        assert row.kept == (row.doc_id % 3 == CLEAN)
        tail_probs = 1 / (1 + np.exp(classifier.thresholds - row.score))
        assert (row.expected_grade, row.tail_probability) == pytest.approx(
            (tail_probs.sum(), tail_probs[1])
        )


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark, classifier):
    long_text = generate_text(1, 100_000, vocabulary=100_000)
    clean_rows = [
        (1, long_text),
        (None, generate_graded_text(2)),
        (5, generate_graded_text(5)),
        (5, generate_graded_text(5)),
    ]
    docs_df = documents(
        spark,
        [*clean_rows, (1, f"{long_text} grobnaks"), (7, None), (8, ""), (9, " \n")],
    )
    filtered_df = classifier.select(docs_df, CLEAN)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df.select("doc_id", "text")) == sort_rows(clean_rows)
    assert sort_rows(classifier.grade(docs_df, CLEAN).filter("doc_id >= 7")) == [
        (doc_id, None, 0.0, 0.0, False) for doc_id in (7, 8, 9)
    ]


def test_handles_empty_documents_and_ratings(spark, classifier):
    assert classifier.grade(documents(spark, []), CLEAN).collect() == []
    docs_df = documents(spark, [(1, "any text")])
    untrained = QualityClassifier.train(docs_df, create_df(spark, RATINGS_SCHEMA, []))
    assert sort_rows(untrained.grade(docs_df, CLEAN)) == [(1, 0.0, 2.0, 1.0, True)]


def test_maps_flags_to_grades(spark):
    flags = [(0, 0, 1), (1, 0, None), (2, 1, 1), (3, 1, 0), (4, None, 0), (5, 1, None)]
    grades_df = grades_from_flags(
        create_df(spark, "doc_id BIGINT, quality INT, toxic INT", flags)
    )
    assert sort_rows(grades_df) == list(enumerate([0, 0, 1, 2, None, None]))


def test_query_grades_all_documents_consistently_with_labels(spark, sample_tables):
    predictions = dict(
        queries.document_grades(spark, sample_tables).select("doc_id", "kept").collect()
    )
    assert len(predictions) == len(
        read_table_rows(sample_tables, "documents", "doc_id")
    )
    labels = read_table_rows(sample_tables, "labels", "doc_id", "quality", "toxic")
    assert (
        np.mean(
            [
                predictions[doc_id] == (quality and not toxic)
                for doc_id, quality, toxic in labels
            ]
        )
        > 0.97
    )
