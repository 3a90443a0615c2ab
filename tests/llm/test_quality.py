"""Tests for positive-unlabeled (PU) quality scoring, evaluated on held-out data of both classes."""

import numpy as np
import pytest

from tableprep.llm import jobs
from tableprep.llm.quality import estimate_prior, non_negative_gradient, score_quality
from tableprep.llm.text_statistics import with_statistics
from tests.llm.samples import EDGE_CASE_ROWS, random_prose
from tests.support.compare import run_sql, collect_column


def test_predicts_held_out_labels_for_both_classes(spark, data_dir):
    input_dir = data_dir("sf0.01")
    labels = dict(run_sql("SELECT doc_id, quality FROM labels", input_dir).fetchall())
    rows = jobs.quality_scores(spark, input_dir).collect()
    eval_rows = [
        r for r in rows if r.doc_id in labels and (r.held_out or not labels[r.doc_id])
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [r.predicted == label for r in eval_rows if labels[r.doc_id] == label]
            )
            > 0.9
        )
    assert rows[0].class_prior == pytest.approx(
        np.mean(list(labels.values())), abs=0.05
    )
    assert len(rows) == 1000 and all(
        row.predicted == (row.score >= 0.3) for row in rows
    )


def test_classifies_mostly_low_quality_corpus_from_small_sample(spark, corpus):
    texts = [
        random_prose(n) if n < 600 else f"{random_prose(n, 3)} !!! " * 20
        for n in range(2000)
    ]
    trusted_df = spark.range(300).toDF("doc_id")
    rows = score_quality(corpus(*texts), trusted_df, max_examples=250).collect()
    assert np.mean([(row.score > 0.5) == (row.doc_id < 600) for row in rows]) > 0.98
    assert rows[0].class_prior == pytest.approx(0.3, abs=0.03)


def test_estimates_prior_from_ratio_in_positive_only_bins():
    assert estimate_prior(
        np.array([0, 1e4, 3e4]), np.array([3e4, 4e4, 3e4])
    ) == pytest.approx(0.4)


def test_gradient_reverses_when_risk_is_negative():
    positive = np.array([[1.0]])
    unlabeled = np.array([[1.0], [0.0]])
    assert non_negative_gradient(positive, unlabeled, 0.6, np.array([3.0])) < 0
    assert non_negative_gradient(positive, unlabeled, 0.9, np.array([3.0])) > 0


def test_statistics_are_independent_of_adjacent_rows(corpus):
    text = "Again and again and again."
    docs_df = corpus(text, text, None, "again", text).coalesce(1)
    stats = collect_column(with_statistics(docs_df), "statistics")
    assert stats[0] == stats[1] == stats[4]


def test_handles_edge_case_rows(frame, odd_documents):
    trusted_df = frame("doc_id long", 5, 5, 8, None, 404)
    scores = collect_column(score_quality(odd_documents, trusted_df), "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )


def test_handles_empty_trusted_set_or_corpus(corpus, no_documents):
    assert collect_column(score_quality(corpus("a", None), no_documents), "score") == [
        0.5,
        0.5,
    ]
    assert score_quality(no_documents, corpus("a")).collect() == []
