"""Tests for nearest-neighbour toxicity scoring. Made-up words stand in for real insults."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tableprep.llm import jobs
from tableprep.llm.batches import lengths_to_offsets
from tableprep.llm.block_max import BlockMaxIndex
from tableprep.llm.terms import ALL_TERMS
from tableprep.llm.toxicity import fit_sigmoid, score_toxicity
from tests.llm.samples import EDGE_CASE_ROWS, random_prose
from tests.support.compare import collect_sorted_rows, run_sql, collect_column

LABELS_SCHEMA = "doc_id long, toxic int"


def test_index_returns_exact_neighbours_and_breaks_ties_by_lowest_id():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3000, 40)) * (
        rng.random((3000, 40)) < 1 / np.arange(1, 41)
    )
    rows, terms = np.nonzero(dense)
    index = BlockMaxIndex.build(
        terms, dense[rows, terms] / 1, lengths_to_offsets(np.bincount(rows)), 41
    )
    for k in (1, 10, 500):
        for _ in range(50):
            query = np.sort(rng.choice(41, rng.integers(0, 6), replace=False))
            weights = rng.integers(1, 5, len(query)) / 1
            dot_products = np.pad(dense, [(0, 0), (0, 1)])[:, query] @ weights
            top_k = np.argsort(-dot_products, kind="stable")[
                : min(k, np.count_nonzero(dot_products))
            ]
            neighbours, scores = index.nearest(query, weights, k)
            assert list(neighbours) == list(top_k) and list(scores) == list(
                dot_products[top_k]
            )


def test_fit_sigmoid_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    votes = rng.random(20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(3 - 5 * votes))
    assert fit_sigmoid(votes, labels) == pytest.approx([5, -3], abs=0.2)


def test_predicts_held_out_labels_with_calibrated_scores(spark, data_dir):
    input_dir = data_dir("sf0.1")
    ground_truth = dict(
        run_sql("SELECT doc_id, toxic FROM labels", input_dir).fetchall()
    )
    rows = jobs.toxicity_scores(spark, input_dir).collect()
    eval_rows = [row for row in rows if row.held_out and row.doc_id in ground_truth]
    labels = np.array([ground_truth[row.doc_id] for row in eval_rows])
    scores, predicted = np.array([(row.score, row.predicted) for row in eval_rows]).T
    assert labels[predicted == 1].mean() > 0.9 and predicted[labels == 1].mean() > 0.9
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)
    evidence_ids = {example.example for row in rows for example in row.evidence}
    assert len(rows) == 10_000 and evidence_ids.isdisjoint(
        row.doc_id for row in eval_rows
    )


def test_pruned_index_detects_insults_at_end_of_long_text(frame, corpus):
    rng = random.Random(1)

    def sample_insults():
        return " ".join(rng.choices(["Blorg", "fumpwit", "GUZZLUMP", "blorgs"], k=4))

    texts = [
        f"{random_prose(n)} {sample_insults() if n % 5 == 0 else ''}"
        for n in range(600)
    ]
    texts += [
        random_prose("long", 20_000),
        f"{random_prose('long', 20_000)} {sample_insults()} {sample_insults()}",
    ]
    labels = frame(LABELS_SCHEMA, *((n, int(n % 5 == 0)) for n in range(500)))
    rows = collect_sorted_rows(
        score_toxicity(corpus(*texts), labels, max_examples=400, max_postings=900)
    )
    assert [doc_id for doc_id, score, _ in rows[500:] if score > 0.5] == [
        *range(500, 600, 5),
        601,
    ]
    assert all(
        example_id % 5 == 0 and 0 < cosine <= 1 for example_id, cosine, _ in rows[-1][2]
    )


def brute_force_cosines(texts, n_examples):
    term_counts = []
    for text in texts:
        words = re.findall("[a-z]+", text.lower())
        stems = [
            f"{word[:n]}-" for word in words for n in (4, 5, 6, 7) if len(word) >= n
        ]
        term_counts.append(Counter(words + stems + ["any word"] * len(words)))
    vocabulary = sorted(set().union(*term_counts[:n_examples]))
    tf = np.array(
        [[doc_counts[term] for term in vocabulary] for doc_counts in term_counts]
    )
    idf = np.log((1 + len(texts)) / (1 + (tf > 0).sum(axis=0))) + 1
    vectors = (tf > 0) * (1 + np.log(tf.clip(1))) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors @ vectors[:n_examples].T


def test_evidence_matches_brute_force_search(frame, corpus):
    texts = [random_prose(n, 30) for n in range(400)]
    labels = frame(LABELS_SCHEMA, *((n, n % 2) for n in range(300)))
    rows = collect_sorted_rows(
        score_toxicity(corpus(*texts), labels, selection=ALL_TERMS)
    )
    for (_, _, evidence), cosines in zip(
        rows, brute_force_cosines(texts, 300), strict=True
    ):
        assert [cosine for _, cosine, _ in evidence] == pytest.approx(
            -np.sort(-cosines)[:3]
        )
        assert all(
            cosines[n] == pytest.approx(cosine) and y == n % 2
            for n, cosine, y in evidence
        )


def test_retains_rare_terms_in_large_vocabulary(frame, corpus):
    examples = [random_prose(n, 3000, "abcdefghijklmnopqrstuvwxyz") for n in range(50)]
    rare_words = [max(text.split(), key=len) for text in examples]
    labels = frame(LABELS_SCHEMA, *((n, n % 2) for n in range(50)))
    rows = collect_sorted_rows(
        score_toxicity(corpus(*examples, *rare_words), labels, selection=ALL_TERMS)
    )
    assert [evidence[0][0] for _, _, evidence in rows[50:]] == list(range(50))


def test_rejects_zero_max_postings(frame, no_documents):
    with pytest.raises(ValueError, match="at least 1"):
        score_toxicity(no_documents, frame(LABELS_SCHEMA), max_postings=0)


def test_handles_edge_case_rows_and_invalid_labels(frame, odd_documents):
    invalid_labels = [(2, None), (None, 1), (404, 1)]
    labels = frame(
        LABELS_SCHEMA, (1, 0), (5, 1), (5, 0), (6, 0), (7, 1), (8, 0), *invalid_labels
    )
    rows = score_toxicity(odd_documents, labels).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert all(row.evidence == [] for row in rows if row.doc_id in (1, 2, 3))


def test_handles_empty_labels_or_documents(frame, corpus, no_documents):
    assert collect_column(
        score_toxicity(corpus("a", None), frame(LABELS_SCHEMA)), "score"
    ) == [0.5, 0.5]
    assert score_toxicity(no_documents, frame(LABELS_SCHEMA, (1, 1))).collect() == []
