"""Score document toxicity with a k-nearest-neighbours (k-NN) classifier.

Neighbours are found by exact TF-IDF cosine similarity, vote with inverse-distance weights, and are
returned as evidence. Platt scaling (Platt, 1999) converts the weighted vote into a probability,
using a sigmoid fitted on the leave-one-out votes of the labelled examples.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tableprep.llm.batches import (
    lengths_to_offsets,
    from_values_and_offsets,
    flat_map_batches,
    with_batch_udf_columns,
)
from tableprep.llm.block_max import BlockMaxIndex
from tableprep.llm.expressions import column, deterministic_uniform
from tableprep.llm.rows import bounded_sample, row_key
from tableprep.llm.terms import TermSelection, Vocabulary, compute_tfidf_vectors
from tableprep.sources.locations import materialize, staged

DEFAULT_SELECTION = TermSelection()

_N_EVIDENCE_EXAMPLES = 3

# Added to the cosine distance so that an exact match does not get unbounded weight.
_MIN_DISTANCE = 0.1

# Weight of a constant "not toxic" prior, which dominates when all neighbours are distant.
_NON_TOXIC_PRIOR_WEIGHT = 1.0

# Downsample slightly more than estimated so that one more pass is usually enough.
_DOWNSAMPLING_MARGIN = 0.9


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    neighbours: int = 15,
    max_examples: int = 50_000,
    max_postings: int = 3_000_000,
    selection: TermSelection = DEFAULT_SELECTION,
) -> DataFrame:
    """Return each document's id, ``score`` in [0, 1] and three nearest examples as ``evidence``.

    ``labels`` marks a subset of the documents as toxic (1) or not (0). Up to ``max_examples`` of
    them are sampled as examples. If their index would exceed ``max_postings`` entries, examples are
    downsampled further rather than having their terms pruned. Every worker holds a copy of the
    index, so texts are never shuffled. IDF is computed over all documents.

    Examples are deduplicated by text and are toxic if any duplicate is. Label rows with a null
    label or id are ignored. Null or empty texts have no neighbours and get the lowest score; with
    no examples, all scores are 0.5. Duplicate rows are preserved, other columns are not read, and
    empty input gives empty output.
    """
    if min(neighbours, max_examples, max_postings) < 1:
        raise ValueError("neighbours, max_examples and max_postings must be at least 1")
    keyed_df = docs.select(
        row_key(docs, doc_id, text).alias("key"), column(text).alias("text")
    )
    binary_labels_df = labels.select(
        column(doc_id), column(label).cast("int") > 0
    ).toDF("id", "toxic")
    with staged(
        _select_examples(keyed_df, binary_labels_df.dropna(), max_examples)
    ) as candidates_df:
        sampled_df, vocabulary = _fit_vocabulary_within_budget(
            keyed_df, candidates_df, selection, max_postings
        )
        term_counts_df = materialize(vocabulary.count(keyed_df, "text").drop("text"))
        examples_df = term_counts_df.join(F.broadcast(sampled_df), "key")
        classifier = Jury.of(
            examples_df, vocabulary.inverse_frequencies(term_counts_df), neighbours
        )
        sigmoid_params = _calibrate(classifier, examples_df)

    id_type = keyed_df.schema["key"].dataType["id"].dataType.simpleString()
    schema = f"score double, evidence array<struct<example: {id_type}, cosine: double, label: int>>"
    scored_df = with_batch_udf_columns(
        term_counts_df,
        F.col("terms"),
        partial(classifier.judge, sigmoid_params),
        schema,
    )
    return scored_df.select(F.col("key.id").alias(doc_id), "score", "evidence")


@dataclass(frozen=True)
class Jury:
    """A k-NN classifier over indexed examples, with their ids and labels. ``size`` is k."""

    index: BlockMaxIndex
    ids: pa.Array
    labels: np.ndarray
    idf: np.ndarray
    size: int

    @classmethod
    def of(cls, examples_df: DataFrame, idf: np.ndarray, k: int) -> "Jury":
        """Collect and index a bounded example set, sorted by term so blocks hold similar rows."""
        sorted_df = examples_df.orderBy("terms.dimension", "key.hash")
        table = sorted_df.select("terms", "key.id", "label").toArrow()
        terms, ids, labels = (values.combine_chunks() for values in table.columns)
        index = BlockMaxIndex.build(*compute_tfidf_vectors(terms, idf), len(idf))
        return cls(index, ids, labels.to_numpy(), idf, k)

    def judge(
        self, sigmoid_params: np.ndarray, terms: pa.Array
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the calibrated score and evidence for each list of term counts."""
        results = self._search(terms, self.size)
        votes = np.array([self._vote(*neighbours) for neighbours in results])
        top_indices, similarities = (
            [values[:_N_EVIDENCE_EXAMPLES] for values in arrays]
            for arrays in zip(*results, strict=True)
        )
        flat_indices = np.concatenate(top_indices)
        evidence = pa.StructArray.from_arrays(
            [
                self.ids.take(flat_indices),
                np.concatenate(similarities).clip(max=1),
                self.labels[flat_indices],
            ],
            ["example", "cosine", "label"],
        )
        offsets = lengths_to_offsets(list(map(len, top_indices)))
        return _predict_probability(sigmoid_params, votes), from_values_and_offsets(
            evidence, offsets
        )

    def votes_of_others(
        self, terms: pa.Array, labels: pa.Array
    ) -> tuple[list[float], pa.Array]:
        """Return the leave-one-out vote and the label of each example."""
        results = self._search(terms, self.size + 1)
        votes = []
        for label, neighbours in zip(labels.to_numpy(), results, strict=True):
            # The nearest neighbour with the same label is the example itself or an equivalent one.
            self_match = np.flatnonzero(self.labels[neighbours[0]] == label)[:1]
            votes.append(
                self._vote(
                    *(
                        np.delete(values, self_match)[: self.size]
                        for values in neighbours
                    )
                )
            )
        return votes, labels

    def _search(self, terms: pa.Array, k: int) -> list[tuple[np.ndarray, ...]]:
        """Find the k nearest examples for each text.

        Lookups are cached by vector, since most texts have no selected terms and share one vector.
        """
        dimensions, weights, offsets = compute_tfidf_vectors(terms, self.idf)
        cache, results = {}, []
        for start, end in pairwise(offsets.tolist()):
            vector = dimensions[start:end], weights[start:end]
            cache_key = vector[0].tobytes() + vector[1].tobytes()
            if cache_key not in cache:
                cache[cache_key] = self.index.nearest(*vector, k)
            results.append(cache[cache_key])
        return results

    def _vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        weights = similarities / (1 - similarities + _MIN_DISTANCE)
        return (
            weights @ self.labels[indices] / (weights.sum() + _NON_TOXIC_PRIOR_WEIGHT)
        )


def fit_sigmoid(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept by Newton's method. Label smoothing keeps them finite."""
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    inputs = np.stack([votes, np.ones(len(votes))])
    sigmoid_params = np.zeros(2)
    for _ in range(50):
        probabilities = _predict_probability(sigmoid_params, votes)
        hessian = inputs * (
            probabilities * (1 - probabilities)
        ) @ inputs.T + 1e-3 * np.eye(2)
        sigmoid_params += np.linalg.solve(hessian, inputs @ (targets - probabilities))
    return sigmoid_params


def _predict_probability(sigmoid_params: np.ndarray, votes: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.polyval(sigmoid_params, votes)))


def _select_examples(
    keyed_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    sampled_df = F.broadcast(bounded_sample(labels_df, limit, F.col("id")))
    labelled_df = keyed_df.select("key.*").join(sampled_df, "id")
    deduplicated_df = labelled_df.groupBy("hash").agg(
        F.min("id").alias("id"), F.max("toxic").alias("toxic")
    )
    return deduplicated_df.select(
        F.struct("id", "hash").alias("key"), F.expr("int(toxic) AS label")
    )


def _fit_vocabulary_within_budget(
    keyed_df: DataFrame,
    candidates_df: DataFrame,
    selection: TermSelection,
    max_postings: int,
) -> tuple[DataFrame, Vocabulary]:
    """Downsample examples until the index fits ``max_postings``, which also caps the vocabulary."""
    fraction = 1.0
    while True:
        sampled_df = candidates_df.filter(
            deterministic_uniform(F.col("key")) < fraction
        )
        n_examples, n_toxic = sampled_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        labelled_df = keyed_df.join(F.broadcast(sampled_df), "key")
        with staged(selection.apply(labelled_df, n_examples, n_toxic)) as terms_df:
            n_postings = n_examples + (terms_df.agg(F.sum("n_texts")).first()[0] or 0)
            if n_postings <= max_postings:
                return sampled_df, Vocabulary.of(terms_df)
        fraction *= _DOWNSAMPLING_MARGIN * max_postings / n_postings


def _calibrate(classifier: Jury, examples_df: DataFrame) -> np.ndarray:
    labelled_df = examples_df.select("terms", "label")
    votes_df = flat_map_batches(
        labelled_df, classifier.votes_of_others, "vote double, label int"
    )
    sorted_votes = votes_df.toArrow().sort_by(
        [("vote", "ascending"), ("label", "ascending")]
    )
    return fit_sigmoid(*(values.to_numpy() for values in sorted_votes.columns))
