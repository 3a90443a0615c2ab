"""Learning what good text is from trusted documents alone, with no examples of bad text.

The corpus is an unlabelled mixture of good and bad. Once the share of good documents is known, the
loss on the bad ones can be estimated as the loss on the whole corpus less that share of the loss on
the trusted ones. Training minimises this unbiased risk and keeps the estimate from going negative,
which is how it would overfit (Kiryo and others, 2017).

The share comes from a first classifier that tells trusted documents from the corpus. Among its best
scores only good documents remain, so the corpus is thinner there than the trusted set by just that
share (best-bin estimation; Garg and others, 2021).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tableprep.functions.sql import literal, quoted
from tableprep.llm.expressions import column
from tableprep.llm.rows import bounded_sample
from tableprep.llm.text_statistics import N_STATISTICS, with_statistics
from tableprep.sources.locations import materialize, staged

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 3e-4
_SCORE_BINS = 1000

# Statistics that hardly vary in the sample are not blown up into noise.
_MIN_STDDEV = 0.02


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    max_examples: int = 20_000,
) -> DataFrame:
    """Each document's id, ``score`` (0 to 1, higher is better) and the estimated ``class_prior``.

    ``trusted`` lists the ids of documents known to be good. The texts are read once and never
    shuffled. See :meth:`QualityClassifier.fit` for ``max_examples``.

    Null texts are scored as empty ones. Repeated rows stay repeated, null and unknown ids in
    ``trusted`` are ignored, other columns are not read, and an empty table gives an empty result.
    """
    texts = docs.select(column(doc_id).alias("id"), column(text).alias("text"))
    described = materialize(with_statistics(texts).drop("text"))
    known = trusted.select(
        column(doc_id).alias("id"), F.lit(True).alias("trusted")
    ).distinct()
    with staged(described.join(known, "id", "left").fillna(False, "trusted")) as corpus:
        model = QualityClassifier.fit(corpus, max_examples)
    return described.select(
        F.col("id").alias(doc_id),
        model.score().alias("score"),
        F.lit(model.prior).alias("class_prior"),
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model of how far each statistic lies above and below that of a typical good text."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(cls, corpus: DataFrame, max_examples: int = 20_000) -> "QualityClassifier":
        """Learn from a table of ``id``, ``statistics`` and the flag ``trusted``.

        The weights are fitted on at most ``max_examples`` trusted rows and as many of the corpus.
        The prior is estimated from all rows. Without trusted rows, it and every score are 0.5.
        """
        good, good_folds = _collect_sample(corpus.filter("trusted"), max_examples)
        if not len(good):
            ones = np.ones(N_STATISTICS)
            return cls(ones, ones, np.zeros(2 * N_STATISTICS + 1), 0.5)
        mixed, mixed_folds = _collect_sample(corpus, max_examples)
        centre = np.median(good, axis=0)
        spread = np.maximum(mixed.std(axis=0), _MIN_STDDEV)
        good, mixed = (
            _build_features((rows - centre) / spread) for rows in (good, mixed)
        )

        # A classifier favours the trusted rows it was fitted on, so each half scores the other.
        contrasts = (
            _fit_balanced_classifier(good[good_folds != n], mixed[mixed_folds != n])
            for n in (0, 1)
        )
        first, second = (cls(centre, spread, w, 0.5).score() for w in contrasts)
        score = F.when(_assign_fold() == 0, first).otherwise(second)
        prior = estimate_prior(*_score_histograms(corpus, score))
        weights = _optimize_with_adam(
            lambda weights: non_negative_gradient(good, mixed, prior, weights)
        )
        return cls(centre, spread, weights, prior)

    def score(self, statistics: str = "statistics") -> Column:
        """The chance that a text with these statistics is good, as a plain expression."""
        above, below = self.weights[:-1].reshape(2, -1) / self.spread
        terms = []
        for i, centre in enumerate(map(literal, self.centre)):
            value = f"{quoted(statistics)}[{i}]"
            slope = f"if({value} > {centre}, {literal(above[i])}, {literal(-below[i])})"
            terms.append(f"({value} - {centre}) * {slope}")
        return 1 / (1 + F.exp(-F.expr(" + ".join([*terms, literal(self.weights[-1])]))))


def non_negative_gradient(
    good: np.ndarray, mixed: np.ndarray, prior: float, weights: np.ndarray
) -> np.ndarray:
    """The gradient of the risk or, while the risk on bad rows is below zero, the way back up."""
    (mixed_loss, mixed_slope), (good_loss, good_slope) = (
        _loss_and_gradient(rows, weights, -1) for rows in (mixed, good)
    )
    bad_slope = mixed_slope - prior * good_slope
    if mixed_loss < prior * good_loss:
        return -bad_slope
    return prior * _loss_and_gradient(good, weights, 1)[1] + bad_slope


def estimate_prior(trusted_counts: np.ndarray, all_counts: np.ndarray) -> float:
    """The share of good rows, from counts per rising score, at the cut with the best bound."""
    trusted_tail, tail = (
        np.cumsum(c[::-1]) / c.sum() for c in (trusted_counts, all_counts)
    )
    noise = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (trusted_counts, all_counts)
    )
    reached = trusted_tail > 0
    best = np.argmin((tail[reached] + noise) / trusted_tail[reached])
    return float(min(tail[reached][best] / trusted_tail[reached][best], 1))


def _assign_fold() -> Column:
    return F.pmod(F.hash("statistics"), 2)


def _collect_sample(corpus: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    sample = bounded_sample(corpus, limit, F.struct("id", "statistics"))
    statistics, folds = sample.select("statistics", _assign_fold()).toArrow().columns
    rows = (
        statistics.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_STATISTICS)
        .astype(float)
    )
    order = np.lexsort(rows.T)
    return rows[order], folds.to_numpy()[order]


def _fit_balanced_classifier(good: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    """Weights that tell trusted rows from the corpus, with both counting equally."""
    return _optimize_with_adam(
        lambda weights: (
            _loss_and_gradient(good, weights, 1)[1]
            + _loss_and_gradient(mixed, weights, -1)[1]
        )
        / 2
    )


def _score_histograms(corpus: DataFrame, score: Column) -> np.ndarray:
    place = F.floor(score * _SCORE_BINS)
    counts = np.zeros((2, _SCORE_BINS + 1))
    for at, *found in (
        corpus.groupBy(place).agg(F.count_if("trusted"), F.count("*")).collect()
    ):
        counts[:, at] = found
    return counts


def _build_features(z: np.ndarray) -> np.ndarray:
    return np.column_stack([np.maximum(z, 0), np.maximum(-z, 0), np.ones(len(z))])


def _loss_and_gradient(
    rows: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """The mean sigmoid loss if all rows had one label, and its gradient."""
    wrong = (1 - np.tanh(label * (rows @ weights) / 2)) / 2
    n_rows = max(len(rows), 1)
    return wrong.sum() / n_rows, -label * (wrong * (1 - wrong)) @ rows / n_rows


def _optimize_with_adam(gradient_at: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Adam with a falling step size, and weight decay on all but the intercept."""
    weights, mean, square = np.zeros((3, 2 * N_STATISTICS + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = gradient_at(weights) + _WEIGHT_DECAY * np.append(weights[:-1], 0)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        direction = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights
