"""A naive Bayes classifier that predicts a text label from a row's tokens.

Training counts labels and (token, label) pairs, so it is non-iterative and uses every label and
token. Tokens are 64-bit hashes. Missing values become null tokens, which do not affect the score.

Each token's label distribution is smoothed towards the overall distribution. An unseen pair then
contributes exactly zero to its label's score, so the model is a sparse table. It stays distributed
unless it is small enough to collect to the driver, which allows scoring without a shuffle.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tableprep.functions.columns import add_columns, aggregate, project
from tableprep.functions.sql import Sql, literal, quoted
from tableprep.operators.lookup import lookup_join, size_in_memory
from tableprep.operators.text import drop_null_rows
from tableprep.sources.locations import materialize

LOCAL_MODEL_BYTES = 32 * 2**20

# Pseudocount added to each token, split across labels according to their priors.
_SMOOTHING_ROWS = 4


def token(*parts: Sql) -> Sql:
    """Hash a combination of values into a token, or return null if the last value is null."""
    return f"nvl2({parts[-1]}, xxhash64({', '.join(parts)}), NULL)"


@dataclass(frozen=True)
class TokenClassifier:
    """Materialized tables of the ``prior`` per label and the ``gain`` per (token, label) pair.

    A label's score is its prior plus its gains. Both are fixed-point logarithms scaled by 1e6, so
    scores do not depend on summation order.
    """

    priors: DataFrame
    gains: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, tokens: Sql, label: str) -> "TokenClassifier":
        """Fit on the labeled rows. ``tokens`` is an array of :func:`token` expressions."""
        train_df = project(
            drop_null_rows(df, label), {"label": quoted(label), "tokens": tokens}
        )
        labels = materialize(aggregate(train_df, {"n_rows": "count(*)"}, ["label"]))
        (total,) = labels.selectExpr("nvl(sum(n_rows), 1)").first()
        label_prob = f"(n_rows / {total})"

        pairs = train_df.select("label", F.explode("tokens").alias("token")).dropna()
        counts = aggregate(pairs, {"n": "count(*)"}, ["token", "label"])
        gain = _to_fixed_point(f"log1p(n / ({_SMOOTHING_ROWS} * {label_prob}))")
        gains = lookup_join(counts, labels, "label").selectExpr(
            "token", "label", f"{gain} AS gain"
        )
        priors = labels.selectExpr(
            "label", f"{_to_fixed_point(f'ln({label_prob})')} AS prior"
        )
        return cls(priors, materialize(gains))

    def predict(self, df: DataFrame, tokens: Sql, output: str) -> DataFrame:
        """Add the most likely label, breaking ties by the smallest label.

        The prediction is null only if there were no training rows.
        """
        if not self._n_labels:
            return add_columns(df, {output: "string(NULL)"})
        tokenized_df = add_columns(df, {"_tokens": tokens})
        scored_df = (
            self._by_joins(tokenized_df)
            if self._fetched is None
            else self._in_tasks(tokenized_df)
        )
        return add_columns(scored_df, {output: "_label"}).drop("_tokens", "_label")

    @cached_property
    def _n_labels(self) -> int:
        return self.priors.count()

    @cached_property
    def _fetched(self) -> tuple[pa.Table, pa.Table] | None:
        """Collected priors and gains, or None if they or the label-token matrix are too large."""
        if (
            size_in_memory(self.priors.unionByName(self.gains, True))
            > LOCAL_MODEL_BYTES
        ):
            return None
        prior_table = self.priors.toArrow().sort_by("label")
        gain_table = self.gains.toArrow()
        matrix_bytes = 8 * len(prior_table) * len(gain_table["token"].unique())
        return (prior_table, gain_table) if matrix_bytes <= LOCAL_MODEL_BYTES else None

    def _in_tasks(self, df: DataFrame) -> DataFrame:
        prior_table, gain_table = self._fetched
        labels = prior_table["label"].combine_chunks()
        priors = prior_table["prior"].to_numpy()
        vocab = gain_table["token"].unique()
        gains = np.zeros((len(labels), len(vocab) + 1), np.int64)
        indices = pc.index_in(gain_table["label"], labels), pc.index_in(
            gain_table["token"], vocab
        )
        gains[indices[0].to_numpy(), indices[1].to_numpy()] = gain_table[
            "gain"
        ].to_numpy()

        @F.arrow_udf("string")
        def predict_label(rows: pa.Array) -> pa.Array:
            token_ids = (
                pc.index_in(rows.flatten(), vocab).fill_null(len(vocab)).to_numpy()
            )
            row_ids = np.repeat(np.arange(len(rows)), rows.value_lengths().fill_null(0))
            best_scores = np.full(len(rows), -np.inf)
            best_label_ids = np.zeros(len(rows), np.int64)
            for label_id, prior in enumerate(priors):
                scores = prior + np.bincount(
                    row_ids, gains[label_id][token_ids], len(rows)
                )
                best_label_ids[scores > best_scores] = label_id
                best_scores = np.maximum(best_scores, scores)
            return labels.take(best_label_ids)

        return df.withColumn("_label", predict_label("_tokens"))

    def _by_joins(self, df: DataFrame) -> DataFrame:
        """Score each distinct token list once. Spark handles join skew from very common tokens.

        Among labels with no gain, only the most frequent can have the highest score.
        """
        majority = self.priors.orderBy(F.desc("prior"), "label").first()
        exploded_df = (
            df.select("_tokens").distinct().withColumn("token", F.explode("_tokens"))
        )
        model_df = materialize(lookup_join(self.gains, self.priors, "label"))
        matched_df = exploded_df.join(model_df, "token").withColumn(
            "_list", _digest("_tokens")
        )
        scores = aggregate(
            matched_df, {"score": "max(prior) + sum(gain)"}, ["_list", "label"]
        )
        baseline = (
            f"struct({-majority.prior}L AS rank, {literal(majority.label)} AS label)"
        )
        best_label = f"least(min(struct(-score AS rank, label)), {baseline}).label"
        predictions = materialize(aggregate(scores, {"_label": best_label}, ["_list"]))
        scored_df = lookup_join(
            df.withColumn("_list", _digest("_tokens")), predictions, "_list"
        )
        return scored_df.withColumn(
            "_label", F.coalesce("_label", F.lit(majority.label))
        ).drop("_list")


def _to_fixed_point(number: Sql) -> Sql:
    return f"bigint(round({number} * 1e6))"


def _digest(tokens_col: str) -> Column:
    """Hash a token list into a compact join key with negligible collision risk."""
    return F.unhex(F.md5(F.col(tokens_col).cast("string")))
