"""Regression imputation of a non-negative column, such as revenue, from the other columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, types as T

from tableprep.functions.columns import (
    DATE,
    NUMERIC,
    TEXT,
    add_columns,
    get_fields_by_name,
    get_fields_by_kind,
    get_type_kind,
    project,
)
from tableprep.functions.missing import finite, missing_to_null
from tableprep.functions.sql import Sql, array, clamp, literal, quoted
from tableprep.functions.text import parse_count
from tableprep.functions.values import round_to_type
from tableprep.models.kernels import products_with_flags
from tableprep.models.regression import add_up, solve_ridge


class FeatureEffect(NamedTuple):
    """A feature's contribution: ``slope`` times its transformed value, or ``in_gap`` if missing."""

    slope: float
    in_gap: float


@dataclass(frozen=True)
class NumericFill:
    """A log-log ridge regression imputer, suited to long-tailed targets.

    Missing features are mean-imputed, with an offset learned from a missing-value indicator.
    Predictions are clamped to the target's training range, which is None without training rows.
    """

    target: str
    seen_range: tuple[float, float] | None
    intercept: float
    effects: dict[str, FeatureEffect]

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, exclude: Sequence[str] = ()
    ) -> "NumericFill":
        """Fit on rows with a non-negative target, scanning their features once."""
        (target_field,) = get_fields_by_name(df.schema, target, NUMERIC)
        get_fields_by_name(df.schema, exclude)
        train_df = df.filter(f"{finite(target_field)} >= 0")
        low, high = train_df.selectExpr(
            f"min({finite(target_field)})", f"max({finite(target_field)})"
        ).first()
        if low is None:
            return cls(target, None, 0.0, {})

        candidates = get_fields_by_kind(df.schema, NUMERIC, DATE, TEXT)
        features = [
            field for field in candidates if field.name not in (target, *exclude)
        ]
        vectors_df = project(
            train_df,
            {"values": array(map(_magnitude, [*features, target_field]), "double")},
        )
        intercept, effects = _fit_regression(vectors_df, len(features))
        return cls(
            target,
            (low, high),
            intercept,
            {f.name: effects[i] for i, f in enumerate(features)},
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_<target>`` and use it to impute missing values in ``filled_<target>``."""
        (field,) = get_fields_by_name(df.schema, self.target, NUMERIC)
        prediction_col = f"predicted_{self.target}"
        filled_expr = f"coalesce({missing_to_null(field)}, {round_to_type(quoted(prediction_col), field.dataType)})"
        scored_df = add_columns(df, {prediction_col: self._prediction(df)})
        return add_columns(scored_df, {f"filled_{self.target}": filled_expr})

    def _prediction(self, df: DataFrame) -> Sql:
        if self.seen_range is None:
            return "double(NULL)"
        terms = [literal(self.intercept)]
        for field in get_fields_by_name(df.schema, self.effects):
            slope, missing_effect = map(literal, self.effects[field.name])
            terms.append(f"coalesce({_magnitude(field)} * {slope}, {missing_effect})")
        return clamp(f"expm1({' + '.join(terms)})", *self.seen_range)


def _magnitude(field: T.StructField) -> Sql:
    """Encode a date as its year, and a number or a count stored as text as its signed log1p."""
    kind = get_type_kind(field.dataType)
    value = quoted(field.name)
    if kind == DATE:
        return f"double(year({value}))"
    if kind == TEXT:
        return f"log1p({parse_count(value)})"
    return f"(signum({finite(field)}) * log1p(abs({finite(field)})))"


def _fit_regression(
    df: DataFrame, n_features: int
) -> tuple[float, list[FeatureEffect]]:
    """Regress the last element of ``values`` on the others and their missing-value indicators."""
    width = n_features + 1
    dim = 2 * width + 1
    gram = add_up(df, partial(products_with_flags, width=width), dim**2).reshape(
        dim, dim
    )

    # Tasks zero-fill missing values. Mean imputation is equivalent to adding mean * indicator.
    means = gram[-1, :width] / np.maximum(gram[-1, -1] - gram[-1, width:-1], 1)
    imputation_matrix = np.eye(dim)
    imputation_matrix[:width, width:-1] = np.diag(means)
    weights = solve_ridge(
        imputation_matrix @ gram @ imputation_matrix.T, target=n_features
    )
    weights = (weights @ imputation_matrix).tolist()
    return weights[-1], [
        FeatureEffect(weights[i], weights[width + i]) for i in range(n_features)
    ]
