"""Impute all numeric columns jointly with chained regressions.

Missing values are initialized to the column mode. Each iteration regresses every column on the
others, using the rows where it was observed, and re-imputes its missing values, until convergence.

Iterating over the input would cost one full scan per iteration. Since every step is linear, cross
products are sufficient statistics for rows with the same missingness pattern. The input is
therefore reduced once, to at most a few rows per pattern, and each iteration is a Spark job over
the reduced table. This yields the same models as fitting on all rows.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tableprep.functions.columns import (
    DATE,
    NUMERIC,
    get_fields_by_name,
    get_fields_by_kind,
    get_type_kind,
    project,
    replace_columns,
)
from tableprep.functions.missing import finite, missing_to_null
from tableprep.functions.sql import Sql, array, clamp, literal, quoted
from tableprep.functions.values import round_to_type
from tableprep.models.kernels import (
    condense,
    products_after_refill,
    impute_chained,
    to_lists,
    to_matrix,
)
from tableprep.models.regression import add_up, solve_ridge
from tableprep.operators.modes import fit_modes
from tableprep.operators.profile import profile_numeric_with_missing
from tableprep.report import Report
from tableprep.sources.locations import staged

log = logging.getLogger(__name__)

# Offset added before the log transform, as a fraction of the mean, to avoid log(0).
_LOG_OFFSET = 0.01


@dataclass(frozen=True)
class ColumnTransform:
    """Scales a column for regression: a log transform if long-tailed, otherwise standardization."""

    name: str
    mode: float
    low: float
    high: float
    mean: float
    stddev: float
    n_gaps: int

    @property
    def long_tailed(self) -> bool:
        """Whether the column is treated as skewed: non-negative with stddev above half the mean."""
        return self.low >= 0 and self.stddev > self.mean / 2

    def encode(self, value: Sql) -> Sql:
        """Transform a value to the regression scale, where its magnitude is of order 1."""
        if self.long_tailed:
            return f"ln(greatest({value}, 0) / {literal(self.mean)} + {literal(_LOG_OFFSET)})"
        return f"({value} - {literal(self.mean)}) / {literal(self.stddev or 1.0)}"

    def decode(self, scaled_value: Sql) -> Sql:
        """Invert :meth:`encode` and clamp the result to the observed range."""
        if self.long_tailed:
            value = (
                f"(exp({scaled_value}) - {literal(_LOG_OFFSET)}) * {literal(self.mean)}"
            )
        else:
            value = f"{scaled_value} * {literal(self.stddev)} + {literal(self.mean)}"
        return clamp(value, self.low, self.high)


@dataclass(frozen=True)
class ChainedFill:
    """A fitted chained imputer: column transforms, per-iteration models and a convergence flag."""

    axes: list[ColumnTransform]
    history: list[np.ndarray]
    settled: bool

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        exclude: Sequence[str] = (),
        tolerance: float = 0.01,
        max_iterations: int = 30,
    ) -> "ChainedFill":
        """Fit on all numeric columns with observed values. Dates are predictors but not imputed.

        The fit converges once the root mean square change in every column's imputed values is
        below ``tolerance`` standard deviations of that column, measured on the regression scale.
        """
        get_fields_by_name(df.schema, exclude)
        transforms = _fit_column_transforms(df.drop(*exclude))
        if not transforms:
            return cls([], [], True)
        width = len(transforms)
        values, missing_mask = _encode(df, transforms)
        encoded_df = df.select(values.alias("values"), missing_mask.alias("gaps"))
        reduce_partition = partial(condense, width=width)
        schema = "values array<double>, gaps array<boolean>"
        partially_reduced_df = encoded_df.mapInArrow(reduce_partition, schema)

        history: list[np.ndarray] = []
        with staged(
            partially_reduced_df.repartition("gaps").mapInArrow(
                reduce_partition, schema
            )
        ) as reduced_df:
            while True:
                products, squared_changes = _compute_iteration_stats(
                    reduced_df, width, history
                )
                converged = (
                    bool(history)
                    and _max_standardized_change(transforms, products, squared_changes)
                    < tolerance
                )
                if converged or len(history) >= max_iterations:
                    break
                history.append(
                    np.array([solve_ridge(products[j], j) for j in range(width)])
                )
        if not converged:
            log.warning("the fills were still moving after %d iterations", len(history))
        return cls(transforms, history, converged)

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values in their own columns, preserving rows, types and observed values."""
        if not self.axes:
            return df
        width, history = len(self.axes), self.history

        @F.arrow_udf("array<double>")
        def impute_udf(values: pa.Array, missing_mask: pa.Array) -> pa.Array:
            return to_lists(
                impute_chained(
                    to_matrix(values, width + 1),
                    to_matrix(missing_mask, width),
                    history,
                )
            )

        imputed_exprs = {}
        for j, transform in enumerate(self.axes):
            field = df.schema[transform.name]
            if get_type_kind(field.dataType) == NUMERIC:
                value = round_to_type(
                    transform.decode(f"_estimates[{j}]"), field.dataType
                )
                imputed_exprs[transform.name] = (
                    f"coalesce({missing_to_null(field)}, {value})"
                )
        estimates_df = df.withColumn("_estimates", impute_udf(*_encode(df, self.axes)))
        return replace_columns(estimates_df, imputed_exprs).drop("_estimates")


def _number(field: T.StructField) -> Sql:
    is_date = get_type_kind(field.dataType) == DATE
    return f"double(year({quoted(field.name)}))" if is_date else finite(field)


def _fit_column_transforms(df: DataFrame) -> list[ColumnTransform]:
    numeric_df = project(
        df, {f.name: _number(f) for f in get_fields_by_kind(df.schema, NUMERIC, DATE)}
    )
    profile = Report.collect(profile_numeric_with_missing(numeric_df)).by_column()
    modes = fit_modes(numeric_df, numeric_df.columns)
    return [
        ColumnTransform(
            name=name,
            mode=float(modes[name]),
            low=profile[name]["min"],
            high=profile[name]["max"],
            mean=profile[name]["mean"],
            stddev=profile[name]["stddev"] or 0.0,
            n_gaps=profile[name]["n_missing"],
        )
        for name in numeric_df.columns
        if name in modes
    ]


def _encode(
    df: DataFrame, transforms: Sequence[ColumnTransform]
) -> tuple[Column, Column]:
    """Return the scaled, mode-imputed values with a trailing intercept 1, and the missing mask."""
    fields = get_fields_by_name(
        df.schema, [transform.name for transform in transforms], NUMERIC, DATE
    )
    numeric_exprs = list(map(_number, fields))
    values = [
        transform.encode(f"coalesce({expr}, {literal(transform.mode)})")
        for transform, expr in zip(transforms, numeric_exprs, strict=True)
    ]
    missing_mask = (f"isnull({expr})" for expr in numeric_exprs)
    return F.expr(array([*values, "1"], "double")), F.expr(
        array(missing_mask, "boolean")
    )


def _compute_iteration_stats(
    reduced_df: DataFrame, width: int, history: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's regression cross products and latest squared change in imputed values."""
    kernel = partial(products_after_refill, width=width, history=history)
    sums = add_up(reduced_df, kernel, width * (width + 1) ** 2 + width)
    return sums[:-width].reshape(width, width + 1, width + 1), sums[-width:]


def _max_standardized_change(
    transforms: Sequence[ColumnTransform],
    products: np.ndarray,
    squared_changes: np.ndarray,
) -> float:
    """Return the largest RMS change in any column's imputed values, in its standard deviations."""
    rms_changes = [0.0]
    for j, transform in enumerate(transforms):
        n = products[j, -1, -1]
        variance = products[j, j, j] / n - (products[j, j, -1] / n) ** 2
        if transform.n_gaps and transform.stddev and variance > 0:
            rms_changes.append(
                math.sqrt(squared_changes[j] / transform.n_gaps / variance)
            )
    return max(rms_changes)
