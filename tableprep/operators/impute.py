"""Drop sparse columns and impute missing values in the rest.

Regardless of table width, fitting takes one scan for missing counts and min/max values, then
computes modes in one batch for only the columns that need them. Applying the result is a projection
with literal fill values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from tableprep.functions.columns import (
    NUMERIC,
    SCALAR_KINDS,
    TEXT,
    add_columns,
    get_fields_by_name,
    get_fields_by_kind,
    get_type_kind,
    replace_columns,
    validate_option,
)
from tableprep.functions.missing import (
    DEFAULT_THRESHOLD,
    missing_to_null,
    validate_threshold,
)
from tableprep.functions.sql import quoted
from tableprep.functions.text import parse_count
from tableprep.functions.values import from_exact_text, to_exact_text
from tableprep.operators.aggregate import aggregate_columns
from tableprep.operators.modes import fit_modes
from tableprep.operators.profile import (
    profile_missing,
    with_missing_percentage,
    with_missing_ratio,
)
from tableprep.operators.recommend import DROP, IMPUTE, recommend_imputation
from tableprep.report import Report

MODE = "mode"
MIN = "min"
MAX = "max"
STRATEGIES = (MODE, MIN, MAX)

# No ratio is strictly above 1, so this threshold drops nothing.
KEEP_ALL = 1.0


@dataclass(frozen=True)
class FittedFill:
    """Fitted imputation parameters: columns to drop and fill values as lossless strings."""

    dropped: list[str]
    values: dict[str, str]

    def apply(self, df: DataFrame) -> DataFrame:
        """Drop and impute columns, preserving rows, column order, types and non-missing values."""
        return fill_gaps(df.drop(*self.dropped), self.values)


def fill_gaps(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Replace null and NaN in each named column with a fill value given as a lossless string."""
    fields = get_fields_by_name(df.schema, values, *SCALAR_KINDS)
    fill_exprs = {
        field.name: f"coalesce({missing_to_null(field)}, {from_exact_text(text, field.dataType)})"
        for field, text in zip(fields, values.values(), strict=True)
    }
    return replace_columns(df, fill_exprs)


def recommend_fill(
    df: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    strategy: str = MODE,
    columns: Sequence[str] | None = None,
) -> Report:
    """Profile missing values and recommend which columns to drop or impute.

    ``strategy`` applies to numeric columns. For ``min`` and ``max``, ``fill_value`` is computed in
    the same scan. Non-numeric columns always use the mode.
    """
    validate_threshold(threshold)
    validate_option("fill strategy", strategy, STRATEGIES)
    fields = get_fields_by_name(df.schema, df.columns if columns is None else columns)

    agg_exprs = {}
    for field in fields:
        value, fill_expr = missing_to_null(field), "NULL"
        if strategy != MODE and get_type_kind(field.dataType) == NUMERIC:
            fill_expr = to_exact_text(f"{strategy}({value})", field.dataType)
        agg_exprs[field.name] = [f"count({value})", fill_expr]
    counts = aggregate_columns(df, agg_exprs, "n_present bigint, fill_value string")
    profile = with_missing_percentage(with_missing_ratio(counts))
    return Report.collect(recommend_imputation(profile, threshold))


def fit_fill(
    df: DataFrame, recommendations: Report, include_complete: bool = False
) -> tuple[FittedFill, Report]:
    """Fit imputation from a :func:`recommend_fill` report and add the required modes to the report.

    Nested columns can be dropped but are not imputed. ``include_complete`` also fits columns that
    currently have no missing values, for use on future data.
    """
    fillable = {field.name for field in get_fields_by_kind(df.schema, *SCALAR_KINDS)}
    dropped, values = [], {}
    for name, row in recommendations.by_column().items():
        if row["action"] == DROP:
            dropped.append(name)
        elif include_complete or row["action"] == IMPUTE:
            if name in fillable and row["n_missing"] < row["n_rows"]:
                values[name] = row["fill_value"]
    values |= fit_modes(df, [name for name, value in values.items() if value is None])

    rows = [
        row | {"fill_value": values.get(row["column_name"])}
        for row in recommendations.rows
    ]
    return FittedFill(dropped, values), Report(recommendations.schema, rows)


def drop_sparse_columns(
    df: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Drop columns whose missing ratio is strictly above the threshold.

    Pass a precomputed missing-value ``profile`` to avoid scanning the table.
    """
    recommendations = recommend_imputation(
        profile_missing(df) if profile is None else profile, threshold
    )
    sparse = (
        recommendations.filter(F.col("action") == DROP).select("column_name").collect()
    )
    return df.drop(*(row.column_name for row in sparse))


def impute_table(
    df: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    strategy: str = MODE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Drop sparse columns and impute the rest, optionally restricted to ``columns``."""
    fitted, _ = fit_fill(df, recommend_fill(df, threshold, strategy, columns))
    return fitted.apply(df)


def impute_numeric(df: DataFrame, strategy: str = MODE) -> DataFrame:
    """Impute every numeric column with its ``mode``, ``min`` or ``max``. Nothing is dropped."""
    numeric_columns = [field.name for field in get_fields_by_kind(df.schema, NUMERIC)]
    return impute_table(df, KEEP_ALL, strategy, numeric_columns)


def impute_non_numeric(df: DataFrame) -> DataFrame:
    """Impute every text, date, time and boolean column with its mode. Nothing is dropped."""
    kinds = (kind for kind in SCALAR_KINDS if kind != NUMERIC)
    return impute_table(
        df, KEEP_ALL, MODE, [f.name for f in get_fields_by_kind(df.schema, *kinds)]
    )


def recover_numeric_text(
    df: DataFrame, name: str, flag: str = "was_filled"
) -> DataFrame:
    """Parse counts from a text column with extraneous characters into ``<column>_number``.

    Where no number can be parsed, the mode is imputed and the ``flag`` column is true.
    """
    get_fields_by_name(df.schema, name, TEXT)
    output_column = f"{name}_number"
    parsed = add_columns(df, {output_column: parse_count(quoted(name))})
    flagged = add_columns(parsed, {flag: f"isnull({quoted(output_column)})"})
    return fill_gaps(flagged, fit_modes(parsed, [output_column]))
