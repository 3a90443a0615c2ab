"""Dry-run impact analysis of preprocessing steps."""

from pyspark.sql import DataFrame

from tableprep.functions.columns import (
    NUMERIC,
    TEXT,
    aggregate,
    get_fields_by_name,
    get_fields_by_kind,
    project,
)
from tableprep.functions.missing import (
    DEFAULT_THRESHOLD,
    finite,
    missing_to_null,
    validate_threshold,
)
from tableprep.functions.sql import Sql, literal, quoted, texts
from tableprep.functions.statistics import count_where
from tableprep.functions.text import ASCII_LETTERS_AND_SPACE, strip
from tableprep.operators.aggregate import (
    aggregate_columns,
    unpivot_values,
    fill_missing_positions,
)
from tableprep.operators.modes import fit_modes
from tableprep.operators.profile import profile_numeric_with_missing, with_missing_ratio
from tableprep.report import Report

_DIGEST_BYTES = 64


def compare_fill_strategies(df: DataFrame) -> DataFrame:
    """Compare each numeric column's mean and stddev before and after min, max or mode imputation.

    Infinite values are treated as missing. The imputed data is never built: the effect of a
    constant fill on the mean and sum of squares is derived from the profile.
    """
    numeric_df = project(
        df, {f.name: finite(f) for f in get_fields_by_kind(df.schema, NUMERIC)}
    )
    modes = fit_modes(numeric_df, numeric_df.columns)
    mode = (
        f"double(map_from_arrays({texts(modes)}, {texts(modes.values())})[column_name])"
    )
    strategies = f"stack(4, 'none', NULL, 'min', min, 'max', max, 'mode', {mode})"
    return (
        profile_numeric_with_missing(numeric_df)
        .selectExpr("*", f"{strategies} AS (strategy, fill_value)")
        .selectExpr(
            "*",
            "if(fill_value IS NULL, 0, n_missing) AS n_filled",
            "nvl(fill_value - mean, 0) AS shift",
            "nvl(stddev * stddev, 0) * (n - 1) AS squares",
        )
        .selectExpr(
            "*", "n + n_filled AS total", "try_divide(n_filled, n + n_filled) AS share"
        )
        .selectExpr(
            "column_name",
            "strategy",
            "fill_value",
            "n_filled",
            "mean + shift * share AS mean",
            "sqrt(try_divide(squares + shift * shift * n * share, total - 1)) AS stddev",
        )
    )


def text_cleaning_impact(
    df: DataFrame, keep: str = ASCII_LETTERS_AND_SPACE
) -> DataFrame:
    """Report the data loss that cleaning would cause in each text column.

    ``n_null`` rows would be dropped and ``n_changed`` modified, of which ``n_emptied`` would become
    blank. ``chars_removed`` is the total number of characters stripped. ``distinct_before`` and
    ``distinct_after`` show the reduction in cardinality.

    Each string is stripped once, map-side. Only fingerprints are shuffled.
    """
    names = [field.name for field in get_fields_by_kind(df.schema, TEXT)]
    cells = (
        unpivot_values(df, list(map(quoted, names)), "string")
        .selectExpr("*", f"{strip('_value', keep)} AS stripped")
        .selectExpr(
            "_position",
            f"{_fingerprint('_value')} AS before",
            f"{_fingerprint('stripped')} AS after",
            "length(_value) - length(stripped) AS removed",
            "trim(stripped) = '' AS blank",
        )
    )
    count_exprs = {
        "n_null": "sum(if(isnull(before), count, 0))",
        "n_changed": "sum(if(removed > 0, count, 0))",
        "n_emptied": "sum(if(removed > 0 AND blank, count, 0))",
        "chars_removed": "sum(removed * count)",
        "distinct_before": "count(before)",
    }
    by_value = cells.groupBy(*cells.columns).count()
    by_stripped_value = aggregate(by_value, count_exprs, ["_position", "after"])
    total_exprs = {name: f"nvl(sum({name}), 0)" for name in count_exprs} | {
        "distinct_after": "count(after)"
    }
    by_column = fill_missing_positions(
        aggregate(by_stripped_value, total_exprs, ["_position"]), len(names)
    )
    return by_column.selectExpr(
        f"get({texts(names)}, _position) AS column_name", *total_exprs
    )


def profile_drift(
    old_df: DataFrame, new_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Measure drift between the data used for fitting and a new batch, scanning each once.

    For each numeric column of ``old_df``, report both missing ratios and both means. ``n_outside``
    counts new values outside the old range, and ``drop_changed`` is true if exactly one of the
    missing ratios exceeds the threshold.
    """
    validate_threshold(threshold)
    names = [field.name for field in get_fields_by_kind(old_df.schema, NUMERIC)]
    fields = get_fields_by_name(new_df.schema, names, NUMERIC)
    old_profile = Report.collect(profile_numeric_with_missing(old_df)).by_column()
    agg_exprs = {}
    for field in fields:
        value = finite(field)
        old_stats = old_profile[field.name]
        out_of_range = f"{value} < {literal(old_stats['min'])} OR {value} > {literal(old_stats['max'])}"
        agg_exprs[field.name] = [
            f"count({missing_to_null(field)})",
            literal(old_stats["missing_ratio"]),
            literal(old_stats["mean"]),
            f"avg({value})",
            count_where(out_of_range),
        ]
    schema = (
        "n_present bigint, old_missing_ratio double, old_mean double, new_mean double,"
        " n_outside bigint"
    )
    was_sparse = f"nvl(old_missing_ratio, 0) > {literal(threshold)}"
    is_sparse = f"nvl(missing_ratio, 0) > {literal(threshold)}"
    return with_missing_ratio(aggregate_columns(new_df, agg_exprs, schema)).selectExpr(
        "column_name",
        "old_missing_ratio",
        "missing_ratio AS new_missing_ratio",
        "old_mean",
        "new_mean",
        "n_outside",
        f"({was_sparse}) <> ({is_sparse}) AS drop_changed",
    )


def _fingerprint(text: Sql) -> Sql:
    """Hash long strings with SHA-256. Strings shorter than a digest cannot match one and are kept."""
    return f"if(octet_length({text}) < {_DIGEST_BYTES}, {text}, sha2({text}, 256))"
