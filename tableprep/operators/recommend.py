"""Rule-based recommendations that add an ``action`` and a ``reason`` to each row of a profile.

The rules take a profile rather than the source table, so a profile can be computed once and
reused.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tableprep.functions.columns import DATE, TEXT
from tableprep.functions.missing import DEFAULT_THRESHOLD, validate_threshold
from tableprep.functions.scaling import MINMAX, ZSCORE
from tableprep.functions.sql import Sql, case, literal, matches
from tableprep.operators.text import BOTH, DROP_NULLS, STRIP

NONE = "none"
DROP = "drop"
IMPUTE = "impute"
EXTRACT = "extract"
RECOVER = "recover"

IDENTIFIER_NAME_PATTERN = r"(?i)(\Aid|_id|key)\z"
DATE_NAME_PATTERN = "(?i)date|time|year"


class _Rule(NamedTuple):
    condition: Sql
    action: str
    reason: Sql


def recommend_imputation(
    profile: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Recommend ``drop``, ``impute`` or ``none`` from a missing-value profile.

    ``drop`` applies only when the missing ratio is strictly above the threshold.
    """
    validate_threshold(threshold)

    def build_reason(comparison: str) -> Sql:
        template = (
            f"%d of %d values are missing, {comparison} the threshold of {threshold}"
        )
        return _format_reason(template, "n_missing", "n_rows")

    return _apply_rules(
        profile,
        _Rule(f"missing_ratio > {literal(threshold)}", DROP, build_reason("above")),
        _Rule("n_missing > 0", IMPUTE, build_reason("within")),
        _Rule("true", NONE, _format_reason("no value is missing")),
    )


def recommend_thresholds(
    profile: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """List candidate drop thresholds and the impact of each, given a missing-value profile.

    The outcome changes only at an observed missing ratio, so those ratios and the default cover
    every threshold that retains at least one column.
    """
    validate_threshold(default)
    thresholds = (
        f"array_union(array_compact(columns.missing_ratio), array({literal(default)}))"
    )
    template = "drops %d and keeps %d columns, leaving %d values to fill"
    return (
        profile.selectExpr("collect_list(struct(missing_ratio, n_missing)) AS columns")
        .selectExpr("columns", f"explode(sort_array({thresholds})) AS threshold")
        .selectExpr(
            "*", "filter(columns, c -> nvl(c.missing_ratio, 0) <= threshold) AS kept"
        )
        .selectExpr(
            "threshold",
            "bigint(size(columns) - size(kept)) AS n_dropped",
            "bigint(size(kept)) AS n_kept",
            "aggregate(kept, 0L, (total, c) -> total + c.n_missing) AS cells_to_fill",
        )
        .selectExpr(
            "*",
            f"{_format_reason(template, 'n_dropped', 'n_kept', 'cells_to_fill')} AS reason",
        )
    )


def recommend_scaling(
    profile: DataFrame,
    deviations: float = 3.0,
    identifier_name: str = IDENTIFIER_NAME_PATTERN,
) -> DataFrame:
    """Recommend ``none``, ``zscore`` or ``minmax`` from a numeric profile.

    Columns with outliers get ``zscore``, because one extreme value would make min-max scaling
    compress all other values into a narrow range.
    """
    has_outliers = f"greatest(max - mean, mean - min) > stddev * {literal(deviations)}"
    limit_text = f"{deviations:g} standard deviations"
    return _apply_rules(
        profile,
        _Rule(
            matches("column_name", identifier_name),
            NONE,
            _format_reason("it is named like an identifier"),
        ),
        _Rule("n = 0", NONE, _format_reason("it has no values")),
        _Rule("min = max", NONE, _format_reason("all its values are equal")),
        _Rule(
            "min >= 0 AND max <= 1",
            NONE,
            _format_reason("it already lies between 0 and 1"),
        ),
        _Rule(
            has_outliers, ZSCORE, _format_reason(f"it has outliers beyond {limit_text}")
        ),
        _Rule(
            "true", MINMAX, _format_reason(f"all its values lie within {limit_text}")
        ),
    )


def recommend_dates(profile: DataFrame, min_ratio: float = 0.9) -> DataFrame:
    """Recommend ``extract`` for date types and text that mostly parses as dates in a date profile.

    ``name_hint`` flags date-like column names. It is informational only, as names are unreliable.
    ``duration_available`` is true in every row if at least two columns contain dates.
    """
    ratio_text = f"{min_ratio:.0%} of its values are dates"
    advice_df = _apply_rules(
        profile,
        _Rule(
            f"kind = '{DATE}'",
            EXTRACT,
            _format_reason("it has a date or timestamp type"),
        ),
        _Rule(
            f"parse_ratio >= {literal(min_ratio)}",
            EXTRACT,
            _format_reason(f"at least {ratio_text}"),
        ),
        _Rule("isnotnull(parse_ratio)", NONE, _format_reason(f"under {ratio_text}")),
        _Rule(f"kind = '{TEXT}'", NONE, _format_reason("it has no values")),
        _Rule("true", NONE, _format_reason("its type cannot hold dates")),
    )
    return (
        advice_df.selectExpr(
            "collect_list(struct(column_name, parse_ratio, action, reason)) AS columns",
            f"count_if(action = '{EXTRACT}') >= 2 AS duration_available",
        )
        .selectExpr("inline(columns)", "duration_available")
        .selectExpr(
            "column_name",
            f"{matches('column_name', DATE_NAME_PATTERN)} AS name_hint",
            "parse_ratio",
            "action",
            "duration_available",
            "reason",
        )
    )


def recommend_numbers(profile: DataFrame, min_ratio: float = 0.9) -> DataFrame:
    """Recommend ``recover`` for profiled text columns that are at least ``min_ratio`` numeric."""
    reason = _format_reason("%d of its %d values are numbers", "n_numbers", "n_present")
    return _apply_rules(
        profile,
        _Rule(
            f"try_divide(n_numbers, n_present) >= {literal(min_ratio)}", RECOVER, reason
        ),
        _Rule("true", NONE, reason),
    )


def recommend_text(profile: DataFrame) -> DataFrame:
    """Recommend ``drop_nulls``, ``strip``, ``both`` or ``none`` from a text profile."""
    template = "%d rows are null and %d hold characters that are not kept"
    reason = _format_reason(template, "n_null", "n_non_alpha")
    return _apply_rules(
        profile,
        _Rule("n_null > 0 AND n_non_alpha > 0", BOTH, reason),
        _Rule("n_null > 0", DROP_NULLS, reason),
        _Rule("n_non_alpha > 0", STRIP, reason),
        _Rule("true", NONE, _format_reason("it is complete and clean")),
    )


def _format_reason(template: str, *value_exprs: Sql) -> Sql:
    arguments = ", ".join([literal(template), *value_exprs])
    return f"format_string({arguments})" if value_exprs else arguments


def _apply_rules(profile: DataFrame, *rules: _Rule) -> DataFrame:
    """Add ``action`` and ``reason`` columns from the first matching rule."""
    action = case((rule.condition, literal(rule.action)) for rule in rules)
    reason = case((rule.condition, rule.reason) for rule in rules)
    return profile.selectExpr("*", f"{action} AS action", f"{reason} AS reason")
