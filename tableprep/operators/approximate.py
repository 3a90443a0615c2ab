"""Approximate profiles with documented error bounds and a cost independent of cardinality."""

import math

from pyspark.sql import DataFrame

from tableprep.functions.columns import (
    NUMERIC,
    SCALAR_KINDS,
    TEXT,
    add_columns,
    aggregate,
    get_fields_by_kind,
    project,
)
from tableprep.functions.missing import (
    DEFAULT_THRESHOLD,
    finite,
    missing_to_null,
    validate_threshold,
)
from tableprep.functions.sql import Sql, case, literal, quoted
from tableprep.operators.aggregate import aggregate_columns, unpivot_values
from tableprep.operators.modes import LONG_TEXT_BYTES
from tableprep.operators.profile import profile_missing
from tableprep.report import Report

# Each task builds one sketch per column. Sketches are merged in groups of this size and then across
# groups, so no task merges more than a few thousand, even with a million input partitions.
SKETCHES_PER_MERGE = 512

_MAX_QUANTILE_SKETCH_SIZE = 65_535

_ITSELF, _DIGEST = "0", "1"
_MODES_SCHEMA = (
    "column_name string, n_present bigint, mode_value string, mode_count bigint"
)


def approx_distinct_counts(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return each column's exact ``n_present`` and a HyperLogLog estimate of ``n_distinct``.

    The standard error is ``1.04 / sqrt(2 ** precision)``, or 0.8% by default.
    """
    partial_aggs, final_aggs = {}, {}
    for i, field in enumerate(get_fields_by_kind(df.schema, *SCALAR_KINDS)):
        value = missing_to_null(field)
        sketch = (
            f"hll_sketch_agg(nvl2({value}, xxhash64({value}), NULL), {int(precision)})"
        )
        partial_aggs |= {f"n{i}": f"count({value})", f"sketch{i}": sketch}
        n = f"nvl(sum(n{i}), 0)"
        final_aggs[field.name] = [
            n,
            f"least(hll_sketch_estimate(hll_union_agg(sketch{i})), {n})",
        ]
    schema = "n_present bigint, n_distinct bigint"
    return aggregate_columns(_pre_aggregate(df, partial_aggs), final_aggs, schema).drop(
        "n_rows"
    )


def approx_numeric_quartiles(df: DataFrame, error: float = 0.001) -> DataFrame:
    """Return exact ``n``, ``min`` and ``max``, and quartiles with rank error up to ``error * n``.

    The quartiles are actual column values from a randomized KLL sketch. The sketch is sized for a
    third of ``error`` at 99% confidence, so exceeding the full bound is extremely unlikely.
    """
    _validate_fraction("error", error)
    size = max(math.ceil(10 / error), 200)
    if size > _MAX_QUANTILE_SKETCH_SIZE:
        raise ValueError(f"error must be at least {10 / _MAX_QUANTILE_SKETCH_SIZE:.5f}")
    partial_aggs, final_aggs = {}, {}
    for i, field in enumerate(get_fields_by_kind(df.schema, NUMERIC)):
        x, n = finite(field), f"nvl(sum(n{i}), 0)"
        partial_aggs |= {
            f"n{i}": f"count({x})",
            f"min{i}": f"min({x})",
            f"max{i}": f"max({x})",
        }
        partial_aggs[f"sketch{i}"] = f"kll_sketch_agg_double({x}, {size})"
        sketch = f"kll_merge_agg_double(sketch{i}, {size})"
        quartiles = (
            f"kll_sketch_get_quantile_double({sketch}, array(0.25D, 0.5D, 0.75D))"
        )
        final_aggs[field.name] = [
            n,
            f"min(min{i})",
            f"if({n} > 0, {quartiles}, NULL)",
            f"max(max{i})",
        ]
    schema = "n bigint, min double, q array<double>, max double"
    return aggregate_columns(
        _pre_aggregate(df, partial_aggs), final_aggs, schema
    ).selectExpr(
        "column_name", "n", "min", "q[0] AS q25", "q[1] AS median", "q[2] AS q75", "max"
    )


def approx_column_modes(df: DataFrame, error: float = 0.001) -> DataFrame:
    """Return a value per text column whose count is within ``error * n_present`` of the mode's.

    ``mode_count`` estimates that value's count within the same margin. A frequent-items sketch
    replaces exact per-value counts. Long strings are stored as digests to bound memory use, and a
    second scan is needed only to resolve a mode that was stored as a digest.
    """
    _validate_fraction("error", error)
    # The sketch's error is at most 3.5 * n / capacity. It omits values with counts up to twice that.
    capacity = math.ceil(7 / error)
    names = [field.name for field in get_fields_by_kind(df.schema, TEXT)]
    unpivoted_df = unpivot_values(df, list(map(quoted, names)), "string").dropna()
    items_df = unpivoted_df.selectExpr("_position", f"{_sketch_item('_value')} AS item")
    sketch = f"approx_top_k_accumulate(item, {capacity})"
    partial_aggs = {"n": "count(*)", "sketch": sketch, "first": "min(item)"}
    top_expr = (
        f"get(approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), 1), 0)"
    )
    final_aggs = {"n": "sum(n)", "top": top_expr, "first": "min(first)"}
    modes_df = aggregate(
        _pre_aggregate(items_df, partial_aggs, "_position"), final_aggs, ["_position"]
    )

    rows = {
        name: {"column_name": name, "n_present": 0, "mode_count": 0} for name in names
    }
    digests = {}
    for position, n_present, top_entry, fallback_item in modes_df.collect():
        # If the sketch reports no frequent item, all values are rare enough to be within the margin.
        item, count = top_entry or (fallback_item, 1)
        name = names[position]
        rows[name] |= {
            "n_present": n_present,
            "mode_value": item[1:],
            "mode_count": count,
        }
        if item.startswith(_DIGEST):
            digests[name] = item
    for name, text in _resolve_digests(df, digests).items():
        rows[name]["mode_value"] = text
    return Report(_MODES_SCHEMA, list(rows.values())).to_frame(df.sparkSession)


def sampled_missing_profile(
    df: DataFrame,
    fraction: float = 0.1,
    threshold: float = DEFAULT_THRESHOLD,
    seed: int = 0,
) -> DataFrame:
    """Estimate missing ratios from a random sample, with advice that accounts for sampling error.

    ``margin`` is six worst-case standard errors. ``action`` is ``drop`` or ``keep`` if the whole
    confidence interval lies on one side of the threshold, and ``unsure`` otherwise.
    """
    _validate_fraction("fraction", fraction)
    validate_threshold(threshold)
    action_cases = [
        (f"missing_ratio - margin > {literal(threshold)}", "'drop'"),
        (f"missing_ratio + margin <= {literal(threshold)}", "'keep'"),
    ]
    return profile_missing(df.sample(float(fraction), seed)).selectExpr(
        "column_name",
        "n_rows AS n_sampled",
        "missing_ratio",
        "try_divide(3, sqrt(n_rows)) AS margin",
        f"{case(action_cases, literal('unsure'))} AS action",
    )


def _pre_aggregate(df: DataFrame, aggregates: dict[str, Sql], *by: str) -> DataFrame:
    grouped_df = add_columns(
        df, {"_tasks": f"spark_partition_id() div {SKETCHES_PER_MERGE}"}
    )
    return aggregate(grouped_df, aggregates, ["_tasks", *by])


def _sketch_item(text: Sql) -> Sql:
    is_long = f"octet_length({text}) > {LONG_TEXT_BYTES}"
    return f"if({is_long}, '{_DIGEST}' || sha2({text}, 256), '{_ITSELF}' || {text})"


def _resolve_digests(df: DataFrame, digests: dict[str, str]) -> dict[str, str]:
    lookup_exprs = {
        name: f"min(if({_sketch_item(quoted(name))} = {literal(digest)}, {quoted(name)}, NULL))"
        for name, digest in digests.items()
    }
    return project(df, lookup_exprs).first().asDict() if lookup_exprs else {}


def _validate_fraction(param_name: str, value: float) -> None:
    if not 0 < value <= 1:
        raise ValueError(f"{param_name} must be above 0 and at most 1, not {value!r}")
