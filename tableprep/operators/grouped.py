"""Per-group imputation and scaling.

A window partitioned by the group key would send all of a group's rows to one task. These operators
instead aggregate each group to one row of statistics and join it back, so a heavily skewed group
costs no more than many small ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, types as T

from tableprep.functions.columns import (
    NUMERIC,
    SCALAR_KINDS,
    add_columns,
    aggregate,
    get_fields_by_name,
    select_columns,
    replace_columns,
)
from tableprep.functions.missing import finite, is_missing, missing_to_null
from tableprep.functions.scaling import Scaler
from tableprep.functions.sql import quoted
from tableprep.functions.statistics import describe
from tableprep.operators.impute import fill_gaps
from tableprep.operators.lookup import BROADCAST_BYTES, lookup_join
from tableprep.operators.modes import ValueCounter
from tableprep.operators.scale import LARGE_INTEGER_THRESHOLD, scaled_name
from tableprep.sources.locations import materialize, staged

_GROUP = "_group"


def impute_by_group(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Impute missing values with the mode of each ``key`` group.

    Rows with a null key and groups whose values are all missing fall back to the global mode.
    """
    fields = get_fields_by_name(df.schema, columns, *SCALAR_KINDS)
    fill_columns = {field.name: f"_fill_{i}" for i, field in enumerate(fields)}
    if not fields:
        return df
    counter = ValueCounter(fields)
    with staged(counter.count(df, [key]).withColumnRenamed(key, _GROUP)) as counts:
        mode_exprs = {fill_columns[field.name]: counter.mode(field) for field in fields}
        group_modes = materialize(aggregate(counts, mode_exprs, [_GROUP]))
        global_modes = counter.collect(counter.add_up(counts))

    # Give complete rows a null join key. Null then becomes a hot key, so they avoid the shuffle.
    has_missing = " OR ".join(map(is_missing, fields))
    keyed = add_columns(df, {_GROUP: f"if({has_missing}, {quoted(key)}, NULL)"})
    joined = lookup_join(keyed, group_modes, _GROUP, broadcast_bytes=broadcast_bytes)
    filled = replace_columns(
        joined,
        {
            f.name: f"coalesce({missing_to_null(f)}, {fill_columns[f.name]}, {quoted(f.name)})"
            for f in fields
        },
    )
    fallbacks = {name: mode.text for name, mode in global_modes.items()}
    return fill_gaps(select_columns(filled, df.columns), fallbacks)


def scale_by_group(
    df: DataFrame,
    key: str,
    methods: Mapping[str, str | Scaler],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``normalized_<column>`` using per-group statistics. Null keys form their own group.

    Groups of integers too large for double precision are first offset by their exact minimum.
    """
    get_fields_by_name(df.schema, key)
    scalers = {name: Scaler.of(method) for name, method in methods.items()}
    fields = get_fields_by_name(df.schema, scalers, NUMERIC)
    df, offset_columns = _with_offsets(df, key, fields, broadcast_bytes)
    agg_exprs, scaled_exprs = {}, {}
    for i, field in enumerate(fields):
        scaler, value = scalers[field.name], finite(field)
        if field.name in offset_columns:
            value = f"double({quoted(field.name)} - {offset_columns[field.name]})"
        stat_columns = (f"_origin_{i}", f"_half_unit_{i}")
        agg_exprs.update(
            zip(stat_columns, scaler.origin_and_half_unit(describe(value)), strict=True)
        )
        scaled_exprs[scaled_name(field.name)] = scaler.scale(value, *stat_columns)
    if not scaled_exprs:
        return df
    group_stats = materialize(aggregate(df, agg_exprs, [key]))
    joined = lookup_join(
        df, group_stats, key, match_null=True, broadcast_bytes=broadcast_bytes
    )
    return add_columns(joined, scaled_exprs).drop(*agg_exprs, *offset_columns.values())


def _with_offsets(
    df: DataFrame, key: str, fields: Sequence[T.StructField], broadcast_bytes: int
) -> tuple[DataFrame, dict[str, str]]:
    """Add a per-group offset column for each ``LongType`` column, if any group needs one.

    Return the DataFrame and a mapping from source column names to offset column names.
    """
    offset_columns, offset_exprs = {}, {}
    for i, field in enumerate(f for f in fields if f.dataType == T.LongType()):
        min_expr, max_expr = (
            f"{agg_func}({quoted(field.name)})" for agg_func in ("min", "max")
        )
        needs_offset = f"{min_expr} > {LARGE_INTEGER_THRESHOLD} OR {max_expr} < -{LARGE_INTEGER_THRESHOLD}"
        offset_columns[field.name] = f"_offset_{i}"
        offset_exprs[offset_columns[field.name]] = f"if({needs_offset}, {min_expr}, 0)"
    if not offset_exprs:
        return df, {}
    group_offsets = materialize(aggregate(df, offset_exprs, [key]))
    if group_offsets.filter(
        " OR ".join(f"{name} != 0" for name in offset_exprs)
    ).isEmpty():
        return df, {}
    return (
        lookup_join(
            df, group_offsets, key, match_null=True, broadcast_bytes=broadcast_bytes
        ),
        offset_columns,
    )
