"""Two strategies for aggregating many columns in a single scan, returning one row per column.

Both shuffle only partial aggregates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, types as T

from tableprep.functions.columns import aggregate, replace_columns
from tableprep.functions.sql import Sql, array, literal, quoted, texts

# Above roughly this many aggregates, whole-stage codegen no longer fuses the scan and aggregation.
_MAX_WIDE_AGG_COLUMNS = 64


def aggregate_columns(
    df: DataFrame,
    aggregates: Mapping[str, Sequence[Sql]],
    schema: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute every column's aggregates in a single wide aggregation.

    ``schema`` gives the names and types of one column's aggregates. The result has the ``by``
    columns, ``column_name``, ``n_rows`` and the fields of ``schema``.
    """
    entries = (
        f"struct({literal(name)}, count(*), {', '.join(exprs)})"
        for name, exprs in aggregates.items()
    )
    structs = array(entries, f"struct<column_name string, n_rows bigint, {schema}>")
    return aggregate(df, {"_entries": structs}, by).selectExpr(
        *map(quoted, by), "inline(_entries)"
    )


def aggregate_numbers(
    df: DataFrame,
    numeric_exprs: Mapping[str, Sql],
    build_aggs: Callable[[Sql], Mapping[str, Sql]],
    schema: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`aggregate_columns`, but apply the same aggregates to many double columns.

    Wide tables are unpivoted and grouped by column instead, which keeps the query plan and the
    generated code small regardless of the column count.
    """
    keys = list(map(quoted, by))
    agg_exprs = build_aggs("_value")
    if len(numeric_exprs) * len(agg_exprs) <= _MAX_WIDE_AGG_COLUMNS:
        aliases = {name: f"_number_{i}" for i, name in enumerate(numeric_exprs)}
        projected_df = df.selectExpr(
            *keys,
            *(f"{numeric_exprs[name]} AS {aliases[name]}" for name in numeric_exprs),
        )
        aggregates = {
            name: list(build_aggs(alias).values()) for name, alias in aliases.items()
        }
        return aggregate_columns(projected_df, aggregates, schema, by)

    unpivoted_df = unpivot_values(df, list(numeric_exprs.values()), "double", by)
    agg_df = aggregate(
        unpivoted_df, {"n_rows": "count(*)", **agg_exprs}, [*by, "_position"]
    )
    if not by:
        agg_df = fill_missing_positions(agg_df, len(numeric_exprs))
    name = f"get({texts(numeric_exprs)}, _position) AS column_name"
    return agg_df.selectExpr(*keys, name, "n_rows", *agg_exprs)


def unpivot_values(
    df: DataFrame, values: Sequence[Sql], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``values`` into one row per input row and value, as ``_position`` and ``_value``."""
    explode_expr = f"posexplode({array(values, value_type)}) AS (_position, _value)"
    return df.selectExpr(*map(quoted, keep), explode_expr)


def fill_missing_positions(agg_df: DataFrame, width: int) -> DataFrame:
    """Add a row for each missing ``_position``, so that an empty table still lists its columns.

    Count columns, identified as non-nullable bigints, are set to 0 in the added rows.
    """
    positions = agg_df.sparkSession.range(0, width, 1, 1).selectExpr(
        "int(id) AS _position"
    )
    counts = {
        field.name: f"nvl({field.name}, 0)"
        for field in agg_df.schema
        if field.dataType == T.LongType() and not field.nullable
    }
    return replace_columns(
        positions.join(agg_df.hint("shuffle_hash"), "_position", "left"), counts
    )
