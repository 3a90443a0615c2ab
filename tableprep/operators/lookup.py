"""Skew-aware lookup joins for large tables in which a few hot keys may cover most rows."""

from pyspark.sql import DataFrame, Window, functions as F, types as T

from tableprep.functions.columns import (
    NESTED,
    aggregate,
    get_type_kind,
    validate_new_column_names,
)
from tableprep.functions.sql import Sql, quoted
from tableprep.sources.locations import materialize

BROADCAST_BYTES = 32 * 2**20
HOT_KEYS = 10_000
HOT_BYTES = 32 * 2**20

_KEY = "_lookup_key"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    match_null: bool = False,
    broadcast_bytes: int = BROADCAST_BYTES,
    hot_keys: int = HOT_KEYS,
    hot_bytes: int = HOT_BYTES,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table with unique keys without shuffling a hot key to a single task.

    The lookup table is scanned first to estimate its size, so it should be cheap to read. A small
    table is broadcast in full. Otherwise, only its rows for the ``hot_keys`` most frequent keys are
    broadcast, up to ``hot_bytes``, so rows with those keys avoid the shuffle. The remaining rows
    use a shuffle join. Null can be a hot key, but only matches when ``match_null`` is set.

    Pass the result of :func:`count_keys` as ``counts`` to avoid recounting the keys.
    """
    lookup = lookup.withColumnRenamed(key, _KEY)
    validate_new_column_names(rows.schema, lookup.columns)
    null_safe_condition = F.expr(f"{quoted(key)} <=> {_KEY}")
    join_condition = (
        null_safe_condition if match_null else F.expr(f"{quoted(key)} = {_KEY}")
    )
    if size_in_memory(lookup) <= broadcast_bytes:
        return rows.join(F.broadcast(lookup), join_condition, "left").drop(_KEY)

    counts = count_keys(rows, key, "_n") if counts is None else counts.toDF(key, "_n")
    top_keys = counts.orderBy(F.desc("_n"), quoted(key)).limit(hot_keys)
    top_keys = materialize(_top_keys_within_bytes(hot_bytes, top_keys, key))
    matched = lookup.join(F.broadcast(top_keys), join_condition, "left_semi")
    hot_lookup = _top_keys_within_bytes(
        hot_bytes, top_keys.join(matched, join_condition, "left").drop(_KEY), key
    )
    hot_lookup = materialize(hot_lookup.drop("_n").withColumnRenamed(key, _KEY))
    hot_rows = rows.join(F.broadcast(hot_lookup), null_safe_condition)
    other_rows = rows.join(
        F.broadcast(hot_lookup.select(_KEY)), null_safe_condition, "left_anti"
    )
    return (
        other_rows.join(lookup, join_condition, "left").unionByName(hot_rows).drop(_KEY)
    )


def count_keys(rows: DataFrame, key: str, weight: str) -> DataFrame:
    """Return the row count per key in a column named by ``weight``."""
    return aggregate(rows, {weight: "count(*)"}, [key])


def weight_lookup_by_usage(
    rows: DataFrame, lookup: DataFrame, key: str, weight: str
) -> DataFrame:
    """Return the referenced lookup rows, weighted by the number of rows that reference each.

    Use this to fit statistics for the joined table without running the full join.
    """
    return lookup.join(count_keys(rows, key, weight), key)


def size_in_memory(df: DataFrame) -> int:
    """Estimate the uncompressed size of the rows in bytes. The size on disk can be far smaller."""
    return df.selectExpr(f"nvl(sum({_row_bytes(df)}), 0)").collect()[0][0]


def _top_keys_within_bytes(max_bytes: int, top_keys: DataFrame, key: str) -> DataFrame:
    """Keep the most frequent keys whose rows fit in ``max_bytes``. The input must be bounded."""
    cumulative_bytes = F.sum(F.expr(_row_bytes(top_keys))).over(
        Window.orderBy(F.desc("_n"), quoted(key))
    )
    return (
        top_keys.withColumn("_bytes", cumulative_bytes)
        .filter(F.col("_bytes") <= max_bytes)
        .drop("_bytes")
    )


def _row_bytes(df: DataFrame) -> Sql:
    size_exprs = [f"{16 + 8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, T.StringType | T.BinaryType):
            size_exprs.append(f"nvl(octet_length({quoted(field.name)}), 0)")
        elif get_type_kind(field.dataType) == NESTED:
            size_exprs.append(
                f"nvl(octet_length(string({quoted(field.name)})), 0) * 8L"
            )
    return " + ".join(size_exprs)
