"""Row keys, sampling and filtering for documents, with limits on collected and broadcast data."""

from pyspark.sql import Column, DataFrame, functions as F

from tableprep.functions.sql import quoted
from tableprep.llm.expressions import deterministic_uniform

# Assumes fixed-width rows of a few tens of bytes, or 130 bytes for benchmark seeds.
BROADCAST_ROWS = 500_000


def row_key(docs: DataFrame, doc_id: str, text: str) -> Column:
    """Build a non-null join key that distinguishes different texts with duplicate or null ids."""
    return F.struct(
        docs[quoted(doc_id)].alias("id"), F.xxhash64(docs[quoted(text)]).alias("hash")
    )


def exclude_rows_by_key(
    docs: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Anti-join documents against the ``key`` column of a materialized DataFrame."""
    excluded_keys = broadcast_if_small(excluded_keys.select("key"))
    return docs.join(excluded_keys, key == excluded_keys["key"], "left_anti")


def is_broadcastable(df: DataFrame) -> bool:
    """Count a narrow, materialized DataFrame to check whether it is small enough to broadcast."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small enough."""
    return F.broadcast(df) if is_broadcastable(df) else df


def bounded_sample(df: DataFrame, limit: int, key: Column) -> DataFrame:
    """Sample at most ``limit`` rows deterministically by hashing ``key``.

    Rows are pre-filtered, because otherwise every partition would send its own top ``limit`` rows.
    """
    n_rows = df.count()
    if n_rows <= limit:
        return df
    return (
        df.filter(deterministic_uniform(key) < (1.1 * limit + 50) / n_rows)
        .orderBy(deterministic_uniform(key))
        .limit(limit)
    )
