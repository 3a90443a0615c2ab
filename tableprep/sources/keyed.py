"""A merge-on-read table that supports upserts and has one current row per key.

Rewriting a large table for every small update would cost as much as building it. Instead, the base
table is written once, each batch of updates is stored as a delta, and reads select the latest row
per key. Merges are idempotent and order-independent.

The base table and deltas are bucketed by key. Reads and compaction shuffle the deltas but not the
base table, and key lookups scan only the matching buckets.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tableprep.functions.columns import select_columns, replace_columns
from tableprep.functions.sql import literal, quoted
from tableprep.operators.lookup import size_in_memory
from tableprep.sources.buckets import BucketSpec
from tableprep.sources.locations import PathLike
from tableprep.sources.versions import (
    MAIN_TABLE,
    RECENT_VERSIONS,
    Version,
    VersionedFolder,
)

_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 100_000
_REBUCKET_GROWTH_FACTOR = 4
_HASHED_BYTES_PER_BUCKET = 64 * 2**20


class KeyedTable:
    """A table in which each key's current row is the one with the greatest ``order_by`` values.

    Keys must not be null, and rows with the same key and ordering values must be exact duplicates.
    Nulls sort first, so any update supersedes an unversioned row. Once ``max_deliveries`` deltas
    accumulate, they are compacted into one to bound the number of directories to read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        key: str,
        order_by: Sequence[str],
        max_deliveries: int = 16,
        rows_per_bucket: int = 1_000_000,
    ):
        self.versions = VersionedFolder(spark, path, keep=RECENT_VERSIONS)
        self._key = key
        self._order = order_by
        self._max_deliveries = max_deliveries
        self._rows_per_bucket = rows_per_bucket

    def newest(self, rows: DataFrame) -> DataFrame:
        """Return the latest row per key. Map-side aggregation limits skew from hot keys."""
        latest_row = F.max_by(F.struct(*map(quoted, rows.columns)), self._version())
        return (
            rows.groupBy(quoted(self._key))
            .agg(latest_row.alias("_row"))
            .select("_row.*")
        )

    @contextmanager
    def starting(self, rows: DataFrame, **notes: Any) -> Iterator[Version]:
        """Write rows with unique keys as the base table, committing when the block succeeds."""
        buckets = self._buckets_for(rows.count())
        with self._adding(
            buckets.deal(self._checked(rows)), buckets, [], notes
        ) as version:
            yield version

    @contextmanager
    def merging(self, updates_df: DataFrame, **notes: Any) -> Iterator[Version]:
        """Upsert a batch of updates, committing when the block succeeds.

        Inside the block, reads still see the previous table state, and the yielded version holds
        the latest update per key. Any tables added to that version are part of the same commit.
        """
        current = self.versions.current()
        schema = current.schema()
        buckets = _get_bucket_spec(current)
        updates_df = select_columns(updates_df, schema.names)
        if updates_df.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"the delivery's types differ from {schema.simpleString()}"
            )
        base, *deltas = _parts(current)
        if len(deltas) >= self._max_deliveries:
            compacted_df = buckets.deal(self.newest(self._read_parts(current, deltas)))
            with self._adding(
                compacted_df, buckets, [base], current.notes, current
            ) as version:
                deltas = [version.location.name]
        delta_df = buckets.deal(self.newest(self._checked(updates_df)))
        with self._adding(delta_df, buckets, [base, *deltas], notes) as version:
            yield version

    def start(self, rows: DataFrame, **notes: Any) -> None:
        """Write rows with unique keys as the base table, replacing any previous contents."""
        with self.starting(rows, **notes):
            pass

    def merge(self, updates_df: DataFrame, **notes: Any) -> None:
        """Upsert rows: insert new keys and update existing keys where the incoming row is newer."""
        with self.merging(updates_df, **notes):
            pass

    def compact(self, min_share: float = 0.0) -> None:
        """Compact into one Parquet table if the delta-to-base row ratio is at least ``min_share``.

        Each task rewrites one bucket. The table is rebucketed only if it needs far more buckets.
        """
        current = self.versions.current()
        base, *deltas = _parts(current)
        if not deltas:
            return
        n_base_rows, n_delta_rows = (
            self._read_parts(current, p).count() for p in ([base], deltas)
        )
        if n_delta_rows < min_share * n_base_rows:
            return
        df = self.read()
        buckets = _get_bucket_spec(current)
        target_buckets = self._buckets_for(n_base_rows + n_delta_rows)
        if target_buckets.n >= _REBUCKET_GROWTH_FACTOR * buckets.n:
            df = target_buckets.deal(df)
            buckets = target_buckets
        with self._adding(df, buckets, [], current.notes, current):
            pass

    def read(self) -> DataFrame:
        """Return the current rows using one scan and a bucketed join with the latest delta rows."""
        current = self.versions.current()
        base, *deltas = _parts(current)
        if not deltas:
            return current.read()
        buckets = _get_bucket_spec(current)
        delta_df = self._read_parts(current, deltas)
        base_df = buckets.read(
            self.versions.location / base / MAIN_TABLE, current.schema()
        )
        old_df = self._packed(base_df, "old")
        new_df = self._packed(buckets.deal(self.newest(delta_df)), "new")
        if size_in_memory(delta_df) <= _HASHED_BYTES_PER_BUCKET * buckets.n:
            new_df = new_df.hint("shuffle_hash")
        keep_old = "isnull(new_row) OR old_version > new_version"
        joined_df = old_df.join(new_df, F.expr("old_key = new_key"), "full")
        return joined_df.selectExpr(f"if({keep_old}, old_row, new_row) AS row").select(
            "row.*"
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``."""
        current = self.versions.current()
        scan_df = self._read_parts(current, _parts(current))
        key = F.col(quoted(self._key))
        keys_df = keys_df.select(key.cast(scan_df.schema[self._key].dataType))
        pruned_df = _get_bucket_spec(current).touched_by(keys_df, scan_df)
        return self.newest(
            pruned_df.join(keys_df.toDF("_key"), key == F.col("_key"), "left_semi")
        )

    @contextmanager
    def _adding(
        self,
        bucketed_df: DataFrame,
        buckets: BucketSpec,
        dependencies: list[str],
        notes: dict[str, Any],
        source_version: Version | None = None,
    ) -> Iterator[Version]:
        with self.versions.publishing(**notes) as version:
            version.write_buckets(bucketed_df, buckets)
            version.builds_on.extend(dependencies)
            if source_version:
                for name in source_version.schemas.keys() - {MAIN_TABLE}:
                    version.write(source_version.read(name), name)
            yield version

    def _buckets_for(self, n_rows: int) -> BucketSpec:
        n_buckets = math.ceil(n_rows / self._rows_per_bucket)
        return BucketSpec(
            self._key, min(max(n_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS)
        )

    def _checked(self, rows: DataFrame) -> DataFrame:
        error_expr = f"raise_error({literal(f'the key {self._key} must not be null')})"
        return replace_columns(
            rows, {self._key: f"coalesce({quoted(self._key)}, {error_expr})"}
        )

    def _version(self) -> Column:
        return F.struct(*map(quoted, self._order))

    def _packed(self, rows: DataFrame, prefix: str) -> DataFrame:
        packed_df = rows.select(quoted(self._key), self._version(), F.struct("*"))
        return packed_df.toDF(f"{prefix}_key", f"{prefix}_version", f"{prefix}_row")

    def _read_parts(self, version: Version, parts: Sequence[str]) -> DataFrame:
        root = self.versions.location
        paths = [(root / part / MAIN_TABLE).path for part in parts]
        return root.spark.read.schema(version.schema()).parquet(*paths)


def _parts(version: Version) -> list[str]:
    """Return the names of the versions that make up the table: the base, then the deltas."""
    return [*version.builds_on, version.location.name]


def _get_bucket_spec(version: Version) -> BucketSpec:
    return BucketSpec(*version.bucketing[MAIN_TABLE])
