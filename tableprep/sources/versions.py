"""Versioned outputs that are replaced atomically and stay readable during writes.

Spark's ``overwrite`` mode deletes the old output before writing the new one, so an interrupted job
leaves nothing. Instead, each version is written to a new numbered directory of plain Parquet tables
and is committed by writing its manifest::

    output/v00000001-5d1c.../_manifest.json
    output/v00000001-5d1c.../table/part-....parquet

The highest-numbered version with a manifest is current. Concurrent writers are not supported.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession, types as T

from tableprep.functions.columns import select_columns
from tableprep.sources.buckets import BucketSpec
from tableprep.sources.locations import Location, ManagedFolder, PathLike

MAIN_TABLE = "table"

# Retain enough versions for in-flight reads of a recently replaced version to finish.
RECENT_VERSIONS = 10

_MANIFEST = "_manifest.json"
_VERSION_DIGITS = 8


@dataclass(frozen=True)
class Version:
    """A set of tables committed together, with metadata such as reports or job progress.

    ``builds_on`` lists the earlier versions whose tables this version depends on.
    """

    location: Location
    notes: dict[str, Any]
    schemas: dict[str, dict] = field(default_factory=dict)
    builds_on: list[str] = field(default_factory=list)
    bucketing: dict[str, tuple[str, int]] = field(default_factory=dict)

    def write(
        self, df: DataFrame, name: str = MAIN_TABLE, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table to this uncommitted version and read it back."""
        # Parquet needs at least one column, so add a placeholder if all columns were dropped.
        output_df = df if df.columns else df.selectExpr("true AS _row")
        output_df.write.parquet(
            (self.location / name).path, partitionBy=list(partition_by) or None
        )
        self.schemas[name] = df.schema.jsonValue()
        return self.read(name)

    def write_buckets(
        self, df: DataFrame, buckets: BucketSpec, name: str = MAIN_TABLE
    ) -> None:
        """Write a bucketed table. ``df`` must already be partitioned according to ``buckets``."""
        buckets.write(df, self.location / name)
        self.schemas[name], self.bucketing[name] = df.schema.jsonValue(), buckets

    def read(self, name: str = MAIN_TABLE) -> DataFrame:
        """Read a table from this version."""
        schema = self.schema(name)
        df = self.location.spark.read.schema(schema).parquet(
            (self.location / name).path
        )
        return select_columns(df, schema.names)

    def schema(self, name: str = MAIN_TABLE) -> T.StructType:
        """Return a table's schema without reading its data files."""
        return T.StructType.fromJson(self.schemas[name])


class VersionedFolder:
    """A directory containing the versions of one output.

    Jobs that publish frequently can set ``keep`` to retain only that many recent versions and
    their dependencies. Versions written by other runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: PathLike, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("at least the current version must be kept")
        self.location = Location(spark, path)
        self._published: dict[str, ManagedFolder] = {}
        self._needed: deque[list[str]] = deque(maxlen=keep)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for name in self._newest_first():
            version_dir = self.location / name
            if (manifest := version_dir / _MANIFEST).exists():
                return Version(version_dir, **manifest.read_json())
        return None

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.location.path} holds no complete result")
        return version

    @contextmanager
    def publishing(self, **notes: Any) -> Iterator[Version]:
        """Yield a new version for tables and metadata, and commit it when the block succeeds."""
        latest_name = next(self._newest_first(), "v0")
        next_number = int(latest_name[1 : 1 + _VERSION_DIGITS]) + 1
        version_dir = ManagedFolder(
            self.location, f"v{next_number:0{_VERSION_DIGITS}d}"
        )
        version = Version(version_dir, notes)
        try:
            yield version
        except Exception:
            version_dir.remove()
            raise
        manifest = {
            "notes": version.notes,
            "schemas": version.schemas,
            "builds_on": version.builds_on,
            "bucketing": version.bucketing,
        }
        (version_dir / _MANIFEST).write_json(manifest)
        self._published[version_dir.name] = version_dir
        self._needed.append([version_dir.name, *version.builds_on])
        for name in set(self._published).difference(*self._needed):
            self._published.pop(name).remove()

    def publish(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Commit a single table as a new version and read it back."""
        with self.publishing(**notes) as version:
            return version.write(df)

    def _newest_first(self) -> Iterator[str]:
        return self.location.names(f"v{'[0-9]' * _VERSION_DIGITS}-*", descending=True)


def read_result(
    spark: SparkSession, path: PathLike, name: str = MAIN_TABLE
) -> DataFrame:
    """Read a table from the current version in an output directory."""
    return VersionedFolder(spark, path).current().read(name)
