"""Paths on any file system that Spark can write to, and scratch space shared by executors."""

import json
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

PathLike = str | os.PathLike[str]

_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.path = os.fspath(path)

    def __fspath__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def first_file(self) -> str | None:
        """Return the glob-escaped path of the first non-empty data file by name, if any."""
        return next(self._data_files(self.path), None)

    def names(self, pattern: str, descending: bool = False) -> Iterator[str]:
        """Yield the names of directory entries that match a glob pattern, in sorted order."""
        matches = self._glob(f"{self.path}/{pattern}")
        for status in reversed(matches) if descending else matches:
            yield status.getPath().getName()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_json(self) -> Any:
        """Load a small JSON file."""
        with closing(self._files.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, content: Any) -> None:
        """Create a small JSON file atomically."""
        temp_file = Location(self.spark, f"{self.path}.{unique_suffix()}")
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(json.dumps(content, indent=1).encode())
        temp_file.move_to(self)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._hadoop_path(pattern)) or []

    def _data_files(self, pattern: str, is_root: bool = True) -> Iterator[str]:
        """Yield non-empty files. Like Spark, skip hidden entries and non-partition directories."""
        for status in self._glob(pattern):
            path = status.getPath()
            escaped = _GLOB_CHARACTER.sub(r"\\\g<0>", path.toString())
            if status.isFile() and status.getLen() > 0:
                yield escaped
            elif status.isDirectory() and (is_root or "=" in path.getName()):
                yield from self._data_files(f"{escaped}/[^._]*", is_root=False)

    def _hadoop_path(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    @cached_property
    def _path(self):
        return self._hadoop_path(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(Location):
    """A uniquely named directory owned by this run. No other location type supports deletion."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{unique_suffix()}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._path, True)


def unique_suffix() -> str:
    """Return a random suffix to prevent name collisions between runs."""
    return uuid.uuid4().hex[:12]


def shared_folder(spark: SparkSession) -> Location:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not configured_dir and not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableprep-"))
    return Location(spark, configured_dir or sc.getCheckpointDir())


def output_folder(spark: SparkSession, path: PathLike | None, prefix: str) -> Location:
    """Return the given output location, defaulting to a new one under the shared directory."""
    return (
        ManagedFolder(shared_folder(spark), prefix)
        if path is None
        else Location(spark, path)
    )


@contextmanager
def scratch_folder(parent: Location) -> Iterator[Location]:
    """Yield a temporary directory that Spark readers ignore, and delete it on exit."""
    scratch_dir = ManagedFolder(parent, "_scratch")
    try:
        yield scratch_dir
    finally:
        scratch_dir.remove()


def materialize(df: DataFrame, target: Location | None = None) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading it back, which survives executor loss."""
    path = output_folder(df.sparkSession, target, "table").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for reuse within the block, and delete its files on exit."""
    with scratch_folder(shared_folder(df.sparkSession)) as scratch_dir:
        yield materialize(df, scratch_dir / "table")
