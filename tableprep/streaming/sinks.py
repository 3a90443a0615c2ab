"""Streaming sinks for append-only tables and versioned summaries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tableprep.functions.columns import select_columns
from tableprep.sources.locations import Location, PathLike
from tableprep.sources.versions import RECENT_VERSIONS, VersionedFolder


def append_rows(
    df: DataFrame,
    output_path: PathLike,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append to ``<output_path>/table`` as Parquet, using Spark's exactly-once file sink."""
    root = Location(df.sparkSession, output_path)
    if not (schema_file := root / "_schema.json").exists():
        schema_file.write_json(df.schema.jsonValue())
    writer = df.writeStream.format("parquet").option("path", (root / "table").path)
    return _start_query(writer.partitionBy(*partition_by), root, interval)


def read_appended(spark: SparkSession, output_path: PathLike) -> DataFrame:
    """Read the rows committed by :func:`append_rows`, ignoring files from failed batches."""
    root = Location(spark, output_path)
    schema = T.StructType.fromJson((root / "_schema.json").read_json())
    return select_columns(
        spark.read.schema(schema).parquet((root / "table").path), schema.names
    )


def for_each_batch(
    df: DataFrame,
    output_path: PathLike,
    interval: str | None,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its ID. A restart may replay the last batch."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(writer, Location(df.sparkSession, output_path), interval)


def summary_folder(spark: SparkSession, output_path: PathLike) -> VersionedFolder:
    """Return the versioned directory where a query publishes its summary after each batch."""
    return VersionedFolder(
        spark, Location(spark, output_path) / "summary", keep=RECENT_VERSIONS
    )


def read_summary(spark: SparkSession, output_path: PathLike) -> DataFrame:
    """Read the summary as of the last committed batch."""
    return summary_folder(spark, output_path).current().read()


def _start_query(
    writer: DataStreamWriter, root: Location, interval: str | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.trigger(**trigger).start(
        checkpointLocation=(root / "checkpoint").path
    )
