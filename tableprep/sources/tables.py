"""Read tables from a data directory, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.streaming import DataStreamReader


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | str,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Read a table as a stream, processing existing files first and then any new ones."""
    # Streaming sources need a directory or glob. Braces make a glob that also matches a file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        file_stream_reader(spark, max_files_per_trigger).schema(schema).parquet(pattern)
    )


def file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int
) -> DataStreamReader:
    """Return a reader that accepts files of any age. By default Spark skips any over a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
    )
