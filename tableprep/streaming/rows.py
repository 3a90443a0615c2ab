"""Streaming queries that append rows to a table. Read their output with ``read_appended``."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.streaming import StreamingQuery

from tableprep.functions.columns import get_fields_by_name
from tableprep.functions.text import ASCII_LETTERS_AND_SPACE
from tableprep.operators.csv_records import DESTINATION, validate_lines
from tableprep.operators.text import clean_and_label_rows
from tableprep.plans.preparation import Preparation
from tableprep.sources.csv import stream_lines
from tableprep.sources.locations import PathLike
from tableprep.streaming.sinks import append_rows
from tableprep.streaming.state import large_state_settings


def start_csv_ingest(
    spark: SparkSession,
    input_path: PathLike,
    schema: T.StructType,
    output_path: PathLike,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream CSV files from a directory and validate each line against the schema.

    Valid rows are appended to ``destination=loaded``. Invalid lines go to
    ``destination=quarantine`` with their file name and rejection reason. Both partitions are
    written in a single commit.
    """
    validated_df = validate_lines(stream_lines(spark, input_path), schema)
    return append_rows(validated_df, output_path, interval, partition_by=[DESTINATION])


def start_preparing(
    df: DataFrame,
    preparation: Preparation,
    key: str,
    output_path: PathLike,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate by key, keeping the first row, then apply a fitted preparation and append.

    Duplicates can arrive arbitrarily late, so there is no watermark and keys are never evicted.
    The state store holds only the keys, is partitioned by key and is disk-backed.
    """
    get_fields_by_name(df.schema, key)
    prepared_df = preparation.apply(_deduplicate_locally(df, key).dropDuplicates([key]))
    with large_state_settings(df.sparkSession):
        return append_rows(prepared_df, output_path, interval)


def start_cleaning(
    df: DataFrame,
    operations: Mapping[str, str],
    output_path: PathLike,
    allowed_chars: str = ASCII_LETTERS_AND_SPACE,
    interval: str | None = None,
) -> StreamingQuery:
    """Append cleaned rows to ``destination=cleaned`` and the rest to ``destination=removed``."""
    labeled_df = clean_and_label_rows(df, operations, DESTINATION, allowed_chars)
    return append_rows(labeled_df, output_path, interval, partition_by=[DESTINATION])


def _deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` shuffles every row first, so a heavily duplicated key would
    otherwise cause skew by sending all of its rows to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)
