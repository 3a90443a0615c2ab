"""Tests that streaming results are independent of batching, input order and restarts."""

import os
import random
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tableprep.jobs import expected_sql, streams
from tableprep.operators.csv_records import loaded_rows, quarantined_lines
from tableprep.sources.tables import stream_table
from tableprep.streaming.catalogue import (
    read_catalogue_profile,
    start_catalogue_profile,
)
from tableprep.streaming.profiles import start_column_modes, start_daily_profile
from tableprep.streaming.rows import start_csv_ingest
from tableprep.streaming.sinks import read_appended, read_summary
from tests.support.compare import assert_matches_sql, by_column, collect_sorted_rows

STREAMED_TABLES = {
    "stream_prepare_screenings": "screenings",
    "stream_clean_reviews": "reviews",
    "stream_daily_profile": "screenings",
    "stream_column_modes": "screenings",
    "stream_catalogue_missing": "film_updates",
}


def remove_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ):
        path.unlink()


def split_into_three_batches(table):
    """Split rows randomly, keeping all 2023 reports in the first batch to fit the state on."""
    rng, batches = random.Random(4), [[], [], []]
    for row in table.to_pylist():
        is_historical = "reported_at" in row and row["reported_at"].year < 2024
        batches[0 if is_historical else rng.randrange(3)].append(row)
    return [pa.Table.from_pylist(rows, table.schema) for rows in batches]


@pytest.mark.parametrize(("job", "table"), STREAMED_TABLES.items())
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, data_dir, tmp_path, job, table
):
    dataset_dir = data_dir("hostile")
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    (input_dir / f"{table}.parquet").mkdir(parents=True)
    shutil.copy(f"{dataset_dir}/films.parquet", input_dir)
    for batch_index, batch in enumerate(
        split_into_three_batches(pq.read_table(f"{dataset_dir}/{table}.parquet"))
    ):
        pq.write_table(batch, input_dir / f"{table}.parquet" / f"{batch_index}.parquet")
        if batch_index:
            remove_last_commit(output_dir)
        result_df = getattr(streams, job)(spark, str(input_dir), output=output_dir)
    assert_matches_sql(result_df, expected_sql(job), dataset_dir)


def test_csv_files_are_ingested_as_they_arrive(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    schema = StructType.fromDDL("n int, t string")
    query = start_csv_ingest(
        spark, input_dir, schema, output_dir, interval="100 milliseconds"
    )
    try:
        (tmp_path / "a.csv").write_text("n,t\n1,a\n1,a\nx,b\n")
        (tmp_path / "a.csv").rename(input_dir / "a.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    remove_last_commit(output_dir)
    (input_dir / "b.csv").write_text("N,T\n2,\n3\n")
    os.utime(input_dir / "b.csv", (0, datetime(2020, 1, 1).timestamp()))
    start_csv_ingest(spark, input_dir, schema, output_dir).awaitTermination()

    ingested_df = read_appended(spark, output_dir)
    assert collect_sorted_rows(loaded_rows(ingested_df, schema)) == [
        ("a.csv", 1, "a")
    ] * 2 + [("b.csv", 2, None)]
    assert collect_sorted_rows(quarantined_lines(ingested_df)) == [
        ("a.csv", "x,b", "bad_type", "n"),
        ("b.csv", "3", "bad_shape", None),
    ]


def test_modes_are_published_after_each_batch(spark, tmp_path):
    (tmp_path / "t.parquet").mkdir()
    stream_df = stream_table(spark, str(tmp_path), "t", "x bigint")
    batches = [
        ([5, 5, 9], (3, 5, 2)),
        ([None, 7], (5, 5, 2)),
        ([9, 9], (7, 9, 3)),
        ([5], (8, 5, 3)),
    ]
    for batch_index, (values, expected) in enumerate(batches):
        pq.write_table(
            pa.table({"x": values}), tmp_path / "t.parquet" / f"{batch_index}.parquet"
        )
        start_column_modes(stream_df, ["x"], tmp_path / "output").awaitTermination()
        assert collect_sorted_rows(read_summary(spark, tmp_path / "output")) == [
            expected
        ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_catalogue_profile_includes_version_column_from_base_table(
    spark, frame, tmp_path
):
    (tmp_path / "t.parquet").mkdir()
    base_df = frame("k int, edited int, x int", (1, 5, None))
    updates_df = stream_table(spark, str(tmp_path), "t", base_df.schema)
    start_catalogue_profile(
        base_df, updates_df, "k", ["edited"], tmp_path / "out"
    ).awaitTermination()
    profile_df = read_catalogue_profile(spark, tmp_path / "out")
    assert by_column(profile_df, "n_missing") == {"edited": 0, "x": 1}


def test_output_column_collisions_are_rejected(spark, tmp_path):
    stream_df = stream_table(
        spark, str(tmp_path), "t", "at date, day int, day_count int"
    )
    with pytest.raises(ValueError, match="'day_count'"):
        start_column_modes(stream_df, ["day", "day_count"], tmp_path)
    with pytest.raises(ValueError, match="'day'"):
        start_daily_profile(stream_df, "at", ["day"], tmp_path)
