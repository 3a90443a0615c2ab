"""Tests that jobs with persisted output can be interrupted and rerun."""

import math
import re
import statistics
from datetime import date
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tableprep.jobs import expected_sql, loading, preparing, profiling, streams
from tableprep.jobs.schemas import FILM_VERSION_ORDER
from tableprep.plans.incremental import update_numeric_profile
from tableprep.plans.steps import Fill, Scale, Text
from tableprep.plans.stored import prepare_and_save, prepare_by_month, prepare_csv
from tableprep.plans.upsert import upsert_prepared
from tableprep.sources.csv import CsvTable
from tableprep.sources.keyed import KeyedTable
from tableprep.sources.locations import Location
from tableprep.sources.monthly import (
    month_range_filter,
    list_month_partitions,
    write_month_partitions,
)
from tableprep.sources.tables import read_table
from tableprep.sources.versions import Version, VersionedFolder, read_result
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    collect_column,
)
from tests.support.faults import stopped_at
from tests.support.plans import executed_plan


def test_csv_job_rerun_after_failure_leaves_one_complete_version(
    spark, data_dir, tmp_path
):
    input_dir = data_dir("sf0.001")
    with stopped_at(Version, "write", after=True):
        preparing.prepare_film_csv(spark, input_dir, output=tmp_path)
    result_df = preparing.prepare_film_csv(spark, input_dir, output=tmp_path)
    assert_matches_sql(result_df, expected_sql("prepare_film_csv"), input_dir)

    (version_dir,) = tmp_path.glob("v*")
    assert "alt_title" not in spark.read.parquet(str(version_dir / "table")).columns
    previews = VersionedFolder(spark, tmp_path).current().notes["previews"]
    assert [p["title"] for p in previews] == [
        "input",
        "after fill",
        "after dates",
        "after text",
        "after scale",
    ]


def test_csv_job_rejects_unknown_columns_before_writing(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n1\n")
    with (
        mock.patch.object(CsvTable, "staged") as mock_staged,
        pytest.raises(ValueError, match="unknown column 'y'"),
    ):
        prepare_csv(spark, tmp_path / "a.csv", tmp_path / "out", [Fill(), Scale(["y"])])
    mock_staged.assert_not_called()
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("months_per_pass", [12, 2])
def test_monthly_job_resumes_with_same_fitted_state(
    spark, frame, tmp_path, months_per_pass
):
    days = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 3, 1), None]
    df = frame("day date, x int", *zip(days, [5, 7, None, None], strict=True))
    options = {
        "steps": [Fill(strategy="min")],
        "exclude": ["day"],
        "months_per_pass": months_per_pass,
    }
    with stopped_at(Location, "move_to", call=3):
        prepare_by_month(df, tmp_path, "day", **options)
    assert list_month_partitions(spark, tmp_path / "table") == ["2024-01-01"]

    # A lower minimum would change the fill value if the job refitted.
    extended_df = df.union(frame("day date, x int", (date(2024, 4, 1), 1)))
    expected = [
        (days[0], 5),
        (days[1], 7),
        (days[2], 5),
        (date(2024, 4, 1), 1),
        (None, 5),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                prepare_by_month(extended_df, tmp_path, "day", **options).table
            )
            == expected
        )
    with pytest.raises(ValueError, match="another number of rows"):
        prepare_by_month(extended_df.union(df.limit(1)), tmp_path, "day", **options)
    with pytest.raises(ValueError, match="other choices"):
        prepare_by_month(extended_df, tmp_path, "day", [Fill()])


def test_replaying_change_log_reproduces_prepared_table(spark, frame, tmp_path):
    df = frame(
        "id int, x double, t string, fax int",
        (1, 2.5, "a1", None),
        (2, math.nan, None, None),
        (3, 4.0, "b", None),
    )
    prepared = prepare_and_save(df, tmp_path, [Fill(), Text()], audit_key="id")
    assert collect_sorted_rows(read_result(spark, tmp_path, "dropped_columns")) == [
        ("fax",)
    ]

    rows_by_id = {row.id: row.asDict() for row in df.drop("fax").collect()}
    changes = read_result(spark, tmp_path, "changes").orderBy("step").collect()
    for change in changes:
        rows_by_id[change.id][change.column_name] = change.new_text or change.new_number
    assert len(changes) == 4
    assert_same_rows(
        (row.values() for row in rows_by_id.values()), prepared.table.collect()
    )


def test_upsert_resumes_after_failure_and_is_idempotent(spark, data_dir, tmp_path):
    input_dir = data_dir("sf0.001")
    with stopped_at(Location, "write_json", call=4):
        preparing.upsert_prepared_films(spark, input_dir, output=tmp_path)
    partial_df = KeyedTable(
        spark, tmp_path / "table", "film_id", FILM_VERSION_ORDER
    ).read()
    assert partial_df.count() == partial_df.select("film_id").distinct().count() >= 200

    resumed_df = preparing.upsert_prepared_films(spark, input_dir, output=tmp_path)
    assert_matches_sql(resumed_df, expected_sql("upsert_prepared_films"), input_dir)
    files = set(tmp_path.rglob("*"))
    preparing.upsert_prepared_films(spark, input_dir, output=tmp_path)
    assert set(tmp_path.rglob("*")) == files


def test_incremental_upsert_merges_new_updates_and_ignores_stale_versions(
    frame, tmp_path
):
    def upsert(*updates):
        updates_df = frame("k int, x int, version int, at int", *updates)
        base_df = frame("k int, x int", (1, 5))
        steps = [Fill(include_complete=True)]
        return collect_sorted_rows(
            upsert_prepared(
                base_df, updates_df, tmp_path, steps, "k", ["version"], "at"
            )
        )

    assert upsert((1, 6, 2, 10)) == [(1, 6, 2)]
    assert upsert((1, 6, 2, 10), (1, 7, 1, 11), (2, None, 1, 11)) == [
        (1, 6, 2),
        (2, 5, 1),
    ]
    rows_after_late_update = upsert((1, 6, 2, 10), (1, 7, 1, 11), (2, 8, 2, 11))
    assert rows_after_late_update == [(1, 6, 2), (2, 8, 2)]
    with pytest.raises(ValueError, match="fit no delivery"):
        upsert((3, 1, 1, None))


def test_upsert_does_not_transform_version_columns(frame, tmp_path):
    base_df = frame("k int, t string, revision string", (1, "old", "r1"))
    updates_df = frame(
        "k int, t string, revision string, at int", (1, "c", "r3", 1), (1, "b", "r2", 2)
    )
    result_df = upsert_prepared(
        base_df, updates_df, tmp_path, [Text()], "k", ["revision"], "at"
    )
    assert collect_sorted_rows(result_df) == [(1, "c", "r3")]


def test_rows_are_partitioned_by_month_even_if_time_column_is_dropped(
    spark, frame, tmp_path
):
    df = frame("day date, x int", (date(2024, 1, 5), 1), (None, 2))
    assert prepare_by_month(df, tmp_path, "day", [Fill(0.4)]).table.columns == ["x"]
    assert len(list_month_partitions(spark, tmp_path / "table")) == 2


def test_incremental_profile_processes_each_month_exactly_once(spark, frame, tmp_path):
    batches_dir = tmp_path / "batches"
    state_dir = tmp_path / "store"
    values_by_month = {3: [1e9 + 3, 1e9 + 5], 1: [1e9 + 1, None], 2: [math.nan]}

    def write_month(month):
        rows = ((date(2024, month, 9), x) for x in values_by_month[month])
        write_month_partitions(frame("day date, x double", *rows), "day", batches_dir)

    write_month(3)
    update_numeric_profile(spark, batches_dir, state_dir, ["x"])
    write_month(1)
    write_month(2)
    for file in (batches_dir / "month=2024-03-01").glob("*.parquet"):
        file.write_text("made unreadable for the test")
    with stopped_at(Location, "write_json"):
        update_numeric_profile(spark, batches_dir, state_dir, ["x"])
    for _ in range(2):
        profile_df = update_numeric_profile(spark, batches_dir, state_dir, ["x"])
        assert collect_sorted_rows(profile_df, "n_rows", "n", "mean", "stddev") == [
            (2, 1, 1e9 + 1, None),
            (3, 1, 1e9 + 1, None),
            (5, 3, 1e9 + 3, 2.0),
        ]


def test_incremental_profile_stays_accurate_with_extreme_values(spark, frame, tmp_path):
    monthly_values = [[1.0, 3.0], [1e200, 5.0], [1e308, 1e308, 2.0]]
    rows = (
        (date(2024, month, 9), x)
        for month, values in enumerate(monthly_values, 1)
        for x in values
    )
    write_month_partitions(
        frame("day date, x double", *rows), "day", tmp_path / "batches"
    )
    profile_df = update_numeric_profile(
        spark, tmp_path / "batches", tmp_path / "store", ["x"]
    )
    cumulative_values = []
    for values, (_, *actual) in zip(
        monthly_values,
        collect_sorted_rows(profile_df, "n", "mean", "stddev"),
        strict=True,
    ):
        cumulative_values += values
        assert actual == pytest.approx(
            [statistics.mean(cumulative_values), statistics.stdev(cumulative_values)]
        )


def test_profile_rerun_replaces_previous_report(spark, data_dir, tmp_path):
    profiling.profile_all_tables(spark, data_dir("sf0.001"), output=tmp_path)
    profiling.profile_all_tables(spark, data_dir("empty"), output=tmp_path)
    assert set(collect_column(read_result(spark, tmp_path), "n_rows")) == {0}


def archive_files(archive_dir, **film_ids_by_file):
    lines = [
        {"file_name": file_name, "line_no": line_no, "line_text": f"{value}{',' * 17}"}
        for file_name, ids in film_ids_by_file.items()
        for line_no, value in enumerate(["film_id", *ids], start=1)
    ]
    pq.write_table(pa.Table.from_pylist(lines), archive_dir / "film_csv_lines.parquet")
    return str(archive_dir)


@pytest.mark.parametrize(
    "job", [loading.read_csv, loading.read_csv_validated, preparing.prepare_film_csv]
)
def test_rerun_reads_current_archive_contents(spark, tmp_path, job):
    original_archive = archive_files(tmp_path, grows=[1], changes=[2], vanishes=[3])
    assert job(spark, original_archive, output=tmp_path / "out").count() == 3
    updated_archive = archive_files(tmp_path, grows=[1, 4, 5], changes=[6])
    rerun_rows = collect_sorted_rows(
        job(spark, updated_archive, output=tmp_path / "out")
    )
    assert len(rerun_rows) == 4 and rerun_rows == collect_sorted_rows(
        job(spark, updated_archive)
    )


def test_csv_stream_rejects_file_modified_after_ingestion(spark, tmp_path):
    streams.stream_csv_ingest(
        spark, archive_files(tmp_path, a=[1]), output=tmp_path / "out"
    )
    with pytest.raises(ValueError, match="'a' has changed"):
        streams.stream_csv_ingest(
            spark, archive_files(tmp_path, a=[2]), output=tmp_path / "out"
        )


def test_profile_job_adds_new_months_without_rereading_processed_months(
    spark, data_dir, tmp_path
):
    input_dir = data_dir("sf0.001")
    output_dir = tmp_path / "out"
    first_year_df = read_table(spark, input_dir, "screenings").filter(
        "year(reported_at) = 2023"
    )
    first_year_df.write.parquet(str(tmp_path / "screenings.parquet"))
    profiling.incremental_numeric_profile(spark, str(tmp_path), output=output_dir)
    for file in (output_dir / "batches").rglob("*.parquet"):
        file.write_text("made unreadable for the test")
    profile_df = profiling.incremental_numeric_profile(
        spark, input_dir, output=output_dir
    )
    assert_matches_sql(
        profile_df, expected_sql("incremental_numeric_profile"), input_dir
    )


@pytest.mark.parametrize("negation", ["", "NOT"])
def test_month_range_filter_is_pushed_down(spark, data_dir, setting, negation):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    screenings_df = read_table(spark, data_dir("sf0.001"), "screenings")
    condition = month_range_filter(
        screenings_df, "reported_at", ["2024-01-01", "2023-12-01", "2024-05-01"]
    )
    pushed_filters = executed_plan(
        screenings_df.filter(f"{negation} {condition}")
    ).partition("PushedFilters")[2]
    bounds = re.findall(r"\(reported_at,(\d+-\d+)", pushed_filters)
    assert bounds == ["2023-12", "2024-02", "2024-05", "2024-06"]


def test_interrupted_write_keeps_completed_partitions_by_default(
    spark, data_dir, tmp_path
):
    input_dir = data_dir("sf0.001")
    with stopped_at(DataFrameWriter, "parquet", call=3, after=True):
        preparing.prepare_screenings(spark, input_dir, output=tmp_path)
    assert len(list_month_partitions(spark, tmp_path / "table")) == 12
    resumed_df = preparing.prepare_screenings(spark, input_dir, output=tmp_path)
    assert_matches_sql(resumed_df, expected_sql("prepare_screenings"), input_dir)
