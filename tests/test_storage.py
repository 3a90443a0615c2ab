"""Tests that stored results stay consistent when a job is interrupted at any point."""

from unittest import mock

import pytest

from tableprep.sources.keyed import KeyedTable
from tableprep.sources.locations import Location, materialize, shared_folder
from tableprep.sources.versions import VersionedFolder, read_result
from tests.support.compare import collect_sorted_rows, collect_column
from tests.support.faults import stopped_at
from tests.support.plans import executed_plan, downstream_operators


def test_new_version_is_published_atomically(spark, frame, tmp_path):
    results = VersionedFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        results.current()
    results.publish(frame("x int", 1))
    with stopped_at(Location, "write_json"):
        results.publish(frame("x int", 2))
    assert collect_sorted_rows(read_result(spark, tmp_path)) == [(1,)]
    results.publish(frame("t string", "a"))
    assert collect_sorted_rows(read_result(spark, tmp_path)) == [("a",)]


def test_retention_only_removes_versions_from_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with VersionedFolder(spark, tmp_path).publishing():
        pass
    current_run = VersionedFolder(spark, tmp_path, keep=2)
    with current_run.publishing() as base_version:
        pass
    for _ in range(4):
        with current_run.publishing() as version:
            version.builds_on.append(base_version.location.name)
    assert sorted(int(path.name[1:9]) for path in tmp_path.glob("v*")) == [1, 2, 5, 6]
    assert (tmp_path / "notes.txt").exists()


def test_materialize_writes_to_checkpoint_dir(spark, frame):
    file, *_ = materialize(frame("x int", 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_local_session_without_checkpoint_dir_reuses_one_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session, checkpoint_dirs = mock.Mock(), []
    local_session.conf.get.return_value = None
    local_session.sparkContext.master = "local[2]"
    local_session.sparkContext.setCheckpointDir = checkpoint_dirs.append
    local_session.sparkContext.getCheckpointDir = lambda: (
        checkpoint_dirs[-1] if checkpoint_dirs else None
    )
    assert shared_folder(local_session).path == shared_folder(local_session).path
    assert checkpoint_dirs == [str(folder) for folder in tmp_path.iterdir()]


def test_keyed_table_retains_all_rows_after_version_cleanup(spark, frame, tmp_path):
    table = KeyedTable(spark, tmp_path, "k", ["version"], max_deliveries=2)
    table.start(frame("k int, version int", (-1, None)))
    for key in range(9):
        table.merge(frame("k int, version int", (key, 1)))
    assert sorted(collect_column(table.read(), "k")) == list(range(-1, 9))
    assert not list(tmp_path.glob("v00000002-*"))


def test_keyed_table_merge_is_idempotent_and_order_independent(spark, frame, tmp_path):
    schema = "k int, version int, t string"
    table = KeyedTable(spark, tmp_path, "k", ["version"], max_deliveries=2)
    table.start(frame(schema, (1, None, "old"), (2, None, "untouched")))
    newer_df = frame(schema, (1, 5, None), (1, 4, "b"), (3, 1, "c"))
    older_df = frame(schema, (1, 2, "late"))
    expected = [(1, 5, None), (2, None, "untouched"), (3, 1, "c")]
    for batch_df in (newer_df, older_df, newer_df):
        table.merge(batch_df)
        assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.look_up(older_df)) == expected[:1]

    table.compact()
    assert collect_sorted_rows(read_result(spark, tmp_path)) == expected
    table.merge(older_df)
    assert collect_sorted_rows(table.read()) == expected
    with pytest.raises(ValueError, match="types differ"):
        table.merge(frame("k bigint, version int, t string"))
    with pytest.raises(Exception, match="must not be null"):
        table.merge(frame(schema, (None, 1, "no key")))


@pytest.fixture
def large_table(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 50)
    table = KeyedTable(spark, tmp_path, "k", ["version"], rows_per_bucket=100)
    table.start(spark.range(1_200).selectExpr("id AS k", "0 AS version"))
    table.merge(spark.range(900, 1_500).selectExpr("id AS k", "1 AS version"))
    return table


def test_read_and_compaction_do_not_shuffle_bucketed_table(
    spark, large_table, tmp_path
):
    operators = downstream_operators(
        executed_plan(large_table.read()), "Bucketed: true"
    )
    assert (
        "Join" in operators and "Exchange" not in operators and "Sort" not in operators
    )
    large_table.compact()
    assert len(read_result(spark, tmp_path).inputFiles()) == 12
    assert collect_sorted_rows(large_table.read()) == [
        (k, int(k >= 900)) for k in range(1_500)
    ]


def test_compaction_increases_bucket_count_as_table_grows(spark, large_table, tmp_path):
    large_table.merge(spark.range(3_200).selectExpr("id AS k", "2 AS version"))
    large_table.compact()
    assert len(read_result(spark, tmp_path).inputFiles()) == 50
    assert collect_sorted_rows(large_table.look_up(spark.range(7, 9).toDF("k"))) == [
        (7, 2),
        (8, 2),
    ]


def test_key_lookup_prunes_other_buckets(frame, large_table, tmp_path):
    keys_df = frame("k int", 1_000)
    (bucket,) = keys_df.selectExpr("pmod(hash(bigint(k)), 12)").first()
    for file in set(tmp_path.rglob("*.parquet")) - set(
        tmp_path.rglob(f"*_{bucket:05d}.*")
    ):
        file.write_text("made unreadable for the test")
    assert collect_sorted_rows(large_table.look_up(keys_df)) == [(1_000, 1)]
