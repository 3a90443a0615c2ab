"""Tests that shards are balanced, have contiguous slots and preserve the source distribution."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tableprep.llm import jobs
from tableprep.llm.sharding import assign_shards, write_shards
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support.compare import collect_sorted_rows, run_sql


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.fixture(scope="module")
def skewed(spark):
    source_expr = "CASE WHEN id < 6000 THEN 'hot' WHEN id < 9000 THEN string(id % 3) END AS source"
    return spark.range(10_007).selectExpr("id AS doc_id", source_expr)


def test_shards_and_slot_ranges_preserve_source_distribution(skewed):
    rows = assign_shards(skewed, 7).collect()
    shards = group_by_shard(rows)
    source_counts = Counter(row.source for row in rows)
    assert list(shards) == list(range(7)) and set(map(len, shards.values())) == {
        1429,
        1430,
    }
    for segment in (
        part for shard in shards.values() for part in (shard, shard[500:600])
    ):
        segment_counts = Counter(row.source for row in segment)
        for source, n in source_counts.items():
            assert abs(segment_counts[source] - len(segment) * n / len(rows)) < 2.5
    hot_ids = [row.doc_id for row in shards[0] if row.source == "hot"]
    assert 2700 < sum(hot_ids) / len(hot_ids) < 3300


def test_assignment_depends_on_seed_but_not_partitioning(skewed):
    baseline = collect_sorted_rows(assign_shards(skewed, 3))
    assert collect_sorted_rows(assign_shards(skewed.repartition(5), 3)) == baseline
    assert collect_sorted_rows(assign_shards(skewed, 3, seed=1)) != baseline


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    sharded_df = assign_shards(odd_documents, 20)
    rows = sharded_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert set(map(len, group_by_shard(rows).values())) == {1}
    assert (
        sorted(sharded_df.columns) == sorted(odd_documents.columns)
        and rows[0]["rank"] == "mine"
    )
    assert assign_shards(no_documents, 2).collect() == []


def test_shard_files_are_sorted_by_slot(skewed, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_shards(assign_shards(skewed, 2), tmp_path / "shards")
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(5003))


def test_manifest_lists_every_document_with_size_and_checksum(spark, data_dir):
    input_dir = data_dir("sf0.001")
    texts = dict(
        run_sql("SELECT doc_id, encode(text) FROM documents", input_dir).fetchall()
    )
    rows = jobs.mixed_shards(spark, input_dir).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert [len(shard) for shard in group_by_shard(rows).values()] == [
        len(texts) // 40
    ] * 40
