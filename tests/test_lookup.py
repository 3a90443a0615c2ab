"""Tests for lookup joins on skewed keys and for per-group operators."""

from collections import Counter
from math import nan

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tableprep.operators.grouped import impute_by_group, scale_by_group
from tableprep.operators.lookup import lookup_join, size_in_memory
from tests.support.compare import assert_same_rows, collect_sorted_rows

parametrize_broadcast_bytes = pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 0], ids=["broadcast", "too large"]
)


@pytest.fixture
def rows(frame):
    keys = [7] * 60 + [None] * 30 + [99] * 20 + list(range(10))
    return frame("k bigint, x int", *((key, i % 3) for i, key in enumerate(keys)))


@pytest.fixture
def names(frame):
    return frame(
        "k bigint, name string", (None, "nobody"), *((k, f"n{k}") for k in range(8))
    )


@parametrize_broadcast_bytes
@pytest.mark.parametrize("match_null", [False, True])
@pytest.mark.parametrize("hot_keys", [1, 3])
def test_lookup_join_matches_left_join(
    rows, names, match_null, broadcast_bytes, hot_keys
):
    name_by_key = {
        k: name for k, name in names.collect() if match_null or k is not None
    }
    joined = lookup_join(rows, names, "k", match_null, broadcast_bytes, hot_keys)
    assert joined.columns == ["k", "x", "name"]
    assert_same_rows(
        joined.collect(), [(k, x, name_by_key.get(k)) for k, x in rows.collect()]
    )


def test_hot_key_stays_distributed_across_partitions(spark, names, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    skewed = spark.range(0, 9_000, 1, 9).selectExpr("if(id % 3 = 0, 7, id) AS k")
    joined = lookup_join(skewed, names, "k", broadcast_bytes=0, hot_keys=2)
    joined_rows = joined.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in joined_rows if row.k == 7).values()) < 400


def test_size_is_measured_uncompressed(frame):
    assert (
        size_in_memory(
            frame("t string, l array<string>", *[("x" * 1_000, ["y" * 1_000])] * 50)
        )
        > 100_000
    )
    assert size_in_memory(frame("t string")) == 0


@parametrize_broadcast_bytes
def test_imputes_per_group_with_global_fallback(frame, broadcast_bytes):
    df = frame(
        "k int, x double",
        *[
            (1, 5.0),
            (1, 4.0),
            (1, nan),
            (2, None),
            (None, None),
            (None, 8.0),
            (3, 9.0),
            (3, 9.0),
        ],
    )
    imputed = impute_by_group(df, "k", ["x"], broadcast_bytes)
    assert collect_sorted_rows(imputed) == [
        (1, 4.0),
        (1, 4.0),
        (1, 5.0),
        (2, 9.0),
        (3, 9.0),
        (3, 9.0),
        (None, 8.0),
        (None, 9.0),
    ]


@parametrize_broadcast_bytes
def test_groups_are_scaled_independently(frame, broadcast_bytes):
    df = frame(
        "k int, x int",
        (1, 10),
        (1, 20),
        (1, 30),
        (2, 7),
        (2, None),
        (None, 1),
        (None, 3),
    )
    scaled = scale_by_group(
        df.withColumn("y", col("x")),
        "k",
        {"x": "zscore", "y": "minmax"},
        broadcast_bytes,
    )
    sqrt_half = 0.5**0.5
    assert_same_rows(
        scaled.drop("x", "y").collect(),
        [(1, -1.0, 0.0), (1, 0.0, 0.5), (1, 1.0, 1.0), (2, 0.0, 0.5), (2, None, None)]
        + [(None, -sqrt_half, 0.0), (None, sqrt_half, 1.0)],
    )


@parametrize_broadcast_bytes
def test_group_scaling_preserves_precision_of_large_integers(frame, broadcast_bytes):
    offsets = {1: 2**63 - 3, 2: 10, None: -(2**63)}
    rows = (
        (k, offset + n, offset + n) for k, offset in offsets.items() for n in range(3)
    )
    df = frame("k int, x long, y long", *rows, (3, None, None))
    scaled = scale_by_group(df, "k", {"x": "zscore", "y": "minmax"}, broadcast_bytes)
    expected = [(k, n - 1.0, n / 2) for k in offsets for n in range(3)]
    assert_same_rows(scaled.drop("x", "y").collect(), [*expected, (3, None, None)])


def test_oversized_hot_key_row_falls_back_to_shuffle_join(rows, frame):
    lookup_df = frame("k bigint, name string", (7, "short"), (99, "x" * 5_000))
    joined = lookup_join(rows, lookup_df, "k", broadcast_bytes=0, hot_bytes=1_000)
    assert_same_rows(joined.collect(), rows.join(lookup_df, "k", "left").collect())
    broadcast_df = rows.sparkSession.read.parquet(*joined.inputFiles())
    assert collect_sorted_rows(broadcast_df) == [(7, "short"), (None, None)]
