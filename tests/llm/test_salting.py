"""Tests that salted joins match unsalted joins and spread skewed keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tableprep.llm.salting import salted_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matches_unsalted_join(frame, how):
    keys = [1] * 200 + [None] * 100 + [404] * 50 + list(range(2, 30))
    left_df = frame("key long, n int", *((key, n // 2) for n, key in enumerate(keys)))
    right_df = frame(
        "key long, name string", (1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d")
    )
    expected = Counter(left_df.join(right_df, "key", how).collect())
    assert Counter(salted_join(left_df, right_df, "key", how).collect()) == expected
    assert salted_join(left_df.limit(0), right_df, "key", how).collect() == []


def test_spreads_skewed_key_across_partitions_without_aqe(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 30)
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    joined_df = salted_join(skewed_df, spark.range(30_000).toDF("key"), "key")
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2000


def test_rejects_join_types_that_would_return_unmatched_replicas(spark):
    with pytest.raises(ValueError, match="inner or left"):
        salted_join(spark.range(1), spark.range(1), "id", "full")
