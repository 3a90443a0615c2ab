"""Salted join for two large tables when one of them may have skewed join keys."""

from pyspark.sql import DataFrame, functions as F

from tableprep.llm.expressions import column

# A hot key's salt buckets can hash to the same task, so they are smaller than an average partition.
_PARTS_PER_TASK = 8


def salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``left`` to spread them across tasks.

    ``left`` should be materialized. A key is hot if it has more than an eighth of an average
    partition's rows. There are therefore at most eight hot keys per shuffle partition, which bounds
    the size of their broadcast. Only rows of ``right`` that match a hot key are replicated.

    The salt is a hash of the row's content, so a retried task partitions its rows identically.
    Null keys never match.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how!r}")
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_bucket = left.count() // (_PARTS_PER_TASK * n_partitions) + 1
    buckets_per_key = left.groupBy(column(key)).agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("_parts")
    )
    hot_keys = F.broadcast(buckets_per_key.filter(F.col("_parts") > 1))

    n_buckets = F.coalesce("_parts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*map(column, left.columns)), n_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
    salted = (
        left.join(hot_keys, key, "left").withColumn("_salt", row_salt).drop("_parts")
    )
    replicated = (
        right.join(hot_keys, key, "left").withColumn("_salt", all_salts).drop("_parts")
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
