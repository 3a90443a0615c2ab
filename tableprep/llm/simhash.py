"""Near-duplicate detection and deduplication of documents using SimHash fingerprints.

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated before
comparison, so a million exact duplicates produce no more edges than a single document. Groups are
joined back to the rows with a lookup join that avoids shuffling the rows of the largest groups.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from tableprep.llm.batches import to_python_values, with_batch_udf_columns
from tableprep.llm.components import connected_components
from tableprep.llm.covering_code import find_near_pairs
from tableprep.llm.expressions import column, sanitized_text
from tableprep.llm.rows import broadcast_if_small, row_key, exclude_rows_by_key
from tableprep.operators.lookup import lookup_join
from tableprep.sources.locations import materialize, staged

SHINGLE_WORDS = 3
DEFAULT_MAX_DISTANCE = 2

_SEED = 42
_SHINGLE_CHUNK_SIZE = 1 << 16


def near_duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Return each document's id, ``fingerprint`` (a long) and ``component_id``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. Each connected component is identified by its smallest document id. See
    :func:`simhash`.

    Null and blank texts have fingerprint zero and form one group. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null. Other columns are not read,
    and empty input gives an empty result.
    """
    members = _members(docs, doc_id, text, shingle_words, max_distance)
    component_id = F.coalesce("leader.id", "key.id").alias("component_id")
    return members.select(F.col("key.id").alias(doc_id), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from :func:`near_duplicate_groups`.

    All columns are preserved. Ties on both id and text are broken arbitrarily.
    """
    members = _members(docs, doc_id, text, shingle_words, max_distance)
    key_counts = members.filter("isnotnull(leader)").groupBy("key", "leader").count()
    duplicate_keys = materialize(key_counts.filter("key != leader OR count > 1"))
    key = row_key(docs, doc_id, text)
    deduplicated = exclude_rows_by_key(docs, key, duplicate_keys)

    # The anti-join also drops any representative whose key is duplicated, so add one copy back.
    keys_to_restore = duplicate_keys.filter("key = leader").select("key")
    if keys_to_restore.isEmpty():
        return deduplicated
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    restored = keyed.join(
        broadcast_if_small(keys_to_restore), "key", "left_semi"
    ).dropDuplicates(["key"])
    return deduplicated.union(restored.select("row.*"))


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a long, by strict bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, i, None) for i in range(shingle_size)), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _simhash_batch(shingle_words: int, texts: pa.Array) -> tuple[list[int]]:
    encoded = to_python_values(texts.cast(pa.large_binary()))
    return ([simhash(text, shingle_words) for text in encoded],)


def _members(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``.

    ``leader`` is the key of the group's representative, or null if the group has only one row.
    """
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")
    keyed = docs.select(
        row_key(docs, doc_id, text).alias("key"), column(text).alias("text")
    )
    hash_batch = partial(_simhash_batch, shingle_words)
    hashed = with_batch_udf_columns(
        keyed, sanitized_text("text"), hash_batch, "fingerprint long"
    )
    fingerprints = materialize(hashed.drop("text"))

    min_key = F.min(F.struct(F.col("key.id").isNull().alias("nameless"), "key")).alias(
        "first"
    )
    fingerprint_counts = fingerprints.groupBy("fingerprint").agg(
        min_key, F.count("*").alias("n")
    )
    with staged(fingerprint_counts) as distinct_fingerprints:
        representatives = _find_group_representatives(
            distinct_fingerprints, max_distance
        )
    return lookup_join(fingerprints, representatives, "fingerprint")


def _find_group_representatives(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each fingerprint in a multi-row group to the group's smallest key, with null ids last."""
    components = connected_components(
        find_near_pairs(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    joined = distinct_fingerprints.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    )
    grouped = joined.withColumn("group", F.coalesce("root", "fingerprint"))
    group_sizes = grouped.groupBy("group").agg(
        F.expr("min(first).key AS leader"), F.sum("n").alias("n")
    )
    with staged(group_sizes.filter("n > 1").drop("n")) as duplicate_groups:
        with_representatives = lookup_join(
            grouped.select("fingerprint", "group"), duplicate_groups, "group"
        )
        return materialize(
            with_representatives.filter("isnotnull(leader)").drop("group")
        )
