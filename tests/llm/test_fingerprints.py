"""Tests that the peeling decoder recovers the exact paragraph diff between two versions."""

import random
import re

import pytest
import xxhash
from pyspark.sql.functions import col

from tableprep.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
    fingerprint_documents,
)
from tests.support.compare import collect_column
from tests.support.plans import executed_plan


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def digests(text):
    paragraphs = {line.strip() for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(p.encode(), 42), signed=True)
        for p in paragraphs
    }


def assert_matches_set_difference(diff, old, new):
    before, after = digests(old), digests(new)
    assert (diff.removed, diff.added) == (
        sorted(before - after),
        sorted(after - before),
    )
    jaccard = len(before & after) / len(before | after) if before | after else 1
    assert diff.decoded and diff.likeness == pytest.approx(jaccard)


def test_recovers_diffs_of_any_size_by_retrying_with_wider_fingerprints(frame):
    rng = random.Random(5)
    sizes = [rng.randrange(limit) for limit in (4, 30, 300) for _ in range(40)]
    pairs = [
        tuple(make_paragraphs(rng.choices(range(2 * n + 1), k=n)) for _ in "ab")
        for n in sizes
    ]
    pairs += [(None, None), (None, "a"), ("", " \n"), (" a\r\n\r\nb\na", "b\na")] * 2
    pairs.append((make_paragraphs(range(5_000)), make_paragraphs(range(2_000, 7_000))))
    rows = compare_versions(
        frame("old string, new string", *pairs), "old", "new"
    ).collect()
    for old, new, diff in rows:
        assert_matches_set_difference(diff, old, new)
    assert len(rows) == len(pairs) and {16, 64, 256} <= {
        row.difference.width for row in rows
    }


def test_compact_stored_fingerprints_recover_small_diffs_in_long_text(frame):
    old = make_paragraphs(range(20_000))
    versions = [
        make_paragraphs([-1, *range(3, 20_000)]),
        make_paragraphs(range(19_000)),
    ]
    fingerprints_df = frame(
        "old string, new string", *((old, new) for new in versions)
    ).select(fingerprint(col("old")).alias("old"), fingerprint(col("new")).alias("new"))
    mismatched = [("16", "64"), (None, "16")]
    fingerprints_df = frame(
        "old string, new string", *map(tuple, fingerprints_df.collect()), *mismatched
    )
    small_diff, large_diff, width_mismatch_diff, null_input_diff = collect_column(
        fingerprints_df.select(
            compare_fingerprints(col("old"), col("new")).alias("found")
        ),
        "found",
    )
    assert_matches_set_difference(small_diff, old, versions[0])
    assert (
        not large_diff.decoded
        and large_diff.likeness is width_mismatch_diff is null_input_diff is None
    )
    assert len(fingerprints_df.first().old) < 2500


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    fingerprints = collect_column(fingerprint_documents(odd_documents), "fingerprint")
    assert (
        fingerprints[:3] == ["16"] * 3
        and fingerprints[4] == fingerprints[5] == fingerprints[6]
    )
    assert len(set(fingerprints)) == len(fingerprints) - 4
    assert fingerprint_documents(no_documents).collect() == []


def test_comparison_plan_has_no_python_udf_or_shuffle(spark):
    pairs_df = spark.range(3).selectExpr("string(id) AS old", "'1' AS new")
    plan = executed_plan(compare_versions(pairs_df, "old", "new"))
    assert not re.search("Python|Arrow|Exchange", plan)
