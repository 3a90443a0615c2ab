"""Tests for exact mode computation."""

import random
import statistics
from math import nan

import pytest

from tableprep.operators.modes import LONG_TEXT_BYTES, column_modes, fit_modes
from tests.support.compare import collect_sorted_rows

LONG_TEXT = "x" * (LONG_TEXT_BYTES + 1)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_ties_resolve_to_smallest_value_regardless_of_partitioning(frame, partitions):
    df = frame("x int", 5, 5, 9, 1, 1, None, None, None).repartition(partitions)
    assert collect_sorted_rows(column_modes(df)) == [(1,)]


def test_tie_breaking_uses_native_type_ordering(frame):
    df = frame(
        "n int, t string, b boolean, x double, none date",
        (10, "\U0001f600", True, nan, None),
        (9, "￮", False, nan, None),
        (None, None, None, 2.5, None),
    )
    modes = column_modes(df)
    assert modes.dtypes == df.dtypes
    assert collect_sorted_rows(modes) == [(9, "￮", False, 2.5, None)]


def test_wide_table_modes_match_python_reference(frame):
    rng = random.Random(3)
    rows = [tuple(rng.choice([None, *range(6)]) for _ in range(150)) for _ in range(40)]
    df = frame(
        ", ".join(f"c{i} {('int', 'smallint')[i % 2]}" for i in range(150)), *rows
    )
    expected = {
        f"c{i}": str(min(statistics.multimode(x for x in column if x is not None)))
        for i, column in enumerate(zip(*rows, strict=True))
    }
    assert fit_modes(df, df.columns) == expected


@pytest.mark.parametrize(
    ("values", "mode"),
    [
        (["z", "z", LONG_TEXT + "a", LONG_TEXT + "b"], "z"),
        (["a", LONG_TEXT + "b", LONG_TEXT + "b", LONG_TEXT + "a"], LONG_TEXT + "b"),
        (["z", LONG_TEXT + "b", LONG_TEXT + "a"], LONG_TEXT + "a"),
        (["a", LONG_TEXT], "a"),
        ([LONG_TEXT, None], LONG_TEXT),
        (
            ["z", *(LONG_TEXT + suffix for suffix in "dcbae")] * 2 + [LONG_TEXT],
            LONG_TEXT + "a",
        ),
    ],
    ids=[
        "short wins",
        "long wins",
        "tie to long",
        "tie to short",
        "only long",
        "repeated ties",
    ],
)
def test_long_strings_are_compared_without_truncation(frame, values, mode):
    assert fit_modes(frame("t string", *values), ["t"]) == {"t": mode}


def test_hash_collisions_do_not_merge_distinct_strings(frame, monkeypatch):
    monkeypatch.setattr(
        "tableprep.operators.modes._hash", lambda name: f"length({name})"
    )
    df = frame(
        "t string",
        LONG_TEXT + "a",
        LONG_TEXT + "b",
        LONG_TEXT + "c",
        LONG_TEXT + "zz",
        LONG_TEXT + "zz",
    )
    assert fit_modes(df, ["t"]) == {"t": LONG_TEXT + "zz"}


def test_strings_are_compared_exactly_regardless_of_collation(frame):
    df = frame("t string", "a", "A", "b", "b").selectExpr("t COLLATE UTF8_LCASE AS t")
    assert fit_modes(df, ["t"]) == {"t": "b"}


def test_weights_are_treated_as_row_counts(frame):
    df = frame("x int, w bigint", (1, 1), (1, 1), (2, 3))
    assert fit_modes(df, ["x"], weight="w") == {"x": "2"}


def test_modes_per_group(frame):
    df = frame(
        "k int, x int, t string",
        (1, 2, None),
        (1, 2, "b"),
        (1, 1, "a"),
        (None, 7, None),
    )
    assert collect_sorted_rows(column_modes(df, by="k")) == [
        (1, 2, "a"),
        (None, 7, None),
    ]
