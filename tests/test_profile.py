"""Tests for exact data profiling."""

from datetime import date
from decimal import Decimal
from math import inf, nan

import pytest

from tableprep.operators.impact import compare_fill_strategies, text_cleaning_impact
from tableprep.operators.profile import (
    column_extremes,
    profile_missing,
    profile_numeric,
    profile_table,
    profile_text,
)
from tests.support.compare import by_column, collect_sorted_rows

METRICS = ("n", "mean", "stddev", "min", "max")


def test_null_and_nan_count_as_missing(frame):
    df = frame(
        "x double, t string, l array<int>",
        *[(1.0, "", []), (nan, "nan", [None]), (None, None, None), (inf, " ", [1])],
    )
    profile = by_column(profile_missing(df), "n_rows", "n_missing", "missing_ratio")
    assert profile == {"x": (4, 2, 0.5), "t": (4, 1, 0.25), "l": (4, 1, 0.25)}


@pytest.mark.parametrize(
    ("missing", "rows", "percent"),
    [
        (4, 6, 66.67),
        (1, 6, 16.67),
        (201, 20_000, 1.01),
        (1, 32, 3.13),
    ],
)
def test_percentages_round_half_up_exactly(spark, missing, rows, percent):
    df = spark.range(rows).selectExpr(f"if(id < {missing}, NULL, 1) AS x")
    assert by_column(profile_missing(df), "missing_pct") == {"x": percent}


def test_empty_table_has_null_ratios(frame):
    assert collect_sorted_rows(profile_missing(frame("x int"))) == [
        ("x", 0, 0, None, None)
    ]


def test_grouped_profile_includes_null_key(frame):
    df = frame("k int, x int", (1, None), (1, 2), (None, None))
    profile = profile_missing(df, by="k")
    assert collect_sorted_rows(profile, "k", "n_rows", "n_missing") == [
        (1, 2, 1),
        (None, 1, 1),
    ]


@pytest.mark.parametrize("copies", [1, 30], ids=["narrow", "wide"])
def test_numeric_profile_of_narrow_and_wide_tables(frame, copies):
    df = frame(
        "age int, huge bigint, constant double, single decimal(3,1), none float",
        (25, 2**62, 0.1, Decimal("1.5"), None),
        (30, 2**62, 0.1, None, nan),
        (35, 2**62, 0.1, None, inf),
        (40, None, -inf, None, None),
        (45, None, nan, None, None),
    )
    repeated = df.selectExpr(
        *(f"{c} AS {c}{i}" for c in df.columns for i in range(copies))
    )
    profile = by_column(profile_numeric(repeated), *METRICS)
    assert len(profile) == 5 * copies
    assert profile["age0"] == pytest.approx((5, 35, 7.905694, 25, 45))
    assert profile["huge0"] == (3, 2.0**62, 0.0, 2.0**62, 2.0**62)
    assert profile["constant0"] == (3, 0.1, 0.0, 0.1, 0.1)
    assert profile["single0"] == (1, 1.5, None, 1.5, 1.5)
    assert profile["none0"] == (0, None, None, None, None)


def test_text_profile_counts_rows_not_characters(frame):
    df = frame("t string", None, "", "ok", "1 2 3!", "n/a")
    assert collect_sorted_rows(profile_text(df)) == [("t", 1, 2)]


def test_profiles_are_empty_without_matching_column_types(frame):
    df = frame("flag boolean", True)
    assert (
        collect_sorted_rows(profile_numeric(df))
        == collect_sorted_rows(profile_text(df))
        == []
    )
    assert (
        collect_sorted_rows(text_cleaning_impact(df))
        == collect_sorted_rows(compare_fill_strategies(df))
        == []
    )
    assert column_extremes(df).columns == []


def test_extremes_preserve_type_and_precision(frame):
    df = frame("id bigint, x float", (2**63 - 1, nan), (2**63 - 2, -inf), (None, 2.5))
    extremes = column_extremes(df)
    assert [dtype for _, dtype in extremes.dtypes] == [
        "bigint",
        "bigint",
        "float",
        "float",
    ]
    assert collect_sorted_rows(extremes) == [(2**63 - 2, 2**63 - 1, -inf, 2.5)]


def test_table_profile_reports_type_specific_metrics(frame):
    df = frame(
        "x int, t string, d date, s struct<a:int>",
        (1, "a1", None, {"a": None}),
        (3, None, date(2020, 1, 1), None),
    )
    assert by_column(profile_table(df), "kind", "n_missing", "mean", "n_non_alpha") == {
        "x": ("numeric", 0, 2.0, None),
        "t": ("text", 1, None, 1),
        "d": ("date", 1, None, None),
        "s": ("nested", 1, None, None),
    }
