"""Tests for dropping sparse columns and imputing missing values."""

from math import inf, nan

import pytest

from tableprep.operators.impute import (
    drop_sparse_columns,
    impute_non_numeric,
    impute_numeric,
    impute_table,
    recover_numeric_text,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows, collect_column


@pytest.fixture
def offices(frame):
    return frame(
        "region string, postcode string, rent double",
        ("West", "00710", 3.5),
        (None, None, 28.0),
        ("East", "41200", 7.25),
        (None, "88001", None),
        (None, "41377", 40.0),
        (None, "00710", nan),
    )


def test_drops_sparse_columns_and_imputes_text_with_mode_regardless_of_strategy(
    offices,
):
    imputed = impute_table(offices, threshold=0.5, strategy="min")
    assert imputed.columns == ["postcode", "rent"]
    assert collect_column(imputed, "postcode").count("00710") == 3
    assert collect_column(imputed, "rent") == [3.5, 28.0, 7.25, 3.5, 40.0, 3.5]


def test_defaults_keep_sparser_columns_and_break_ties_by_smallest_value(offices):
    assert collect_column(impute_table(offices), "region") == ["West", *["East"] * 5]


@pytest.mark.parametrize(
    ("strategy", "fill"), [("mode", 3.0), ("min", 1.0), ("max", inf)]
)
def test_numeric_imputation_strategies(frame, strategy, fill):
    df = frame("x double", nan, None, 1.0, 3.0, 3.0, inf)
    assert collect_column(impute_numeric(df, strategy), "x") == [
        fill,
        fill,
        1.0,
        3.0,
        3.0,
        inf,
    ]


def test_keeps_column_with_missing_ratio_equal_to_threshold(frame):
    df = frame("at int, above int", (1, None), *[(None, None)] * 4)
    assert drop_sparse_columns(df).columns == impute_table(df).columns == ["at"]


@pytest.mark.parametrize("strategy", ["mode", "max"])
def test_imputation_preserves_types_and_exact_values(spark, strategy):
    values = [
        "float(0.1)",
        "-128Y",
        "9007199254740993L",
        "12345678901234567890.123456789012345678BD",
        "9999999999999.99BD",
        "0.000000000000001BD",
        "DATE '0001-01-01'",
        "TIMESTAMP_NTZ '2018-11-04 00:30:00.000001'",
        "TIMESTAMP '2018-02-18 02:30:00Z'",
        "TIMESTAMP '1900-01-01 00:00:00Z'",
        "X'00FF'",
        "false",
        "INTERVAL '1 02:03:04.5' DAY TO SECOND",
        "' it\\'s ${here} '",
    ]
    expected = spark.range(2).selectExpr(
        *(f"{value} AS c{i}" for i, value in enumerate(values))
    )
    df = spark.range(2).selectExpr(
        *(f"if(id = 0, {v}, NULL) AS c{i}" for i, v in enumerate(values))
    )
    imputed = impute_table(df, strategy=strategy)
    assert imputed.dtypes == df.dtypes
    assert imputed.exceptAll(expected).count() == 0


def test_nested_columns_can_be_dropped_but_are_not_imputed(frame):
    df = frame("kept array<int>, gone map<int,int>", ([1], None), (None, None))
    assert [tuple(row) for row in impute_table(df).collect()] == [([1],), (None,)]


def test_all_missing_columns_and_empty_tables_are_unchanged(frame):
    assert_same_rows(
        impute_table(frame("x double", None, nan), 1.0).collect(), [[None], [nan]]
    )
    assert impute_table(frame("x int, t string")).columns == ["x", "t"]


def test_numeric_and_non_numeric_columns_can_be_imputed_separately(frame):
    df = frame("x int, t string", (1, ""), (None, None))
    assert collect_sorted_rows(impute_numeric(df)) == [(1, ""), (1, None)]
    assert collect_sorted_rows(impute_non_numeric(df)) == [(1, ""), (None, "")]


def test_imputation_is_idempotent(offices):
    imputed = impute_table(offices)
    assert collect_sorted_rows(impute_table(imputed)) == collect_sorted_rows(imputed)


@pytest.mark.parametrize(
    "choice",
    [
        {"threshold": -0.1},
        {"threshold": 80},
        {"threshold": nan},
        {"threshold": "0.5"},
        {"strategy": "mean"},
    ],
)
def test_rejects_invalid_threshold_or_strategy(offices, choice):
    with pytest.raises(ValueError, match="threshold|strategy"):
        impute_table(offices, **choice)


def test_counts_are_recovered_from_text(frame):
    df = frame(
        "t string", '"1,013" ', "1013", "7", "12k", "-1", "1.5", "9" * 19, "", None
    )
    recovered = recover_numeric_text(df, "t")
    assert collect_column(recovered, "t_number") == [1013, 1013, 7, *[1013] * 6]
    assert collect_column(recovered, "was_filled") == [False] * 3 + [True] * 6
