"""Tests for column selection, row filtering and previews."""

from math import inf, nan

import pytest
from pyspark.sql.types import StructType

from tableprep.operators.select import (
    conform_to_schema,
    filter_missing,
    filter_non_alpha,
    preview,
    select_numeric,
    select_text,
)
from tests.support.compare import collect_sorted_rows, collect_column


def test_selects_columns_by_type(frame):
    df = frame(
        "a tinyint, b string, c decimal(4,1), d boolean, e bigint, f array<string>, g float, h date"
    )
    assert select_numeric(df).columns == ["a", "c", "e", "g"]
    assert select_text(df).columns == ["b"]


def test_nan_is_missing_but_zero_and_infinity_are_not(frame):
    df = frame("id int, x double", (1, None), (2, nan), (3, 0.0), (4, inf))
    assert collect_column(filter_missing(df, "x"), "id") == [1, 2]


def test_filter_non_alpha_matches_trailing_newline(frame):
    df = frame("t string", None, "", "  ", "Plain words", "end\n", "né", "a b", "4")
    assert collect_column(filter_non_alpha(df, "t"), "t") == ["end\n", "né", "a b", "4"]


def test_preview_numbers_rows_in_order_regardless_of_partitioning(frame):
    df = frame(
        "id int, m map<int,int>", *((i, {i: i}) for i in range(50, 0, -1))
    ).repartition(5)
    preview_df = preview(df, ["m"], rows=3, order_by="id")
    assert [tuple(row) for row in preview_df.collect()] == [
        (1, {1: 1}),
        (2, {2: 2}),
        (3, {3: 3}),
    ]


def test_unordered_preview_limits_and_numbers_rows(frame):
    df = frame("id int", *range(30))
    assert collect_column(preview(df), "row_no") == list(range(1, 21))
    assert preview(df.limit(2)).count() == 2


def test_conform_to_schema_adds_typed_nulls_and_drops_extra_columns(frame):
    schema = StructType.fromDDL("a int, b date")
    result_df = conform_to_schema(
        frame("z int, a int", (9, 1)), schema, {"c": "double"}
    )
    assert result_df.dtypes == [("a", "int"), ("b", "date"), ("c", "double")]
    assert collect_sorted_rows(result_df) == [(1, None, None)]


def test_unknown_columns_and_wrong_types_are_rejected(frame):
    df = frame("x int")
    with pytest.raises(ValueError, match="unknown column 'y'"):
        filter_missing(df, "y")
    with pytest.raises(ValueError, match="must be text"):
        filter_non_alpha(df, "x")
