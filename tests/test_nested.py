"""Tests that values in structs and arrays are prepared without changing the nested structure."""

from math import nan

from tableprep.operators.nested import prepare_nested
from tests.support.plans import executed_plan


def test_leaf_fields_are_imputed_stripped_and_scaled_at_any_depth(frame):
    df = frame(
        "t string, cast array<struct<`a.b`: string, fees: array<double>>>, m map<string, string>",
        ("1!", [("x1", [1.0, nan]), None, ("x1", [5.0, 5.0, None])], {"k": None}),
        (None, [], None),
        (None, None, None),
    )
    prepared = prepare_nested(df)
    assert prepared.dtypes == [
        *df.dtypes,
        ("normalized_cast_fees", "array<array<double>>"),
    ]
    expected_cast = [("x", [1.0, 5.0]), ("x", None), ("x", [5.0, 5.0, 5.0])]
    assert prepared.collect() == [
        ("1!", expected_cast, {"k": None}, [[0.0, 1.0], None, [1.0, 1.0, 1.0]]),
        (None, [], None, []),
        (None, None, None, None),
    ]
    assert "Exchange" not in executed_plan(prepared)


def test_null_struct_is_imputed_only_when_fill_value_exists(frame):
    df = frame(
        "known struct<n: int>, unknown struct<n: int>", ((3,), (None,)), (None, None)
    )
    assert prepare_nested(df).collect() == [
        ((3,), (None,), 0.5, None),
        ((3,), None, 0.5, None),
    ]


def test_flat_table_is_unchanged(frame):
    assert prepare_nested(frame("t string", "1!", None)).collect() == [("1!",), (None,)]
