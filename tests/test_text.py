"""Tests for text cleaning."""

import pytest

from tableprep.functions.text import ANY_LETTERS_DIGITS_AND_SPACE
from tableprep.operators.text import (
    clean_and_label_rows,
    clean_text,
    clean_text_columns,
    drop_null_rows,
    strip_non_alpha,
)
from tests.support.compare import collect_sorted_rows, collect_column


def test_strip_non_alpha_removes_characters_without_replacing_or_trimming(frame):
    df = frame("t string", "Né-e 3\tx\ny", "123", " Ab ", None)
    stripped_df = strip_non_alpha(df, "t")
    assert collect_column(stripped_df, "t") == ["Ne xy", "", " Ab ", None]
    assert collect_sorted_rows(
        strip_non_alpha(stripped_df, "t")
    ) == collect_sorted_rows(stripped_df)


def test_long_strings_are_cleaned_without_truncation(frame):
    df = frame("t string", "\U0001f600中" * 300_000 + "a1" * 100_000 + "z")
    assert collect_column(strip_non_alpha(df, "t"), "t") == ["a" * 100_000 + "z"]


@pytest.mark.parametrize(
    ("keep", "kept"),
    [(ANY_LETTERS_DIGITS_AND_SPACE, "Née ٣コ2"), ("a-z0-9", "ee2"), (r"\-?", "-?")],
)
def test_allowed_characters_are_configurable(frame, keep, kept):
    df = frame("t string", "Né-e ٣ コ2²?�")
    assert collect_column(strip_non_alpha(df, "t", keep), "t") == [kept]


@pytest.mark.parametrize(
    ("operation", "result"),
    [
        ("drop_nulls", ["a1", "", "1"]),
        ("strip", ["a", None, "", ""]),
        ("both", ["a", "", ""]),
    ],
)
def test_clean_text_operations(frame, operation, result):
    cleaned_df = clean_text(frame("t string", "a1", None, "", "1"), "t", operation)
    assert collect_column(cleaned_df, "t") == result


def test_operations_are_applied_per_column(frame):
    df = frame(
        "a string, b string, c string",
        ("1", "x2", None),
        (None, "y", "z"),
        ("z", None, "z"),
    )
    operations = {"a": "drop_nulls", "b": "both", "c": "strip"}
    assert collect_sorted_rows(clean_text_columns(df, operations)) == [("1", "x", None)]


def test_rows_labeled_removed_are_unchanged(frame):
    df = frame("a string, b string", ("x1", "y2"), ("x1", None))
    labeled_df = clean_and_label_rows(df, {"a": "both", "b": "both"}, "fate")
    assert collect_sorted_rows(labeled_df) == [
        ("x", "y", "cleaned"),
        ("x1", None, "removed"),
    ]


def test_drop_null_rows_supports_non_string_columns(frame):
    assert collect_sorted_rows(drop_null_rows(frame("x int", 0, None), "x")) == [(0,)]


def test_unknown_operations_and_empty_character_sets_are_rejected(frame):
    with pytest.raises(ValueError, match="text operation"):
        clean_text(frame("t string"), "t", "3")
    with pytest.raises(ValueError, match="kept characters"):
        strip_non_alpha(frame("t string"), "t", keep="")
