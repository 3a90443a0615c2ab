"""Tests for identifier quoting and literal escaping in generated SQL."""

from math import inf, nan

import pytest

from tableprep.functions.sql import literal, texts
from tableprep.plans.guided import prepare
from tests.support.compare import assert_same_rows, collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    "plain",
    "it's",
    "a\\",
    "\\n",
    '"',
    "${spark.app.name}",
    "\x00",
    "\U0001f600",
]


@pytest.mark.parametrize("raw_literals", [False, True])
def test_string_literals_round_trip(spark, setting, raw_literals):
    setting("spark.sql.parser.escapedStringLiterals", raw_literals)
    assert (
        spark.range(1).selectExpr(texts(EDGE_CASE_TEXTS)).first()[0] == EDGE_CASE_TEXTS
    )


def test_numeric_literals_preserve_precision(spark):
    numbers = [0.1, -1e-300, 1.7976931348623157e308, inf, -inf, nan, -(2**63), None]
    assert_same_rows(
        spark.range(1).selectExpr(*map(literal, numbers)).collect(), [numbers]
    )


def test_prepare_handles_special_characters_in_column_names(frame):
    df = frame(
        "a int, b string, c string",
        (1, "x1", "2020-01-02"),
        (None, None, None),
        (5, "y", None),
    )
    prepared_df = prepare(df.toDF("a.b", "it's `odd`", "select *")).table
    assert prepared_df.columns[3:] == ["select *_year_extracted", "normalized_a.b"]
    assert collect_sorted_rows(prepared_df) == [
        (1, "x", "2020-01-02", 2020, 0.0)
    ] * 2 + [(5, "y", "2020-01-02", 2020, 1.0)]
