"""Tests covering every branch of the recommendation rules."""

import pytest

from tableprep.operators.profile import (
    profile_dates,
    profile_missing,
    profile_numeric,
    profile_text,
)
from tableprep.operators.recommend import (
    recommend_dates,
    recommend_imputation,
    recommend_scaling,
    recommend_text,
    recommend_thresholds,
)
from tests.support.compare import by_column, collect_sorted_rows, collect_column


@pytest.fixture
def gaps(spark):
    null_counts = {"full": 0, "some": 2, "same": 2, "at": 8, "above": 9}
    df = spark.range(10).selectExpr(
        *(f"if(id < {n}, NULL, 1) `{c}`" for c, n in null_counts.items())
    )
    return profile_missing(df)


def test_imputation_advice(gaps):
    advice = recommend_imputation(gaps)
    assert collect_column(advice, "action") == [
        "none",
        "impute",
        "impute",
        "impute",
        "drop",
    ]
    assert all(collect_column(advice, "reason"))


def test_thresholds_include_each_distinct_ratio_and_default_once(gaps):
    thresholds = recommend_thresholds(gaps).drop("reason")
    assert collect_sorted_rows(thresholds) == [
        (0.9, 0, 5, 21),
        (0.8, 1, 4, 12),
        (0.2, 2, 3, 4),
        (0.0, 4, 1, 0),
    ]


def test_scaling_advice(spark):
    df = spark.range(30).selectExpr(
        "id",
        "id AS film_ID",
        "id AS orderkey",
        "id AS paid",
        "int(NULL) AS empty",
        "5 AS constant",
        "id / 29 AS share",
        "if(id = 0, -1000, id) AS outlier",
    )
    actions = by_column(recommend_scaling(profile_numeric(df)), "action")
    assert {c: a for c, a in actions.items() if a != "none"} == {
        "paid": "minmax",
        "outlier": "zscore",
    }


def test_date_advice_is_based_on_values_not_column_names(spark):
    df = spark.range(11).selectExpr(
        "CASE id WHEN 0 THEN '' WHEN 1 THEN NULL ELSE '2020-01-01 12:00' END AS agreed",
        "if(id < 2, 'n/a', '2020-01-01') AS paid_date",
        "'12345' AS zipcode",
        "2020 AS title_year",
        "string(NULL) AS empty",
        "date(NULL) AS seen",
    )
    advice = recommend_dates(profile_dates(df))
    assert by_column(advice, "name_hint", "parse_ratio", "action") == {
        "agreed": (False, 0.9, "extract"),
        "paid_date": (True, 9 / 11, "none"),
        "zipcode": (False, 0.0, "none"),
        "title_year": (True, None, "none"),
        "empty": (False, None, "none"),
        "seen": (False, None, "extract"),
    }
    assert set(collect_column(advice, "duration_available")) == {True}
    single_date_advice = recommend_dates(profile_dates(df.drop("seen")))
    assert set(collect_column(single_date_advice, "duration_available")) == {False}


def test_text_advice(frame):
    df = frame(
        "a string, b string, c string, d string",
        ("1", "x", "1", "x"),
        (None, None, "", ""),
    )
    actions = collect_column(recommend_text(profile_text(df)), "action")
    assert actions == ["both", "drop_nulls", "strip", "none"]
