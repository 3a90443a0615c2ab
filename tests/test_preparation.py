"""Tests for guided preparation steps, step ordering and fitted state."""

from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tableprep.functions.scaling import Scaler
from tableprep.plans.guided import (
    auto_dates,
    auto_duration,
    auto_impute,
    auto_scale,
    auto_text,
    prepare,
)
from tableprep.plans.preparation import Preparation
from tableprep.plans.steps import Dates, Duration, Fill, Numbers, Scale, Text
from tableprep.sources.locations import Location
from tableprep.sources.tables import read_table
from tests.support.compare import by_column, collect_sorted_rows, collect_column
from tests.support.faults import stopped_at


@pytest.fixture
def members(frame):
    return frame(
        "member_id int, age int, city string, joined string, fax string",
        (1, 20, "St. Ives", "2020-01-04", None),
        (2, None, "St. Ives", None, None),
        (3, 40, None, "2021-06-07 10:00", None),
    )


def test_steps_follow_advice_by_default(members):
    prepared = prepare(members)
    year_col = "joined_year_extracted"
    assert prepared.table.columns[4:] == [
        year_col,
        "normalized_age",
        f"normalized_{year_col}",
    ]
    assert collect_sorted_rows(prepared.table) == [
        (1, 20, "St Ives", "2020-01-04", 2020, 0.0, 0.0),
        (2, 20, "St Ives", "2020-01-04", 2020, 0.0, 0.0),
        (3, 40, "St Ives", "2021-06-07 10:00", 2021, 1.0, 1.0),
    ]


def test_report_includes_step_advice_and_thresholds(members):
    prepared = prepare(members)
    assert by_column(prepared.advice("fill"), "missing_pct", "action")["age"] == (
        33.33,
        "impute",
    )
    assert collect_column(prepared.thresholds(), "threshold") == [0, 1 / 3, 0.8, 1]
    for expected_text in ("dates step", "Thresholds", "it is named like an identifier"):
        assert expected_text in prepared.report()


def test_each_step_receives_previous_step_output(frame):
    steps = [Fill(strategy="max"), Scale(["x"], "zscore")]
    scaled = prepare(frame("x int", 0, None, 6), steps).table
    assert collect_column(scaled, "normalized_x") == pytest.approx(
        [-4 / 12**0.5, *[2 / 12**0.5] * 2]
    )


def test_explicit_options_override_advice(members):
    assert auto_scale(members, ["member_id"]).table.columns[5:] == [
        "normalized_member_id"
    ]
    assert (
        collect_column(auto_scale(members, method="zscore").table, "normalized_age")[0]
        < 0
    )
    assert auto_dates(members, "weekday").table.first()[5:] == ("weekend",)
    assert auto_dates(members, "day", ["city"]).table.columns[5:] == [
        "city_day_extracted"
    ]
    stripped = auto_text(members, {"city": "strip"}).table
    assert collect_column(stripped, "city") == ["St Ives", "St Ives", None]
    assert auto_impute(members, threshold=0.3).table.columns == ["member_id"]


def test_columns_can_be_excluded_globally_or_per_step(members):
    assert auto_text(members).table.count() == 0
    assert auto_text(members, exclude=["fax", "joined"]).table.count() == 2
    prepared = prepare(
        members, [Fill(), Text(exclude=["city", "joined"])], exclude=["age", "fax"]
    )
    assert collect_sorted_rows(prepared.table)[1] == (
        2,
        None,
        "St. Ives",
        "2020-01-04",
        None,
    )


def test_later_steps_skip_dropped_columns(frame):
    df = frame("x int, t string, d date", (None, None, date(2020, 1, 1)))
    steps = [
        Fill(),
        Dates("day", ["t"]),
        Duration(["t", "d"]),
        Text(["t"]),
        Scale(["x", "t_d_duration"]),
    ]
    assert prepare(df, steps).table.columns == ["d"]


@pytest.mark.parametrize(
    "columns", [["joined"], ["joined", "city", "fax"], ["joined", "left"], "ab"]
)
def test_duration_requires_exactly_two_existing_columns(members, columns):
    with pytest.raises(ValueError, match="exactly two|unknown column"):
        auto_duration(members, columns)


@pytest.mark.parametrize(
    "last",
    [
        Scale(["height"]),
        Scale(["city"]),
        Text(["age"]),
        Dates("day", ["age"]),
        Scale(["member_id"]),
    ],
)
def test_invalid_last_step_is_rejected_before_fitting(members, last):
    with mock.patch.object(Fill, "fit") as mock_fit, pytest.raises(
        ValueError, match="column"
    ):
        prepare(members, [Fill(), last], exclude=["member_id"])
    mock_fit.assert_not_called()


def test_saved_state_applies_to_new_data_without_refitting(
    spark, frame, members, tmp_path
):
    steps = [
        Fill(include_complete=True),
        Dates(),
        Duration(["joined", "city"]),
        Text(["city"]),
        Scale({"age": Scaler("minmax", 0, 2)}),
    ]
    fitted = Preparation.fit(members, steps)
    fitted.save(spark, tmp_path)
    loaded = Preparation.load(spark, tmp_path)
    assert loaded == fitted
    new_df = frame(
        "member_id int, age int, city string, joined string, new int",
        (None, 60, "A1", None, 9),
    )
    assert collect_sorted_rows(loaded.apply(new_df)) == [
        (1, 60, "A", "2020-01-04", 9, 2020, None, 4.0)
    ]


def test_apply_rejects_schema_mismatch(members):
    fitted = Preparation.fit(members, [Fill()])
    with pytest.raises(ValueError, match="'city' must be string but is absent"):
        fitted.apply(members.drop("city"))
    with pytest.raises(ValueError, match="'age' must be int but is bigint"):
        fitted.apply(members.withColumn("age", col("age").cast("bigint")))


def test_interrupted_save_preserves_previous_state(spark, members, tmp_path):
    first, second = (
        Preparation.fit(members, [Fill(strategy=s)]) for s in ("min", "max")
    )
    first.save(spark, tmp_path)
    with stopped_at(Location, "move_to"):
        second.save(spark, tmp_path)
    assert Preparation.load(spark, tmp_path) == first
    second.save(spark, tmp_path)
    assert Preparation.load(spark, tmp_path) == second


def test_numeric_strings_are_imputed_and_scaled_instead_of_stripped(
    spark, data_dir, tmp_path
):
    films = read_table(spark, data_dir("sf0.01"), "films")
    prepare(films, exclude=["film_id"]).preparation.save(spark, tmp_path)
    df = Preparation.load(spark, tmp_path).apply(films)
    likes, scaled = zip(
        *collect_sorted_rows(df, "director_likes", "normalized_director_likes"),
        strict=True,
    )
    assert dict(df.dtypes)["director_likes"] == "bigint" and len(set(likes)) > 100
    assert None not in likes and list(scaled) == sorted(scaled)


def test_numeric_strings_are_not_cast_when_referenced_by_another_step(frame):
    df = frame("day string, n string", ("20240131", '"1,200"'), ("20231201", "many"))
    prepared = prepare(df, [Numbers(), Dates("month", ["day"], formats=["yyyyMMdd"])])
    assert prepared.table.first() == ("20240131", '"1,200"', 1)
    assert collect_column(prepare(df, [Numbers(["n"]), Scale(["n"])]).table, "n") == [
        1200,
        None,
    ]
