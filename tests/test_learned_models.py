"""Tests for model-based imputation and column advice, including accuracy on held-out rows."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tableprep.jobs import learning
from tableprep.models.category_fill import CategoryFill
from tableprep.models.chained_fill import ChainedFill
from tableprep.models.column_advice import STEPS, ColumnAdviser, describe_columns
from tableprep.models.numeric_fill import NumericFill
from tableprep.sources.tables import read_table
from tests.support.compare import (
    by_column,
    collect_sorted_rows,
    run_sql,
    collect_column,
)
from tests.support.plans import executed_plan

parametrize_edge_case_tables = pytest.mark.parametrize(
    "tables", ["hostile", "empty", "null"]
)


def test_numeric_fill_outperforms_constant_baseline(spark, data_dir):
    data_path = data_dir("sf0.01")
    ((baseline,),) = run_sql(
        "SELECT avg(ln(1 + gross)) FROM films", data_path
    ).fetchall()
    rows = learning.learned_numeric_fill(spark, data_path).collect()
    labeled = [row for row in rows if row.gross is not None]
    actual, predicted = np.log1p(
        [(row.gross, row.predicted_gross) for row in labeled]
    ).T
    assert np.abs(actual - predicted).mean() < 0.6 * np.abs(actual - baseline).mean()


@parametrize_edge_case_tables
def test_numeric_fill_handles_edge_case_tables(spark, data_dir, tables):
    rows = learning.learned_numeric_fill(spark, data_dir(tables)).collect()
    assert len(rows) == read_table(spark, data_dir(tables), "film_updates").count()
    for _, gross, predicted, filled in rows:
        if tables == "null":
            assert predicted is None and filled is None
        else:
            assert 0 <= predicted < math.inf
            assert filled == (math.floor(predicted + 0.5) if gross is None else gross)


def test_numeric_prediction_ignores_target_column(frame):
    model = NumericFill.fit(
        frame("x int, y bigint", *((i, 10 * i) for i in range(1, 99)), (5, -1)), "y"
    )
    predictions = collect_column(
        model.apply(frame("x int, y bigint", (50, None), (50, 1))), "predicted_y"
    )
    assert predictions[0] == predictions[1] == pytest.approx(500, rel=0.1)


def test_single_training_row_gives_constant_prediction(frame):
    model = NumericFill.fit(frame("x int, y bigint", (1, 7)), "y")
    assert collect_column(
        model.apply(frame("x int, y bigint", (None, None))), "filled_y"
    ) == [7]


def test_category_fill_outperforms_mode_baseline(spark, data_dir):
    rows = learning.learned_category_fill(spark, data_dir("sf0.01")).collect()
    labeled = [row for row in rows if row.projection is not None]
    n_errors = sum(row.predicted_projection != row.projection for row in labeled)
    assert n_errors < 0.5 * sum(row.projection != "Standard" for row in labeled)


def test_category_fill_outperforms_mode_baseline_with_500_training_rows(
    spark, data_dir
):
    labeled = read_table(spark, data_dir("sf0.01"), "screenings").dropna(
        subset="projection"
    )
    model = CategoryFill.fit(
        labeled.orderBy("screening_id").limit(500), "projection", ["screening_id"]
    )
    labeled = model.apply(labeled.filter("screening_id > 5000")).collect()
    n_errors = sum(row.predicted_projection != row.projection for row in labeled)
    assert n_errors < 0.5 * sum(row.projection != "Standard" for row in labeled)


def test_category_fill_is_robust_to_high_cardinality_noise(spark):
    df = spark.range(200_000).selectExpr(
        "string(id % 3) AS kind", "id % 3 AS clue", "string(hash(id) % 20000) AS noise"
    )
    predicted = CategoryFill.fit(df, "kind").apply(df)
    assert predicted.filter("predicted_kind <> kind").isEmpty()


@pytest.mark.parametrize(
    ("n_labels", "n_values"), [(600, 600), (5, 40_000), (600, 40_000)]
)
def test_category_fill_handles_high_cardinality_labels_and_features(
    spark, n_labels, n_values
):
    df = spark.range(80_000).selectExpr(
        f"string(id % {n_values}) AS clue",
        f"string(pmod(hash(clue), {n_labels})) AS kind",
    )
    predicted = CategoryFill.fit(df, "kind").apply(df)
    assert predicted.filter("predicted_kind = kind").count() == 80_000


def test_join_fallback_for_large_model_gives_same_predictions(
    spark, data_dir, monkeypatch
):
    screenings = read_table(spark, data_dir("hostile"), "screenings")
    model = CategoryFill.fit(
        screenings.filter("screening_id % 2 = 0"), "projection", ["screening_id"]
    )
    screenings = screenings.unionByName(
        screenings.select("screening_id").limit(1), True
    )
    local_predictions = model.apply(screenings)
    monkeypatch.setattr("tableprep.models.token_classifier.LOCAL_MODEL_BYTES", 0)
    uncached_model = replace(model, classifier=replace(model.classifier))
    join_predictions = uncached_model.apply(screenings).select(
        "screening_id", "predicted_projection"
    )
    assert collect_sorted_rows(join_predictions) == collect_sorted_rows(
        local_predictions, *join_predictions.columns
    )
    assert "Python" not in executed_plan(join_predictions)


@parametrize_edge_case_tables
def test_category_fill_predicts_one_known_label_per_recent_screening(
    spark, data_dir, tables
):
    def get_distinct_values(column, operator):
        sql = f"SELECT DISTINCT {column} FROM screenings WHERE reported_at {operator} '2024-07-01'"
        return {value for (value,) in run_sql(sql, data_dir(tables)).fetchall()} - {
            None
        }

    rows = learning.learned_category_fill(spark, data_dir(tables)).collect()
    assert sorted(row.screening_id for row in rows) == sorted(
        get_distinct_values("screening_id", ">=")
    )
    assert {row.predicted_projection for row in rows} <= (
        get_distinct_values("projection", "<") or {None}
    )
    for _, projection, predicted, filled in rows:
        assert filled == (predicted if projection is None else projection)


def test_column_advice_outperforms_mode_baseline(spark, data_dir):
    rows = learning.learned_column_advice(spark, data_dir("sf0.01")).collect()
    labeled = [row for row in rows if row.chosen_step is not None]
    ((_, mode_count),) = Counter(row.chosen_step for row in labeled).most_common(1)
    n_errors = sum(row.advised_step != row.chosen_step for row in labeled)
    assert n_errors < 0.5 * (len(labeled) - mode_count)


@parametrize_edge_case_tables
def test_column_advice_returns_only_valid_steps(spark, data_dir, tables):
    rows = learning.learned_column_advice(spark, data_dir(tables)).collect()
    holdout_sql = "SELECT choice_id FROM column_choices WHERE asked_at >= '2024-07-01'"
    assert len(rows) == len(run_sql(holdout_sql, data_dir(tables)).fetchall())
    assert {row.advised_step for row in rows} <= set(STEPS)


def test_advice_for_unseen_columns_uses_sample_values(spark, frame, data_dir):
    adviser = ColumnAdviser.fit(read_table(spark, data_dir("sf0.01"), "column_choices"))
    columns_df = frame(
        "column_name string, data_type string, sample_values array<string>",
        ("zzz", "string", ["2031-05-06", None]),
        ("zzz", "double", ["0.25", "0.50"]),
        ("zzz", "double", ["125.25", "31.50"]),
        ("", "date", None),
        (
            "zzz",
            "string",
            ["1999-01-01", "2001-05-06", "2010", "2015-03-04", "2020-01-01"],
        ),
    )
    advised_steps = collect_column(adviser.advise(columns_df), "advised_step")
    assert advised_steps == ["dates", "none", "scale", "dates", "dates"]


def test_table_advice_returns_expected_steps(spark, data_dir):
    advice = by_column(
        learning.learned_table_advice(spark, data_dir("sf0.01")), "advised_step"
    )
    expected = {
        "run_id": "none",
        "zipcode": "none",
        "city": "text",
        "start_datetime": "dates",
    }
    assert {name: advice[name] for name in expected} == expected


def test_samples_exclude_missing_values_and_are_independent_of_partitioning(frame):
    df = frame(
        "x double, none date, l array<int>",
        *((x, None, []) for x in (1.5, math.nan, None, 2.5)),
    )
    descriptions = by_column(describe_columns(df), "data_type", "sample_values")
    assert descriptions == by_column(
        describe_columns(df.repartition(3)), "data_type", "sample_values"
    )
    assert descriptions.keys() == {"x", "none"} and descriptions["none"] == ("date", [])
    assert set(descriptions["x"][1]) == {"1.5", "2.5"}


def test_samples_single_non_null_value_in_sparse_column(spark):
    df = spark.range(50_000).selectExpr("if(id = 7, 'only', NULL) AS t")
    assert by_column(describe_columns(df), "sample_values") == {"t": ["only"]}


def test_models_handle_special_characters_in_column_names(frame):
    rows = [*[("low", 1, 10), ("high", 9, 90)] * 10, (None, 9, None)]
    df = frame("a string, b int, c int", *rows).toDF("film.format", "it's `odd`", "n")
    assert CategoryFill.fit(df, "film.format").apply(df).collect()[-1][-1] == "high"
    assert NumericFill.fit(df, "n").apply(df).collect()[-1][-1] == 90
    assert ChainedFill.fit(df).apply(df).collect()[-1][-1] == 90
