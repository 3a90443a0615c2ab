"""Tests that guided steps use the configured adviser. Language model responses are stubbed."""

import json
from datetime import date

import pytest

from tableprep.jobs import preparing
from tableprep.models.column_advice import LearnedAdviser
from tableprep.models.language_model import LanguageModelAdviser
from tableprep.plans.guided import prepare
from tableprep.plans.preparation import Preparation
from tableprep.plans.steps import Fill, Scale, Text
from tests.support.compare import by_column, collect_sorted_rows, run_sql

PRECEDENTS_SQL = """
    WITH cases AS (
        SELECT data_type, string_split(column_name, '_')[-1] AS ending, chosen_step, count(*) AS n
        FROM column_choices WHERE chosen_step IN ('dates', 'text', 'scale', 'none') GROUP BY ALL
    )
    SELECT (data_type, ending), chosen_step FROM cases
    WINDOW alike AS (PARTITION BY data_type, ending)
    QUALIFY sum(n) OVER alike >= 10 AND n / sum(n) OVER alike >= 0.8
"""


@pytest.fixture
def members(frame):
    return frame(
        "age int, code string, city string, joined date, fax int",
        (20, "A-1", "St. Ives", date(2020, 1, 4), None),
        (None, "B-2", "St. Ives", date(2021, 1, 4), None),
        (40, "C-3", None, date(2022, 1, 4), None),
    )


def make_stub_adviser(prompts, thresholds=(0.5,)):
    responses = {"calendar": ("joined", "extract"), "stripped": ("city", "strip")}
    responses["scaled"] = ("joined_year_extracted", "zscore")

    def respond(prompt):
        prompts.append(prompt)
        if "threshold" in prompt:
            advice = [
                {"threshold": ratio, "explanation": "It seems wise."}
                for ratio in thresholds
            ]
            return json.dumps({"advice": advice})
        name, action = next(
            response for keyword, response in responses.items() if keyword in prompt
        )
        advice = {
            "column_name": name,
            "action": action,
            "explanation": "It seems right.",
        }
        return json.dumps({"advice": [advice]})

    return LanguageModelAdviser(respond, attempts=1)


def test_each_step_prompts_model_with_previous_step_output(spark, members, tmp_path):
    prompts = []
    prepared = prepare(members, adviser=make_stub_adviser(prompts))
    assert prepared.table.first() == (
        20,
        "A-1",
        "St Ives",
        date(2020, 1, 4),
        2020,
        -1.0,
    )
    assert len(prompts) == 4 and '"n_null": 1' not in prompts[2]
    assert "joined_year_extracted" in prompts[3] and "fax" not in prompts[3]

    prepared.preparation.save(spark, tmp_path)
    stages = Preparation.load(spark, tmp_path).stages
    sources = [{row["source"] for row in stage.advice.rows} for stage in stages]
    assert sources == [{"rules"}, {"model"}, {"model"}, {"model"}, {"model"}]


@pytest.mark.parametrize(
    ("chosen", "advised", "kept", "source"),
    [
        (None, [0.2, 0.9], ["code", "joined"], "model"),
        (0.5, [0.2], ["age", "code", "city", "joined"], "rules"),
        (None, [], ["age", "code", "city", "joined"], "rules"),
        (None, [20], ["age", "code", "city", "joined"], "rules"),
    ],
)
def test_unset_threshold_uses_first_suggestion_if_valid(
    members, chosen, advised, kept, source
):
    prepared = prepare(members, [Fill(chosen)], adviser=make_stub_adviser([], advised))
    assert prepared.table.columns == kept
    assert set(by_column(prepared.advice("fill"), "source").values()) == {source}


def test_user_choices_override_model_and_invalid_response_falls_back_to_rules(members):
    prepared = prepare(
        members, [Text({"code": "strip"}), Scale()], adviser=make_stub_adviser([])
    )
    assert collect_sorted_rows(prepared.table, "code", "city", "normalized_age")[0] == (
        "A",
        "St. Ives",
        0.0,
    )
    assert by_column(prepared.advice("scale"), "source") == {
        "age": "rules",
        "fax": "rules",
    }


def test_precedent_overrides_model_prediction(frame):
    schema = "column_name string, data_type string, sample_values array<string>, chosen_step string"
    examples = [("net_total_x", "int", ["7"], "scale")] * 200 + [
        ("y_Code", "int", [], "none")
    ] * 8
    examples += [
        ("z_Code", "int", [], step) for step in ("scale", "scale", "unsure", None)
    ]
    df = frame("net_total_Code int, total_net_code int", (7, 7))
    prepared = prepare(
        df, [Scale()], adviser=LearnedAdviser.fit(frame(schema, *examples))
    )
    assert prepared.table.columns[2:] == ["normalized_total_net_code"]
    assert set(by_column(prepared.advice("scale"), "source").values()) == {"learned"}


@pytest.mark.parametrize("tables", ["sf0.01", "hostile", "empty", "null"])
def test_film_preparation_follows_learned_advice_and_precedents(
    spark, data_dir, tables
):
    result = preparing.prepare_by_learned_advice(spark, data_dir(tables))
    table = result.toArrow()
    assert [(table.num_rows,)] == run_sql(
        "SELECT count(*) FROM films", data_dir(tables)
    ).fetchall()
    transformed_cols = {
        name for names in table["treated_columns"].to_pylist() for name in names
    }
    precedents = dict(run_sql(PRECEDENTS_SQL, data_dir(tables)).fetchall())
    step_by_type = {
        "int": "scale",
        "double": "scale",
        "string": "text",
        "date": "dates",
    }

    populated_cols = {
        name for name in table.column_names if table[name].null_count < table.num_rows
    }
    for name, data_type in result.dtypes[1:19]:
        base_type = data_type.removeprefix("big")
        if name in populated_cols and (
            step := precedents.get((base_type, name.split("_")[-1]))
        ):
            assert (name in transformed_cols) == (step == step_by_type[base_type])
        if step_by_type[base_type] == "scale":
            assert (name in transformed_cols) == (
                f"normalized_{name}" in populated_cols
            )
    assert (
        tables != "sf0.01"
        or {"title_date", "movie_title", "budget"} <= transformed_cols
    )
