"""Advice from a language model. The replies, address and token are made up for the tests."""

import io
import json
from unittest import mock

import pytest

from tableprep.jobs import advising
from tableprep.models.language_model import ChatModel, language_model_advice
from tests.support.compare import collect_column


def make_reply(**fields):
    return json.dumps({"advice": [fields | {"explanation": "because"}]})


VALID_REPLIES = [
    make_reply(threshold=0.4),
    make_reply(column_name="day", action="extract"),
    make_reply(column_name="title", action="strip"),
    make_reply(column_name="gross", action="zscore"),
]


@pytest.fixture
def table(frame):
    return frame(
        "title string, day string, gross int",
        ("Unseen 2", "2020-01-01", 5),
        (None, None, 9),
    )


def test_model_is_prompted_once_per_topic_without_text_values(table):
    model = mock.Mock(side_effect=VALID_REPLIES)
    assert [tuple(row) for row in language_model_advice(table, model).collect()] == [
        ("thresholds", None, 0.4, "drop_above", "because", "model"),
        ("dates", "day", None, "extract", "because", "model"),
        ("text", "title", None, "strip", "because", "model"),
        ("scaling", "gross", None, "zscore", "because", "model"),
    ]
    prompts = [call.args[0] for call in model.call_args_list]
    assert '"missing_ratio": 0.5' in prompts[0] and '"mean": 7.0' in prompts[3]
    assert not any("Unseen" in prompt for prompt in prompts)


@pytest.mark.parametrize(
    "bad", ["not JSON", "[]", make_reply(threshold=80), make_reply(threshold="high")]
)
def test_invalid_reply_triggers_retry_with_error_in_prompt(table, bad):
    model = mock.Mock(side_effect=[bad, *VALID_REPLIES])
    assert set(collect_column(language_model_advice(table, model), "source")) == {
        "model"
    }
    assert "was rejected" in model.call_args_list[1].args[0]


@pytest.mark.parametrize(
    "failure", [make_reply(column_name="invented", action="zscore"), TimeoutError()]
)
def test_topic_falls_back_to_rules_when_model_fails(table, failure):
    model = mock.Mock(side_effect=[*VALID_REPLIES[:3], failure, failure])
    last_row = language_model_advice(table, model, attempts=2).collect()[-1]
    assert (last_row.column_name, last_row.action, last_row.source) == (
        "gross",
        "minmax",
        "rules",
    )


def test_all_topics_fall_back_to_rules_without_model(spark, data_dir):
    advice = advising.language_model_advice(spark, data_dir("sf0.001"))
    assert set(collect_column(advice, "topic")) == {
        "thresholds",
        "dates",
        "text",
        "scaling",
    }
    assert set(collect_column(advice, "source")) == {"rules"} and all(
        collect_column(advice, "explanation")
    )


def test_chat_model_uses_session_config():
    settings = {
        "url": "https://models.example/chat",
        "name": "small",
        "token": "made-up",
    }
    session = mock.Mock()
    session.conf.get = lambda key, default: settings[key.rpartition(".")[2]]
    model = ChatModel.from_session(session)
    response = io.BytesIO(
        json.dumps({"choices": [{"message": {"content": "answer"}}]}).encode()
    )
    with mock.patch("urllib.request.urlopen", return_value=response) as mock_urlopen:
        assert model("question") == "answer"
    (request,) = mock_urlopen.call_args.args
    assert request.get_header(
        "Authorization"
    ) == "Bearer made-up" and "made-up" not in repr(model)
    assert json.loads(request.data)["messages"] == [
        {"role": "user", "content": "question"}
    ]
