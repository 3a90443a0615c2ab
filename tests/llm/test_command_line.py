"""Tests for running corpus jobs from the command line."""

import os

import pytest

from tableprep.llm import jobs
from tableprep.llm.__main__ import main
from tableprep.sources.versions import read_result
from tests.support.compare import collect_sorted_rows


def test_publishes_full_result(spark, data_dir, tmp_path, capsys):
    input_dir = data_dir("sf0.001")
    main(
        [
            "token_counts",
            input_dir,
            str(tmp_path),
            "--tokenizers",
            os.environ["TOKENIZER_DIR"],
        ]
    )
    expected = collect_sorted_rows(jobs.token_counts(spark, input_dir))
    assert collect_sorted_rows(read_result(spark, tmp_path)) == expected
    assert f"{len(expected)} rows stored" in capsys.readouterr().out


def test_unknown_job_exits_and_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        main(["no_such_job", "data", "out"])
    assert "near_duplicates" in capsys.readouterr().err
