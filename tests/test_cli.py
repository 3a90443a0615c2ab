"""End-to-end CLI tests, from CSV input to the persisted table."""

from datetime import date

import pytest

from tableprep.cli import main
from tableprep.sources.versions import read_result
from tests.support.compare import collect_sorted_rows

FILMS_CSV = """title,released,budget,note
Up 2!,2020-01-04,3000000000,
Down,2021-02-03,,
,2022-03-04,1000000000,
"""


@pytest.fixture(autouse=True)
def in_folder_with_films(spark, tmp_path):
    (tmp_path / "films.csv").write_text(FILMS_CSV)


@pytest.fixture
def run(tmp_path, capsys):
    def run_cli(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_cli


def test_prepare_applies_options_and_prints_advice_and_previews(spark, run, tmp_path):
    stdout = run(
        "prepare @films.csv @out --strategy max --dates released --date-feature weekday"
        " --text title=strip --scale budget --range -1 1"
    )
    assert collect_sorted_rows(
        read_result(spark, tmp_path / "out").drop("released", "budget")
    ) == [
        ("Down", "weekday", -1.0),
        ("Down", "weekday", 1.0),
        ("Up ", "weekend", 1.0),
    ]
    assert "Advice of the fill step" in stdout and stdout.count("Preview:") == 6


def test_apply_reads_new_batch_with_fitted_schema(spark, run, tmp_path):
    run("prepare @films.csv @out --reusable --skip dates text")
    (tmp_path / "later.csv").write_text("budget,title,released\n2000000000,42,\n")
    run("apply @later.csv @out2 --state @out")
    expected = (2_000_000_000, "42", date(2020, 1, 4), 0.5)
    assert collect_sorted_rows(read_result(spark, tmp_path / "out2")) == [expected]


def test_apply_rejects_values_incompatible_with_fitted_schema(run, capsys, tmp_path):
    run("prepare @films.csv @out --skip dates text scale")
    (tmp_path / "later.csv").write_text("title,released,budget\nUp,,12.5\n")
    with pytest.raises(SystemExit):
        run("apply @later.csv @out2 --state @out")
    assert "1 in 'budget'" in capsys.readouterr().err


def test_reads_formatted_numbers_custom_date_formats_and_reordered_columns(
    spark, run, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('likes,day\n"1,200",31/01/2020\n')
    (tmp_path / "in" / "b.csv").write_text("day,likes\n01/02/2021,7\n")
    run("prepare @in @out --headers name --date-formats dd/MM/yyyy --skip scale")
    assert collect_sorted_rows(
        read_result(spark, tmp_path / "out"), "likes", "day", "day_year_extracted"
    ) == [
        (7, "01/02/2021", 2021),
        (1200, "31/01/2020", 2020),
    ]


def test_advise_writes_no_files(run, tmp_path):
    assert "it has a date or timestamp type" in run("advise @films.csv")
    assert [path.name for path in tmp_path.iterdir()] == ["films.csv"]


def test_jobs_can_be_listed_and_run(run, data_dir):
    assert "prepare_film_csv: The main job" in run("job")
    assert len(run(f"job preview {data_dir('sf0.001')} --rows 3").splitlines()) == 5


@pytest.mark.parametrize(
    ("choice", "message"),
    [
        ("--scale budgett", "did you mean 'budget'"),
        ("--scale budget=log", "scaling method"),
        ("--threshold 80", "from 0 to 1"),
        ("--keep z-a", "not a valid set"),
        ("--range 2 6", "--scale"),
        ("--date-formats yy", "date format"),
        ("--ask-model", "language model"),
    ],
)
def test_invalid_option_reports_error_and_writes_no_output(
    run, capsys, tmp_path, choice, message
):
    with pytest.raises(SystemExit, match="2"):
        run(f"prepare @films.csv @out {choice}")
    assert message in capsys.readouterr().err and not (tmp_path / "out").exists()
