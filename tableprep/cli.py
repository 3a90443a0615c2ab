"""Profile a dirty table and prepare it for analysis."""

import argparse
import inspect
import logging
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, types as T

from tableprep.functions.columns import validate_option
from tableprep.functions.dates import FEATURES, SATURDAY_SUNDAY
from tableprep.functions.scaling import METHODS, MINMAX, Scaler
from tableprep.functions.text import ASCII_LETTERS_AND_SPACE
from tableprep.jobs.registry import all_jobs
from tableprep.models.column_advice import LearnedAdviser
from tableprep.models.language_model import (
    ChatModel,
    LanguageModelAdviser,
    language_model_advice,
)
from tableprep.operators.impute import MODE, STRATEGIES
from tableprep.operators.profile import profile_table
from tableprep.operators.text import BOTH, OPERATIONS
from tableprep.plans.advisers import RULE_BASED_ADVISER, Adviser
from tableprep.plans.preparation import Preparation
from tableprep.plans.steps import (
    ALL_AUTO_STEPS,
    Dates,
    Duration,
    Fill,
    Numbers,
    Scale,
    Step,
    Text,
)
from tableprep.plans.stored import prepare_and_save, prepare_csv
from tableprep.report import Report
from tableprep.sources.csv import CsvTable, read_csv_as
from tableprep.sources.csv_files import BY_POSITION, HEADER_RULES, CsvFiles
from tableprep.sources.versions import MAIN_TABLE, VersionedFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, print an error message and exit with status 2."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        with _log_reports_to_stdout():
            options.run(options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _run_advise(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    df = _read_input(spark, options)
    print(
        f"Profile\n{Report.collect(profile_table(df).orderBy('kind', 'column_name'))}\n"
    )
    print(
        f"Advice\n{Report.collect(language_model_advice(df, ChatModel.from_session(spark)))}"
    )


def _run_prepare(options: argparse.Namespace) -> None:
    steps = _build_steps(options)
    spark = _get_spark_session()
    prepare_kwargs = {
        "steps": steps,
        "exclude": options.exclude,
        "preview_rows": options.preview_rows,
        "adviser": _create_adviser(spark, options),
    }
    if options.format == "csv":
        csv_kwargs = {"declared": _declared(options), "headers": options.headers}
        prepare_csv(
            spark, options.input, options.output, **csv_kwargs, **prepare_kwargs
        )
    else:
        prepare_and_save(_read_input(spark, options), options.output, **prepare_kwargs)
    _print_output_location(VersionedFolder(spark, options.output))


def _run_apply(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    preparation = Preparation.load(spark, options.state)
    output_folder = VersionedFolder(spark, options.output)
    if options.format == "csv":
        declared_names = [field.name for field in _declared(options) or []]
        input_df = read_csv_as(
            _files(spark, options), preparation.input_types, declared_names
        )
    else:
        input_df = _read_input(spark, options)
    output_folder.publish(
        preparation.apply(input_df), preparation=preparation.to_json()
    )
    _print_output_location(output_folder)


def _run_job(options: argparse.Namespace) -> None:
    jobs = all_jobs()
    if options.name is None:
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    validate_option("job", options.name, jobs)
    job = jobs[options.name]
    if options.data_dir is None:
        raise ValueError("name the folder that holds the tables")
    if options.output and "output" not in inspect.signature(job).parameters:
        raise ValueError(
            f"the job {options.name} stores nothing, so it takes no output folder"
        )
    job_kwargs = {"output": options.output} if options.output else {}
    print(
        Report.preview(
            job(_get_spark_session(), options.data_dir, **job_kwargs), options.rows
        )
    )


def _build_steps(options: argparse.Namespace) -> list[Step]:
    """Build the preparation steps in default order, omitting those listed in ``--skip``."""
    if options.duration:
        dates = Duration(options.duration, options.date_formats)
    else:
        dates = Dates(
            options.date_feature, options.dates, options.weekend, options.date_formats
        )
    minmax = Scaler(MINMAX, *options.range)
    if minmax != Scaler(MINMAX) and not options.scale:
        raise ValueError("--range applies to the columns named with --scale")
    methods = _parse_column_choices(options.scale, MINMAX)
    steps = [
        Numbers(options.numbers),
        Fill(options.threshold, options.strategy, include_complete=options.reusable),
        dates,
        Text(_parse_column_choices(options.text, BOTH), keep=options.keep),
        Scale(
            methods
            and {name: minmax if m == MINMAX else m for name, m in methods.items()}
        ),
    ]
    return [step for step in steps if step.name not in options.skip]


def _parse_column_choices(
    choices: Sequence[str] | None, default: str
) -> dict[str, str] | None:
    """Parse ``COLUMN`` or ``COLUMN=CHOICE`` arguments into a column-to-choice mapping."""
    if choices is None:
        return None
    return dict(arg.rsplit("=", 1) if "=" in arg else (arg, default) for arg in choices)


def _read_input(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.schema and options.format != "csv":
        raise ValueError("--schema applies to CSV only")
    if options.format == "csv":
        return CsvTable(_files(spark, options), _declared(options)).infer_and_read()[0]
    return spark.read.load(options.input, options.format)


def _files(spark: SparkSession, options: argparse.Namespace) -> CsvFiles:
    return CsvFiles(spark, options.input, options.headers)


def _create_adviser(spark: SparkSession, options: argparse.Namespace) -> Adviser:
    if options.learn_from:
        return LearnedAdviser.fit(spark.read.parquet(options.learn_from))
    if not options.ask_model:
        return RULE_BASED_ADVISER
    if model := ChatModel.from_session(spark):
        return LanguageModelAdviser(model)
    raise ValueError("--ask-model needs a language model in the session's settings")


def _declared(options: argparse.Namespace) -> T.StructType | None:
    return T.StructType.fromDDL(options.schema) if options.schema else None


def _print_output_location(output_folder: VersionedFolder) -> None:
    print(
        f"Stored the prepared table in {(output_folder.current().location / MAIN_TABLE).path}"
    )


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.appName("tableprep").config(
        "spark.ui.enabled", "false"
    )
    return builder.getOrCreate()


@contextmanager
def _log_reports_to_stdout() -> Iterator[None]:
    """Temporarily send the library's logged recommendations and previews to stdout."""
    logger = logging.getLogger("tableprep")
    handler = logging.StreamHandler(sys.stdout)
    handler.terminator = "\n\n"
    previous_level = logger.level
    logger.addHandler(handler)
    logger.setLevel(logging.INFO)
    try:
        yield
    finally:
        logger.setLevel(previous_level)
        logger.removeHandler(handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tableprep", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("input", help="a file or a folder of files")
    source.add_argument(
        "--format", default="csv", help="csv (default), or any format Spark reads"
    )
    source.add_argument(
        "--schema", help="a CSV's leading columns, as 'id bigint, day date'"
    )
    source.add_argument(
        "--headers",
        choices=HEADER_RULES,
        default=BY_POSITION,
        help="match the fields of CSV files by position or by name, or require alike headers",
    )

    advise = commands.add_parser(
        "advise", parents=[source], help="profile a table and advise"
    )
    advise.set_defaults(run=_run_advise)

    prepare = commands.add_parser(
        "prepare", parents=[source], help="prepare a table and store it"
    )
    prepare.add_argument(
        "output", help="the folder that receives the table and its state"
    )
    _add_preparation_arguments(prepare)
    prepare.set_defaults(run=_run_prepare)

    apply = commands.add_parser(
        "apply", parents=[source], help="prepare with a saved state"
    )
    apply.add_argument("output", help="the folder that receives the table")
    apply.add_argument(
        "--state", required=True, help="the output folder of an earlier 'prepare'"
    )
    apply.set_defaults(run=_run_apply)

    job = commands.add_parser("job", help="run a ready-made job, or list them all")
    job.add_argument("name", nargs="?")
    job.add_argument(
        "data_dir", nargs="?", help="the folder that holds the Parquet tables"
    )
    job.add_argument(
        "--output", help="where the job stores its results, if it stores any"
    )
    job.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    job.set_defaults(run=_run_job)
    return parser


def _add_preparation_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group(
        "choices", "What is left open follows the advice."
    ).add_argument
    step_names = [step.name for step in ALL_AUTO_STEPS]
    add("--skip", nargs="+", default=[], choices=step_names, help="steps to leave out")
    add(
        "--exclude",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="columns to pass on unchanged",
    )
    add(
        "--learn-from",
        metavar="TABLE",
        help="advise like the past choices in a Parquet table",
    )
    add(
        "--ask-model",
        action="store_true",
        help="let the configured language model advise",
    )
    add(
        "--numbers",
        nargs="+",
        metavar="COLUMN",
        help="the text columns that hold counts",
    )
    add(
        "--threshold",
        type=float,
        help="drop above this missing share (default: as advised)",
    )
    add(
        "--strategy",
        choices=STRATEGIES,
        default=MODE,
        help="what fills the gaps in numbers",
    )
    add(
        "--reusable",
        action="store_true",
        help="also fit fills for columns without gaps today",
    )
    add("--dates", nargs="+", metavar="COLUMN", help="the columns that hold dates")
    add(
        "--date-formats",
        nargs="+",
        default=[],
        metavar="FORMAT",
        help="such as dd/MM/yyyy",
    )
    add(
        "--date-feature",
        choices=FEATURES,
        default="year",
        help="what to extract from them",
    )
    add(
        "--weekend",
        nargs="+",
        type=int,
        default=SATURDAY_SUNDAY,
        help="days, from Monday = 1",
    )
    add(
        "--duration",
        nargs=2,
        metavar=("START", "END"),
        help="count days instead of extracting",
    )
    add(
        "--text",
        nargs="+",
        metavar="COLUMN[=HOW]",
        help=f"clean by {', '.join(OPERATIONS)}",
    )
    add(
        "--keep",
        default=ASCII_LETTERS_AND_SPACE,
        help="characters to keep, such as 'a-z0-9 '",
    )
    add(
        "--scale",
        nargs="+",
        metavar="COLUMN[=HOW]",
        help=f"scale by {' or '.join(METHODS)}",
    )
    add(
        "--range",
        nargs=2,
        type=float,
        default=(0, 1),
        metavar=("LOW", "HIGH"),
        help="for minmax",
    )
    add(
        "--preview-rows",
        type=int,
        default=3,
        help="rows to show before and after each step",
    )
