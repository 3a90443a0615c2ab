"""Preparation pipelines that write their output to storage."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, types as T

from tableprep.functions.columns import normalize_names
from tableprep.plans.advisers import RULE_BASED_ADVISER, Adviser
from tableprep.plans.audit import change_log, dropped_columns
from tableprep.plans.guided import PreparationResult, prepare
from tableprep.plans.preparation import Preparation, check_names, fit_or_load
from tableprep.plans.steps import ALL_AUTO_STEPS, Step
from tableprep.report import Report
from tableprep.sources.csv import CsvTable
from tableprep.sources.csv_files import BY_POSITION, CsvFiles
from tableprep.sources.locations import Location, PathLike
from tableprep.sources.monthly import (
    MONTH,
    MONTHS_PER_PASS,
    audit_month_partitions,
    read_month_partitions,
    with_month,
    write_month_partitions,
)
from tableprep.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

CHANGES = "changes"
DROPPED_COLUMNS = "dropped_columns"


def prepare_and_save(
    df: DataFrame,
    output: PathLike,
    steps: Sequence[Step] = ALL_AUTO_STEPS,
    exclude: Sequence[str] = (),
    preview_rows: int = 0,
    audit_key: str | None = None,
    adviser: Adviser = RULE_BASED_ADVISER,
) -> PreparationResult:
    """Prepare a table and publish it to ``output`` with its fitted state and recommendations.

    ``preview_rows`` rows of the input and of each step's output are logged and saved in the
    manifest. If ``audit_key`` is set, the ``changes`` and ``dropped_columns`` tables are also
    published.
    """
    if audit_key is not None:
        exclude = [*normalize_names(exclude), audit_key]
    result = prepare(df, steps, exclude, adviser=adviser)
    preparation = result.preparation
    previews = _show_previews(df, preparation, preview_rows) if preview_rows else []
    folder = VersionedFolder(df.sparkSession, output)
    with folder.publishing(
        preparation=preparation.to_json(), previews=previews
    ) as version:
        stored_df = version.write(result.table)
        if audit_key is not None:
            version.write(change_log(df, preparation, audit_key), CHANGES)
            version.write(dropped_columns(df, preparation), DROPPED_COLUMNS)
    return PreparationResult(stored_df, preparation)


def prepare_csv(
    spark: SparkSession,
    source: PathLike,
    output: PathLike,
    steps: Sequence[Step] = ALL_AUTO_STEPS,
    exclude: Sequence[str] = (),
    declared: T.StructType | None = None,
    width: int | None = None,
    preview_rows: int = 3,
    headers: str = BY_POSITION,
    keep_control_lines: bool = False,
    adviser: Adviser = RULE_BASED_ADVISER,
) -> PreparationResult:
    """Load a CSV file or folder, prepare it and publish the result to ``output``.

    Column names come from the header and types are inferred, unless overridden by ``declared``.
    Fields beyond ``width`` are ignored. ``headers`` is ``position``, ``name`` or ``alike``; see
    :class:`CsvFiles`. Fitting takes several passes, so it runs on a temporary Parquet copy rather
    than on the raw CSV.
    """
    table = CsvTable(
        CsvFiles(spark, source, headers, keep_control_lines), declared, width
    )
    check_names(table.known_types(), steps, exclude)
    with table.staged() as (typed_df, type_report):
        log.info("Column types\n%s", type_report)
        return prepare_and_save(
            typed_df, output, steps, exclude, preview_rows, adviser=adviser
        )


def prepare_by_month(
    df: DataFrame,
    output: PathLike,
    time_column: str,
    steps: Sequence[Step] = ALL_AUTO_STEPS,
    exclude: Sequence[str] = (),
    months_per_pass: int = MONTHS_PER_PASS,
    audit: bool = True,
) -> PreparationResult:
    """Prepare a table and write it to ``output/table``, partitioned by month of ``time_column``.

    The fitted state is saved to ``output/state`` before any row is written. On restart, the job
    loads it and writes only the missing partitions. Rows are partitioned by their original
    timestamp, even if a step imputes or drops that column.

    Written partitions are immutable. ``audit`` scans their timestamps and raises an error if the
    input has a different row count for an existing month, rather than silently losing data.
    """
    df_with_month = with_month(df, time_column)
    folder = Location(df.sparkSession, output)
    preparation = fit_or_load(df, steps, folder / "state", exclude)
    if audit:
        audit_month_partitions(df, time_column, folder / "table", preparation.apply)
    write_month_partitions(
        df, time_column, folder / "table", preparation.apply, months_per_pass
    )
    stored_df = read_month_partitions(
        df.sparkSession, folder / "table", preparation.apply(df_with_month).schema
    )
    return PreparationResult(stored_df.drop(MONTH), preparation)


def _show_previews(df: DataFrame, preparation: Preparation, n_rows: int) -> list[dict]:
    outputs = (
        (f"after {stage.name}", stage_df)
        for stage, stage_df in preparation.step_by_step(df)
    )
    previews = []
    for title, stage_df in [("input", df), *outputs]:
        preview = Report.preview(stage_df, n_rows)
        log.info("Preview: %s\n%s", title, preview)
        previews.append({"title": title, "rows": preview.rows})
    return previews
