"""Streaming queries that maintain data profiles. Read their output with ``read_summary``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, types as T
from pyspark.sql.streaming import StreamingQuery

from tableprep.functions.columns import (
    DATE,
    NUMERIC,
    SCALAR_KINDS,
    add_columns,
    get_fields_by_name,
    select_columns,
    project,
    validate_new_column_names,
)
from tableprep.functions.missing import DEFAULT_THRESHOLD, validate_threshold
from tableprep.functions.sql import quoted
from tableprep.operators.modes import ValueCounter
from tableprep.operators.profile import profile_numeric_with_missing, with_sparse_flag
from tableprep.sources.locations import PathLike
from tableprep.streaming.sinks import for_each_batch, summary_folder
from tableprep.streaming.state import large_state_settings, small_state_settings

_DAILY_METRICS = (
    "n_rows",
    "n_missing",
    "missing_ratio",
    "mean",
    "min",
    "max",
    "sparse",
)
_TOP_VALUES = "leaders"


def start_daily_profile(
    df: DataFrame,
    time_column: str,
    columns: Sequence[str],
    output_path: PathLike,
    day_column: str = "day",
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily missing-value counts, mean, min and max for numeric columns.

    Rows with a null timestamp form a single group. The state holds one row per calendar day
    regardless of input volume, so no watermark is needed and late data always updates its day.
    Each batch publishes all days, so replaying a batch is idempotent.
    """
    validate_threshold(threshold)
    get_fields_by_name(df.schema, time_column, DATE)
    get_fields_by_name(df.schema, columns, NUMERIC)
    input_df = select_columns(df, [time_column, *columns])
    dated_df = add_columns(input_df, {day_column: f"date({quoted(time_column)})"}).drop(
        time_column
    )
    profile_df = with_sparse_flag(
        profile_numeric_with_missing(dated_df, by=day_column), threshold
    )
    summary_dir = summary_folder(df.sparkSession, output_path)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary_dir.publish(batch_df, batch=batch_id)

    daily_df = profile_df.selectExpr(quoted(day_column), "column_name", *_DAILY_METRICS)
    with small_state_settings(df.sparkSession):
        return for_each_batch(
            daily_df, output_path, interval, publish_batch, "complete"
        )


def start_column_modes(
    df: DataFrame,
    columns: Sequence[str],
    output_path: PathLike,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a summary row with ``n_rows`` and each column's exact mode and ``<column>_count``.

    The state holds a count per distinct value. Counts only increase, so the new mode is either the
    previous mode or a value updated in the batch. The rest of the state never needs to be scanned.
    """
    fields = get_fields_by_name(df.schema, columns, *SCALAR_KINDS)
    validate_new_column_names(
        T.StructType(fields), ["n_rows", *(f"{f.name}_count" for f in fields)]
    )
    marked = add_columns(df, {"_every_row": "true"})
    marker_field = marked.schema["_every_row"]
    counter = ValueCounter([marker_field, *fields])
    summary_exprs = {"n_rows": counter.mode_count(marker_field)}
    for field in fields:
        summary_exprs[field.name] = counter.mode(field)
        summary_exprs[f"{field.name}_count"] = counter.mode_count(field)
    summary_dir = summary_folder(df.sparkSession, output_path)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = summary_dir.latest()
        candidates_df = (
            batch_df.unionByName(previous.read(_TOP_VALUES)) if previous else batch_df
        )
        with summary_dir.publishing(batch=batch_id) as version:
            top_values_df = version.write(counter.best(candidates_df), _TOP_VALUES)
            version.write(project(top_values_df, summary_exprs))

    with large_state_settings(df.sparkSession):
        return for_each_batch(
            counter.count(marked), output_path, interval, publish_batch, "update"
        )
