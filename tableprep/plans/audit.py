"""Cell-level audit log of a preparation, to distinguish imputed or cleaned values from originals."""

from pyspark.sql import DataFrame

from tableprep.functions.columns import (
    NUMERIC,
    add_columns,
    get_fields_by_name,
    get_type_kind,
)
from tableprep.functions.missing import is_missing
from tableprep.functions.sql import Sql, array, literal, quoted
from tableprep.functions.text import has_disallowed_characters, strip
from tableprep.functions.values import from_exact_text
from tableprep.operators.impute import FittedFill
from tableprep.operators.text import DROP_NULLS, FittedText
from tableprep.plans.preparation import Preparation
from tableprep.report import Report

_CHANGE_TYPE = "struct<column_name string, step string, old_text string, new_text string, new_number double>"


def change_log(df: DataFrame, preparation: Preparation, key: str) -> DataFrame:
    """Return one row per key, column and step (``fill`` or ``strip``) in which a value changes.

    Changes are tracked in temporary columns as each stage is applied. This takes one scan and
    avoids joining the input to the output.
    """
    tracking_columns = []
    for stage_index, stage in enumerate(preparation.stages):
        changes = []
        if isinstance(stage.fitted, FittedFill):
            changes = _fill_changes(df, stage.fitted)
        elif isinstance(stage.fitted, FittedText):
            changes = _strip_changes(stage.fitted)
        stage_columns = {
            f"_change_{stage_index}_{i}": change for i, change in enumerate(changes)
        }
        df = stage.fitted.apply(add_columns(df, stage_columns))
        tracking_columns.extend(stage_columns)
    return df.selectExpr(
        quoted(key), f"inline({array(tracking_columns, _CHANGE_TYPE)})"
    ).filter("isnotnull(step)")


def dropped_columns(df: DataFrame, preparation: Preparation) -> DataFrame:
    """Return the ``column_name`` of each input column that the preparation drops."""
    rows = [
        {"column_name": name}
        for name in df.columns
        if name not in preparation.input_types
    ]
    return Report("column_name string", rows).to_frame(df.sparkSession).coalesce(1)


def _fill_changes(df: DataFrame, fitted: FittedFill) -> list[Sql]:
    changes = []
    for field in get_fields_by_name(df.schema, fitted.values):
        fill_value = fitted.values[field.name]
        if get_type_kind(field.dataType) == NUMERIC:
            change = _change_struct(
                field.name,
                "fill",
                new_number=from_exact_text(fill_value, field.dataType),
            )
        else:
            change = _change_struct(field.name, "fill", new_text=literal(fill_value))
        changes.append(f"if({is_missing(field)}, {change}, NULL)")
    return changes


def _strip_changes(fitted: FittedText) -> list[Sql]:
    changes = []
    for name, operation in fitted.operations.items():
        if operation != DROP_NULLS:
            column = quoted(name)
            change = _change_struct(
                name, "strip", old_text=column, new_text=strip(column, fitted.keep)
            )
            changes.append(
                f"if({has_disallowed_characters(column, fitted.keep)}, {change}, NULL)"
            )
    return changes


def _change_struct(
    name: str,
    step: str,
    old_text: Sql = "NULL",
    new_text: Sql = "NULL",
    new_number: Sql = "NULL",
) -> Sql:
    fields = ", ".join([literal(name), literal(step), old_text, new_text, new_number])
    return f"CAST(struct({fields}) AS {_CHANGE_TYPE})"
