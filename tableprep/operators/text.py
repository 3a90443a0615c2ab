"""Clean text columns in place. These operators only filter and project, so they never shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tableprep.functions.columns import (
    TEXT,
    add_columns,
    get_fields_by_name,
    replace_columns,
    validate_option,
)
from tableprep.functions.sql import Sql, quoted
from tableprep.functions.text import ASCII_LETTERS_AND_SPACE, parse_count, strip

DROP_NULLS = "drop_nulls"
STRIP = "strip"
BOTH = "both"
OPERATIONS = (DROP_NULLS, STRIP, BOTH)


@dataclass(frozen=True)
class FittedText:
    """The cleaning operation for each column and the characters to keep when stripping."""

    operations: dict[str, str]
    keep: str

    def apply(self, df: DataFrame) -> DataFrame:
        """Clean the columns in place."""
        return clean_text_columns(df, self.operations, self.keep)


@dataclass(frozen=True)
class FittedNumbers:
    """The text columns to parse as counts, either detected or specified by the caller."""

    columns: list[str]

    def apply(self, df: DataFrame) -> DataFrame:
        """Convert the columns to bigint in place."""
        return recover_numbers(df, self.columns)


def recover_numbers(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Parse counts formatted with quotes, commas or spaces as bigint. Other text becomes null."""
    fields = get_fields_by_name(df.schema, columns, TEXT)
    return replace_columns(
        df, {field.name: parse_count(quoted(field.name)) for field in fields}
    )


def clean_text_columns(
    df: DataFrame, operations: Mapping[str, str], keep: str = ASCII_LETTERS_AND_SPACE
) -> DataFrame:
    """Apply each column's cleaning operation: ``drop_nulls``, ``strip`` or ``both``.

    An empty string is not null, so a row is retained even if stripping leaves its value empty.
    """
    row_filter, strip_exprs = _build_cleaning_exprs(df, operations, keep)
    return replace_columns(df.filter(row_filter), strip_exprs)


def clean_and_label_rows(
    df: DataFrame,
    operations: Mapping[str, str],
    label_column: str,
    keep: str = ASCII_LETTERS_AND_SPACE,
) -> DataFrame:
    """Clean like :func:`clean_text_columns`, but retain the rows it would drop, unchanged.

    Adds ``label_column``, which marks each row as ``cleaned`` or ``removed``.
    """
    row_filter, strip_exprs = _build_cleaning_exprs(df, operations, keep)
    labelled_df = add_columns(
        df, {label_column: f"if({row_filter}, 'cleaned', 'removed')"}
    )
    replacements = {
        name: f"if({row_filter}, {expr}, {quoted(name)})"
        for name, expr in strip_exprs.items()
    }
    return replace_columns(labelled_df, replacements)


def clean_text(
    df: DataFrame, name: str, operation: str = BOTH, keep: str = ASCII_LETTERS_AND_SPACE
) -> DataFrame:
    """Clean one column. By default, drop null rows and strip disallowed characters."""
    return clean_text_columns(df, {name: operation}, keep)


def drop_null_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop the rows where the column is null. The column can be of any type."""
    get_fields_by_name(df.schema, name)
    return df.filter(f"isnotnull({quoted(name)})")


def strip_non_alpha(
    df: DataFrame, name: str, keep: str = ASCII_LETTERS_AND_SPACE
) -> DataFrame:
    """Delete all but the kept characters from a column. Null stays null."""
    return clean_text(df, name, STRIP, keep)


def _build_cleaning_exprs(
    df: DataFrame, operations: Mapping[str, str], keep: str
) -> tuple[Sql, dict[str, Sql]]:
    """Return the row filter predicate and an expression for each column to be stripped."""
    get_fields_by_name(df.schema, operations, TEXT)
    not_null_conditions, strip_exprs = [], {}
    for name, operation in operations.items():
        validate_option("text operation", operation, OPERATIONS)
        if operation != STRIP:
            not_null_conditions.append(f"isnotnull({quoted(name)})")
        if operation != DROP_NULLS:
            strip_exprs[name] = strip(quoted(name), keep)
    return " AND ".join(not_null_conditions) or "true", strip_exprs
