"""Select columns by type and filter rows with data quality issues."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F, types as T

from tableprep.functions.columns import (
    NUMERIC,
    TEXT,
    get_fields_by_name,
    get_fields_by_kind,
    select_columns,
)
from tableprep.functions.missing import is_missing
from tableprep.functions.sql import quoted
from tableprep.functions.text import ASCII_LETTERS_AND_SPACE, has_disallowed_characters


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the integer, decimal and floating-point columns."""
    return select_columns(
        df, (field.name for field in get_fields_by_kind(df.schema, NUMERIC))
    )


def select_text(df: DataFrame) -> DataFrame:
    """Select the top-level text columns."""
    return select_columns(
        df, (field.name for field in get_fields_by_kind(df.schema, TEXT))
    )


def filter_missing(df: DataFrame, name: str) -> DataFrame:
    """Return the rows where the column is null or NaN."""
    (field,) = get_fields_by_name(df.schema, name)
    return df.filter(is_missing(field))


def filter_non_alpha(
    df: DataFrame, name: str, keep: str = ASCII_LETTERS_AND_SPACE
) -> DataFrame:
    """Return the rows where the column contains characters not allowed by ``keep``."""
    get_fields_by_name(df.schema, name, TEXT)
    return df.filter(has_disallowed_characters(quoted(name), keep))


def preview(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    rows: int = 20,
    order_by: str | Sequence[str] = (),
) -> DataFrame:
    """Return the first rows of all or selected columns, with a 1-based ``row_no``.

    With ``order_by`` the preview is deterministic, and each task keeps only its top N rows, which
    avoids a full sort. Without it, arbitrary rows may be returned.
    """
    output_columns = [
        quoted(field.name)
        for field in get_fields_by_name(df.schema, columns or df.columns)
    ]
    sort_keys = [
        quoted(field.name) for field in get_fields_by_name(df.schema, order_by)
    ]
    row_struct = f"struct(struct({', '.join(sort_keys)}) AS place, struct({', '.join(output_columns)}) AS row)"
    comparator = (
        "(a, b) -> CASE WHEN a.place < b.place THEN -1 ELSE int(a.place > b.place) END"
    )
    limited_df = (df.orderBy(*sort_keys) if sort_keys else df).limit(rows)
    numbered_df = limited_df.selectExpr(
        f"posexplode(array_sort(collect_list({row_struct}), {comparator}))"
    )
    return numbered_df.selectExpr("pos + 1 AS row_no", "col.row.*")


def conform_to_schema(
    df: DataFrame, schema: T.StructType, extra_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the columns of ``schema``, then ``extra_columns``, adding missing ones as nulls.

    The columns a preparation drops or adds depend on the data, but consumers need a stable schema.
    """
    column_types = {field.name: field.dataType for field in schema} | dict(
        extra_columns or {}
    )
    null_columns = {
        name: F.lit(None).cast(column_types[name])
        for name in column_types
        if name not in df.columns
    }
    return select_columns(
        df.withColumns(null_columns) if null_columns else df, column_types
    )
