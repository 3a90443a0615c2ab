"""Exact column profiles. Each takes one scan and has one row per column, or per group and column."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, types as T

from tableprep.functions.columns import (
    NUMERIC,
    TEXT,
    get_fields_by_name,
    get_fields_by_kind,
    get_type_kind,
    normalize_names,
    project,
)
from tableprep.functions.dates import as_datetime
from tableprep.functions.missing import (
    DEFAULT_THRESHOLD,
    finite,
    non_finite_to_null,
    missing_to_null,
)
from tableprep.functions.sql import Sql, literal, quoted, texts
from tableprep.functions.statistics import (
    SUMMARY_STATS_SCHEMA,
    count_where,
    describe,
    percentage,
)
from tableprep.functions.text import (
    ASCII_LETTERS_AND_SPACE,
    has_disallowed_characters,
    parse_count,
)
from tableprep.operators.aggregate import aggregate_columns, aggregate_numbers


def profile_missing(df: DataFrame, by: str | Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_missing``, ``missing_ratio`` and ``missing_pct`` for each column."""
    by = normalize_names(by)
    count_exprs = {
        field.name: [f"count({missing_to_null(field)})"]
        for field in _non_key_fields(df, by)
    }
    profile = with_missing_ratio(
        aggregate_columns(df, count_exprs, "n_present bigint", by)
    )
    return with_missing_percentage(profile)


def with_missing_ratio(counts_df: DataFrame) -> DataFrame:
    """Replace ``n_present`` with ``n_missing`` and ``missing_ratio`` (null if ``n_rows`` is 0)."""
    return counts_df.selectExpr(
        "* EXCEPT (n_present)",
        "n_rows - n_present AS n_missing",
        "try_divide(n_rows - n_present, n_rows) AS missing_ratio",
    )


def with_missing_percentage(profile: DataFrame) -> DataFrame:
    """Add ``missing_pct``, rounded to two decimal places."""
    return profile.selectExpr(
        "*", f"{percentage('n_missing', 'n_rows')} AS missing_pct"
    )


def with_sparse_flag(
    profile: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add a ``sparse`` flag that is true when the missing ratio is strictly above the threshold."""
    return profile.selectExpr("*", f"missing_ratio > {literal(threshold)} AS sparse")


def profile_numeric(df: DataFrame) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``stddev``, ``min`` and ``max`` for each numeric column.

    Only finite values are included.
    """
    value_exprs = {
        field.name: finite(field) for field in get_fields_by_kind(df.schema, NUMERIC)
    }
    return aggregate_numbers(df, value_exprs, describe, SUMMARY_STATS_SCHEMA).drop(
        "n_rows"
    )


def profile_numeric_with_missing(
    df: DataFrame, by: str | Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics and the missing count and ratio for each numeric column."""

    def build_agg_exprs(value: Sql) -> dict[str, Sql]:
        return {"n_present": f"count({value})"} | describe(non_finite_to_null(value))

    by = normalize_names(by)
    fields = get_fields_by_kind(_non_key_fields(df, by), NUMERIC)
    value_exprs = {field.name: f"double({missing_to_null(field)})" for field in fields}
    schema = f"n_present bigint, {SUMMARY_STATS_SCHEMA}"
    return with_missing_ratio(
        aggregate_numbers(df, value_exprs, build_agg_exprs, schema, by)
    )


def profile_text(df: DataFrame, keep: str = ASCII_LETTERS_AND_SPACE) -> DataFrame:
    """Compute ``n_null`` and ``n_non_alpha`` (rows with disallowed characters) per text column."""
    count_exprs = {}
    for field in get_fields_by_kind(df.schema, TEXT):
        column = quoted(field.name)
        conditions = (f"isnull({column})", has_disallowed_characters(column, keep))
        count_exprs[field.name] = list(map(count_where, conditions))
    return aggregate_columns(df, count_exprs, "n_null bigint, n_non_alpha bigint").drop(
        "n_rows"
    )


def profile_dates(df: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Return each column's ``kind`` and, for text columns, its ``parse_ratio``.

    The ratio is the fraction of non-null values that parse as dates. Only text columns are read.
    """
    agg_exprs = {}
    for field in df.schema:
        kind = get_type_kind(field.dataType)
        column = quoted(field.name)
        ratio = f"try_divide(count({as_datetime(field, formats)}), count({column}))"
        agg_exprs[field.name] = [literal(kind), ratio if kind == TEXT else "NULL"]
    return aggregate_columns(df, agg_exprs, "kind string, parse_ratio double").drop(
        "n_rows"
    )


def profile_numbers_in_text(df: DataFrame) -> DataFrame:
    """Compute ``n_present`` and ``n_numbers`` (values that parse as counts) per text column."""
    count_exprs = {}
    for field in get_fields_by_kind(df.schema, TEXT):
        column = quoted(field.name)
        count_exprs[field.name] = [f"count({column})", f"count({parse_count(column)})"]
    return aggregate_columns(
        df, count_exprs, "n_present bigint, n_numbers bigint"
    ).drop("n_rows")


def profile_table(df: DataFrame) -> DataFrame:
    """Compute missing-value, numeric and text metrics for every column in one scan.

    Metrics that do not apply to a column's type are null.
    """

    def encode_as_double(field: T.StructField) -> Sql:
        """Cast numbers to double; map text with disallowed characters to 1, other non-nulls to 0."""
        kind = get_type_kind(field.dataType)
        value = missing_to_null(field)
        if kind == NUMERIC:
            return f"double({value})"
        if kind == TEXT:
            return f"double({has_disallowed_characters(value)})"
        return f"if(isnull({value}), NULL, 0D)"

    def build_agg_exprs(value: Sql) -> dict[str, Sql]:
        count_exprs = {
            "n_present": f"count({value})",
            "n_ones": count_where(f"{value} = 1"),
        }
        return count_exprs | describe(non_finite_to_null(value))

    value_exprs = {field.name: encode_as_double(field) for field in df.schema}
    schema = f"n_present bigint, n_ones bigint, {SUMMARY_STATS_SCHEMA}"
    kinds = texts(get_type_kind(field.dataType) for field in df.schema)
    stat_names = ("n", "mean", "stddev", "min", "max")
    return aggregate_numbers(df, value_exprs, build_agg_exprs, schema).selectExpr(
        "column_name",
        f"map_from_arrays({texts(df.columns)}, {kinds})[column_name] AS kind",
        "n_rows",
        "n_rows - n_present AS n_missing",
        *(f"if(kind = '{NUMERIC}', {stat}, NULL) AS {stat}" for stat in stat_names),
        f"if(kind = '{TEXT}', n_ones, NULL) AS n_non_alpha",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the :func:`profile_table` results of several tables. The scans run concurrently."""
    profiles = (
        profile_table(df).selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in tables.items()
    )
    return reduce(lambda acc, profile: acc.union(profile), profiles)


def column_extremes(df: DataFrame) -> DataFrame:
    """Return one row of ``<column>_min`` and ``<column>_max`` per numeric column, keeping types."""
    agg_exprs = {
        f"{field.name}_{stat}": f"{stat}({missing_to_null(field)})"
        for field in get_fields_by_kind(df.schema, NUMERIC)
        for stat in ("min", "max")
    }
    return project(df, {"n_rows": "count(*)"} | agg_exprs).drop("n_rows")


def _non_key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    get_fields_by_name(df.schema, keys)
    return [field for field in df.schema if field.name not in keys]
