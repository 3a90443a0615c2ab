"""Helpers for looking up, validating and projecting DataFrame columns."""

from collections.abc import Collection, Iterable, Mapping
from difflib import get_close_matches

from pyspark.sql import DataFrame, functions as F, types as T

from tableprep.functions.sql import Sql, quoted

NUMERIC = "numeric"
TEXT = "text"
DATE = "date"
BOOLEAN = "boolean"
NESTED = "nested"
OTHER = "other"

SCALAR_KINDS = (NUMERIC, TEXT, DATE, BOOLEAN, OTHER)

_TYPES_BY_KIND = {
    NUMERIC: (T.NumericType,),
    TEXT: (T.StringType, T.CharType, T.VarcharType),
    DATE: (T.DateType, T.TimestampType, T.TimestampNTZType),
    BOOLEAN: (T.BooleanType,),
    NESTED: (T.ArrayType, T.MapType, T.StructType, T.VariantType, T.UserDefinedType),
}


def normalize_names(names: str | Iterable[str]) -> list[str]:
    """Return one or more names as a deduplicated list, preserving order."""
    return [names] if isinstance(names, str) else list(dict.fromkeys(names))


def get_type_kind(data_type: T.DataType) -> str:
    """Return the kind that determines column preparation. Binary and intervals are ``other``."""
    for kind, types in _TYPES_BY_KIND.items():
        if isinstance(data_type, types):
            return kind
    return OTHER


def get_fields_by_kind(
    schema: Iterable[T.StructField], *kinds: str
) -> list[T.StructField]:
    """Return the top-level fields of the given kinds, in schema order."""
    return [field for field in schema if get_type_kind(field.dataType) in kinds]


def get_fields_by_name(
    schema: T.StructType, names: str | Iterable[str], *kinds: str
) -> list[T.StructField]:
    """Look up fields by name, validating that each exists and is one of ``kinds``, if given."""
    fields_by_name = {field.name: field for field in schema}
    names = normalize_names(names)
    for name in names:
        validate_option("column", name, fields_by_name)
        if kinds and get_type_kind(fields_by_name[name].dataType) not in kinds:
            actual_type = fields_by_name[name].dataType.simpleString()
            raise ValueError(
                f"column {name!r} is {actual_type}, but must be {' or '.join(kinds)}"
            )
    return [fields_by_name[name] for name in names]


def validate_option(label: str, value: object, options: Collection[object]) -> None:
    """Raise ``ValueError`` if the value is not one of the options."""
    if value not in options:
        closest = get_close_matches(str(value), map(str, options), n=1, cutoff=0.8)
        hint = (
            f"did you mean {closest[0]!r}?"
            if closest
            else f"choose from {list(options)}"
        )
        raise ValueError(f"unknown {label} {value!r}; {hint}")


def validate_new_column_names(schema: T.StructType, names: Iterable[str]) -> None:
    """Raise ``ValueError`` on a column name collision. Like Spark, this is case-insensitive."""
    existing_names = {name.lower() for name in schema.names}
    for name in names:
        if name.lower() in existing_names:
            raise ValueError(
                f"cannot add column {name!r}: the table already has one of that name"
            )
        existing_names.add(name.lower())


def project(df: DataFrame, columns: Mapping[str, Sql]) -> DataFrame:
    """Select only the given expressions, each aliased to its key."""
    return df.selectExpr(*_alias_expressions(columns))


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select top-level columns by their literal names."""
    names = list(names)
    return df if names == df.columns else df.selectExpr(*map(quoted, names))


def replace_columns(df: DataFrame, columns: Mapping[str, Sql]) -> DataFrame:
    """Replace columns in one projection, preserving column order."""
    passthrough = {name: quoted(name) for name in df.columns}
    return project(df, passthrough | dict(columns)) if columns else df


def add_columns(df: DataFrame, columns: Mapping[str, Sql]) -> DataFrame:
    """Append columns in one projection, raising ``ValueError`` if a name already exists."""
    validate_new_column_names(df.schema, columns)
    return df.selectExpr("*", *_alias_expressions(columns)) if columns else df


def aggregate(
    df: DataFrame, columns: Mapping[str, Sql], by: Iterable[str] = ()
) -> DataFrame:
    """Compute the named aggregates globally, or per group if ``by`` is given."""
    return df.groupBy(*map(quoted, by)).agg(*map(F.expr, _alias_expressions(columns)))


def _alias_expressions(columns: Mapping[str, Sql]) -> list[Sql]:
    return [f"{expr} AS {quoted(name)}" for name, expr in columns.items()]
