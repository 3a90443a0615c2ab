"""CSV field parsing and type inference (RFC 4180, one record per line).

Inference, validation and loading share these rules, so a value that inference accepts for a type
always loads as that type. Fields are never trimmed.
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tableprep.functions.dates import (
    parse_date_text,
    parse_day,
    parse_instant,
    parse_utc,
)
from tableprep.functions.sql import Sql, case, literal, matches

# Spark's CSV parser expects backslash-escaped quotes by default, whereas RFC 4180 doubles them.
# Without the second option it would treat a NUL character before a quote as an escape.
RFC_4180 = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A[-+]?\d+\z"
_DECIMAL_PATTERN = r"\A(?:[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?|NaN)\z"
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"

_DATE_PARSERS = {
    DateType(): parse_day,
    TimestampNTZType(): parse_utc,
    TimestampType(): parse_instant,
}

# Candidate types for inference, narrowest first. Sets of types are represented as bitmasks.
NUMERIC_AND_DATE_TYPES = ("int", "bigint", "double", "date")
INFERABLE_TYPES = (*NUMERIC_AND_DATE_TYPES, "timestamp_ntz", "timestamp", "boolean")
_TYPE_BITS = {name: 1 << index for index, name in enumerate(INFERABLE_TYPES)}


def field_name(position: int) -> str:
    """Return the column name for the raw field at a zero-based position."""
    return f"_field_{position}"


def is_field_name(name: str) -> bool:
    """Return whether the name has the format generated by :func:`field_name`."""
    return name.startswith("_field_") and name.removeprefix("_field_").isdigit()


def build_string_schema(width: int) -> str:
    """Build a DDL schema of ``width`` positional string fields. Spark requires at least one."""
    return ", ".join(
        f"{field_name(position)} string" for position in range(max(width, 1))
    )


def is_valid_csv_line(line: Sql, width: int) -> Sql:
    """Return whether the line is correctly quoted and has exactly ``width`` fields."""
    return matches(line, rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{width - 1}}}+\z")


def parse_field(text: Sql, data_type: DataType, skip_validation: bool = False) -> Sql:
    """Parse a field as the given type, returning null for invalid values.

    Format validation costs more than the cast; ``skip_validation`` omits it for known-valid input.
    """
    cast_expr = f"try_cast({text} AS {data_type.simpleString()})"
    if skip_validation:
        return cast_expr
    if data_type in _DATE_PARSERS:
        return _DATE_PARSERS[data_type](text)
    if isinstance(data_type, NumericType):
        pattern = (
            _INTEGER_PATTERN
            if isinstance(data_type, IntegralType)
            else _DECIMAL_PATTERN
        )
        return f"if({matches(text, pattern)}, {cast_expr}, NULL)"
    return cast_expr


def compatible_type_mask(text: Sql, candidates: Sequence[str] = INFERABLE_TYPES) -> Sql:
    """Return a bitmask of the candidate types compatible with a field, or null for null input.

    Masks can be aggregated with ``bit_and``.
    """
    as_bigint = f"try_cast({text} AS bigint)"
    is_int = (
        f"octet_length({text}) <= 9 OR {as_bigint} BETWEEN {-(2**31)} AND {2**31 - 1}"
    )
    integer_branches = [
        (is_int, _type_mask("int", "bigint", "double")),
        (f"isnotnull({as_bigint})", _type_mask("bigint", "double")),
    ]
    branches = [
        (f"isnull({text})", "NULL"),
        (matches(text, _INTEGER_PATTERN), case(integer_branches, _type_mask("double"))),
        (matches(text, _DECIMAL_PATTERN), _type_mask("double")),
        (
            f"isnotnull({parse_day(text)})",
            _type_mask("date", "timestamp_ntz", "timestamp"),
        ),
        (
            f"isnotnull({parse_date_text(text)})",
            _type_mask("timestamp_ntz", "timestamp"),
        ),
        (f"isnotnull({parse_instant(text)})", _type_mask("timestamp")),
        (matches(text, _BOOLEAN_PATTERN), _type_mask("boolean")),
    ]
    return f"({case(branches, _type_mask())} & {_type_mask(*candidates)})"


def narrowest_type(mask: Sql) -> Sql:
    """Return the name of the narrowest type in a mask, or ``string`` for an empty or null mask."""
    branches = (
        (f"{mask} & {bit} > 0", literal(name)) for name, bit in _TYPE_BITS.items()
    )
    return case(branches, literal("string"))


def _type_mask(*types: str) -> Sql:
    return literal(sum(_TYPE_BITS[name] for name in types))
