"""Lossless string serialization of scalars, used to collect and persist fill values.

Python objects are unsuitable: floats widen to doubles and timestamps shift with the host time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegralType,
    NumericType,
    TimestampType,
)

from tableprep.functions.sql import Sql, literal


def to_exact_text(value: Sql, data_type: DataType) -> Sql:
    """Serialize a value to a string that :func:`from_exact_text` can restore in any session."""
    if isinstance(data_type, TimestampType):
        return f"date_format({value}, 'yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX')"
    if isinstance(data_type, BinaryType):
        return f"hex({value})"
    return f"string({value})"


def from_exact_text(text: str, data_type: DataType) -> Sql:
    """Deserialize a string into a SQL constant of the given type."""
    if isinstance(data_type, BinaryType):
        return f"unhex({literal(text)})"
    return f"CAST({literal(text)} AS {data_type.simpleString()})"


def round_to_type(number: Sql, data_type: NumericType) -> Sql:
    """Cast a double to the given numeric type, rounding half up for integral types."""
    if isinstance(data_type, IntegralType):
        number = f"round({number})"
    return f"try_cast({number} AS {data_type.simpleString()})"
