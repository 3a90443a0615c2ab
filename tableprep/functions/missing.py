"""Missing-value expressions. Null is missing in any column, as is NaN in floating-point columns.

Empty strings, zero, infinities and empty arrays are not missing. Infinities are excluded only where
they would invalidate the result: means, standard deviations and scaling.
"""

from pyspark.sql.types import DataType, DoubleType, FloatType, StructField

from tableprep.functions.sql import Sql, quoted

DEFAULT_THRESHOLD = 0.8

_FLOATING_TYPES = (FloatType(), DoubleType())


def validate_threshold(threshold: float) -> None:
    """Raise ``ValueError`` unless the drop threshold is a number from 0 to 1."""
    is_number = isinstance(threshold, int | float) and not isinstance(threshold, bool)
    if not (is_number and 0 <= threshold <= 1):
        raise ValueError(
            f"the threshold must be a number from 0 to 1, not {threshold!r}"
        )


def is_floating(field: StructField) -> bool:
    """Return whether the column is floating-point and can therefore hold NaN and infinities."""
    return field.dataType in _FLOATING_TYPES


def missing_to_null(field: StructField) -> Sql:
    """Normalize a column's missing values to null, preserving its type."""
    return nan_to_null(quoted(field.name), field.dataType)


def nan_to_null(value: Sql, data_type: DataType) -> Sql:
    """Replace NaN with null, leaving non-floating-point values unchanged."""
    return (
        f"if(isnan({value}), NULL, {value})" if data_type in _FLOATING_TYPES else value
    )


def is_missing(field: StructField) -> Sql:
    """Return a predicate that is true where the column is null or NaN."""
    column = quoted(field.name)
    return (
        f"(isnull({column}) OR isnan({column}))"
        if is_floating(field)
        else f"isnull({column})"
    )


def non_finite_to_null(number: Sql) -> Sql:
    """Replace NaN and infinite doubles with null. Spark orders NaN above infinity."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def finite(field: StructField) -> Sql:
    """Cast a numeric column to double, replacing non-finite values with null."""
    return finite_value(quoted(field.name), field.dataType)


def finite_value(value: Sql, data_type: DataType) -> Sql:
    """Cast a numeric expression to double, replacing non-finite values with null."""
    as_double = f"double({value})"
    return non_finite_to_null(as_double) if data_type in _FLOATING_TYPES else as_double
