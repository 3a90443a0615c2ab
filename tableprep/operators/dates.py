"""Date feature operators. Each is a single projection, and invalid strings yield null, not errors.

Strings are parsed strictly unless the caller specifies ``formats``, such as ``dd/MM/yyyy``.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tableprep.functions.columns import DATE, TEXT, add_columns, get_fields_by_name
from tableprep.functions.dates import (
    DAY_TYPE,
    SATURDAY_SUNDAY,
    date_feature,
    days_between,
    parse_day,
    parse_formats,
    validate_feature,
)
from tableprep.functions.sql import quoted


@dataclass(frozen=True)
class FittedDates:
    """The detected or configured date columns, and the feature to extract from them."""

    columns: list[str]
    feature: str
    weekend: list[int]
    formats: list[str] = field(default_factory=list)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the extracted feature for each column."""
        return extract_date_columns(
            df, self.columns, self.feature, weekend=self.weekend, formats=self.formats
        )

    def involved(self) -> list[str]:
        """Return the input and output column names."""
        return [
            *self.columns,
            *(feature_name(name, self.feature) for name in self.columns),
        ]


@dataclass(frozen=True)
class FittedDuration:
    """The (start, end) column pairs for which to compute durations in days."""

    pairs: list[list[str]]
    formats: list[str] = field(default_factory=list)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a duration column for each pair."""
        for start, end in self.pairs:
            df = date_duration(df, start, end, formats=self.formats)
        return df

    def involved(self) -> list[str]:
        """Return the input and output column names."""
        return [name for pair in self.pairs for name in (*pair, duration_name(*pair))]


def feature_name(name: str, feature: str) -> str:
    """Return the default output column name for an extracted feature."""
    return f"{name}_{feature}_extracted"


def duration_name(start: str, end: str) -> str:
    """Return the default output column name for the duration between two columns."""
    return f"{start}_{end}_duration"


def parse_dates(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Add ``<column>_parsed`` by strictly parsing ``yyyy-MM-dd``. Invalid dates become null."""
    fields = get_fields_by_name(df.schema, columns, TEXT)
    return add_columns(
        df, {f"{f.name}_parsed": parse_day(quoted(f.name)) for f in fields}
    )


def recover_dates(
    df: DataFrame,
    columns: str | Sequence[str],
    formats: Sequence[str],
    count_col: str = "n_unread",
) -> DataFrame:
    """Add ``<column>_parsed`` for timestamps in any of ``formats``, in UTC if they have a zone.

    The ``count_col`` column counts each row's non-null values that match none of the formats.
    """
    if not formats:
        raise ValueError("name at least one date format")
    names = [column.name for column in get_fields_by_name(df.schema, columns, TEXT)]
    parsed_df = add_columns(
        df, {f"{n}_parsed": parse_formats(quoted(n), formats) for n in names}
    )
    failures = (
        f"int(isnotnull({quoted(n)}) AND isnull({quoted(f'{n}_parsed')}))"
        for n in names
    )
    return add_columns(parsed_df, {count_col: " + ".join(failures) or "0"})


def extract_date_feature(
    df: DataFrame,
    name: str,
    feature: str,
    output: str | None = None,
    weekend: Collection[int] = SATURDAY_SUNDAY,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Add the year, month, day, hour, minute, second or weekday label of one column."""
    (column,) = get_fields_by_name(df.schema, name, DATE, TEXT)
    feature_expr = date_feature(column, feature, weekend, formats)
    return add_columns(df, {output or feature_name(name, feature): feature_expr})


def extract_date_columns(
    df: DataFrame,
    columns: str | Sequence[str],
    *features: str,
    weekend: Collection[int] = SATURDAY_SUNDAY,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_<feature>_extracted`` for each date, timestamp or text column and feature."""
    if not features:
        raise ValueError("name at least one date feature")
    for feature in features:
        validate_feature(feature, weekend)
    feature_exprs = {
        feature_name(column.name, feature): date_feature(
            column, feature, weekend, formats
        )
        for column in get_fields_by_name(df.schema, columns, DATE, TEXT)
        for feature in features
    }
    return add_columns(df, feature_exprs)


def date_day_type(
    df: DataFrame,
    name: str,
    weekend: Collection[int] = SATURDAY_SUNDAY,
    output: str | None = None,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Label each row ``weekday`` or ``weekend``. The weekend is a set of ISO day numbers."""
    return extract_date_feature(df, name, DAY_TYPE, output, weekend, formats)


def date_duration(
    df: DataFrame,
    start: str,
    end: str,
    output: str | None = None,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Add the signed number of calendar days from ``start`` to ``end``."""
    (start_field,), (end_field,) = (
        get_fields_by_name(df.schema, name, DATE, TEXT) for name in (start, end)
    )
    days = days_between(start_field, end_field, formats)
    return add_columns(df, {output or duration_name(start, end): days})
