"""Parsing and calendar feature extraction for dates, timestamps and date strings.

Strings are matched against a strict pattern before casting, because Spark's cast alone would parse
a postcode such as ``12345`` as a year and ignore trailing characters after a date.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql.types import DateType, StructField

from tableprep.functions.columns import TEXT, get_type_kind, validate_option
from tableprep.functions.sql import Sql, case, literal, matches, quoted, texts

# ISO day numbers, from Monday = 1 to Sunday = 7.
SATURDAY_SUNDAY = (6, 7)
FRIDAY_SATURDAY = (5, 6)

DAY_TYPE = "weekday"
_TIME_PARTS = ("hour", "minute", "second")
FEATURES = ("year", "month", "day", *_TIME_PARTS, DAY_TYPE)

_DATE_PATTERN = r"(?!0000)\d{4}-(?:0[123456789]|1[012])-(?!00)(?:[012]\d|3[01])"
_TIME_PATTERN = r"(?:[01]\d|2[0123]):[012345]\d(?::[012345]\d(?:\.\d+)?)?"
_DATE_ONLY_PATTERN = rf"\A{_DATE_PATTERN}\z"
_DATE_TEXT_PATTERN = rf"\A *{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})? *\z"
_OFFSET_PATTERN = r"[-+](?:[01]\d|2[0123]):[012345]\d"
_INSTANT_PATTERN = (
    rf"\A *{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:Z|{_OFFSET_PATTERN})?)? *\z"
)

# Regex for each supported date format token.
_FORMAT_FIELDS = {
    "yyyy": r"(?!0000)(?<y>\d{4})",
    "MM": r"(?<M>\d\d)",
    "M": r"(?<M>\d\d?)",
    "dd": r"(?<d>\d\d)",
    "d": r"(?<d>\d\d?)",
}


def validate_feature(feature: str, weekend: Collection[int] = SATURDAY_SUNDAY) -> None:
    """Raise ``ValueError`` for an unknown feature or a weekend day outside 1 to 7."""
    validate_option("date feature", feature, FEATURES)
    for day in weekend:
        validate_option("weekend day", day, range(1, 8))


def validate_formats(formats: Sequence[str]) -> None:
    """Raise ``ValueError`` for any format that :func:`parse_formats` does not support."""
    for day_format in formats:
        _format_to_regex(day_format)


def parse_day(text: Sql) -> Sql:
    """Parse a string that is exactly a valid ``yyyy-MM-dd`` date; otherwise return null."""
    return f"if({matches(text, _DATE_ONLY_PATTERN)}, try_cast({text} AS date), NULL)"


def parse_date_text(text: Sql) -> Sql:
    """Parse a date string as ``timestamp_ntz``, returning null for invalid input.

    Accepts a valid ``yyyy-MM-dd`` date, optionally followed by a space or ``T`` and
    ``HH:mm[:ss[.fraction]]``. Leading and trailing spaces are allowed.
    """
    return f"if({matches(text, _DATE_TEXT_PATTERN)}, try_cast({text} AS timestamp_ntz), NULL)"


def parse_instant(text: Sql) -> Sql:
    """Parse a date string as ``timestamp_ltz``, allowing ``Z`` or an offset such as ``+01:00``."""
    return f"if({matches(text, _INSTANT_PATTERN)}, try_cast({text} AS timestamp_ltz), NULL)"


def parse_formats(text: Sql, formats: Sequence[str]) -> Sql:
    """Parse a timestamp using the first format that yields a valid date; otherwise return null.

    A format combines ``yyyy``, ``MM`` or ``M``, and ``dd`` or ``d``, as in ``d.M.yyyy``. The date
    may be followed by a time as in :func:`parse_date_text`, with an optional ``Z`` or offset. Zoned
    times are converted to UTC and others are unchanged, so the session time zone has no effect.
    """
    candidates = []
    for pattern in map(_format_to_regex, formats):
        as_iso = f"regexp_replace({text}, {literal(pattern)}, {literal('${y}-${M}-${d}${time}')})"
        candidates.append(
            case([(matches(text, pattern), f"try_cast({as_iso} AS timestamp_ntz)")])
        )
    offset = f"regexp_extract({text}, {literal(rf'[ T]{_TIME_PATTERN}({_OFFSET_PATTERN}) *\z')})"
    offset_interval = (
        f"CAST(nvl(nullif({offset}, ''), '0:00') AS INTERVAL HOUR TO MINUTE)"
    )
    return f"(coalesce({', '.join(candidates)}) - {offset_interval})"


def parse_utc(text: Sql) -> Sql:
    """Parse a date string as ``timestamp_ntz``, converting to UTC only if it specifies a zone."""
    return parse_formats(text, ["yyyy-MM-dd"])


def as_datetime(field: StructField, formats: Sequence[str] = ()) -> Sql:
    """Parse a string column using ``formats`` (default ISO); pass dates and timestamps through."""
    column = quoted(field.name)
    if get_type_kind(field.dataType) != TEXT:
        return column
    return parse_formats(column, formats) if formats else parse_date_text(column)


def date_feature(
    field: StructField,
    feature: str,
    weekend: Collection[int] = SATURDAY_SUNDAY,
    formats: Sequence[str] = (),
) -> Sql:
    """Extract one of :data:`FEATURES`, returning null for missing or invalid dates.

    ``weekday`` yields the label ``weekday`` or ``weekend``; the other features are numeric.
    """
    validate_feature(feature, weekend)
    datetime_expr = as_datetime(field, formats)
    if feature == DAY_TYPE:
        labels = texts(
            "weekend" if day in weekend else "weekday" for day in range(1, 8)
        )
        return f"get({labels}, weekday({datetime_expr}))"
    if feature in _TIME_PARTS and isinstance(field.dataType, DateType):
        # Spark's implicit cast would give 01:00 when DST skips midnight in the session time zone.
        return f"if(isnull({datetime_expr}), NULL, 0)"
    return f"{feature}({datetime_expr})"


def days_between(
    start: StructField, end: StructField, formats: Sequence[str] = ()
) -> Sql:
    """Count calendar days from start to end, ignoring time of day; negative if end is earlier."""
    return f"datediff({as_datetime(end, formats)}, {as_datetime(start, formats)})"


def _format_to_regex(day_format: str) -> str:
    tokens = re.findall(r"y+|M+|d+|[^yMd]", day_format)
    fields = [token for token in tokens if token.isalpha()]
    if sorted(token[0] for token in fields) != ["M", "d", "y"] or set(fields) - set(
        _FORMAT_FIELDS
    ):
        raise ValueError(
            f"a date format needs yyyy, MM or M, and dd or d, not {day_format!r}"
        )
    date_pattern = "".join(
        _FORMAT_FIELDS.get(token) or re.escape(token) for token in tokens
    )
    return rf"\A *{date_pattern}(?:(?<time>[ T]{_TIME_PATTERN})(?:Z|{_OFFSET_PATTERN})?)? *\z"
