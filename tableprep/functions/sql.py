"""Safe quoting of Spark SQL identifiers and literals. All data enters expressions through here."""

import re
from collections.abc import Iterable

Sql = str

# String literals limited to these characters parse identically under every parser setting.
_PLAIN_TEXT_PATTERN = re.compile(r"[\w .,:%/+=-]*", re.ASCII)


def quoted(name: str) -> Sql:
    """Quote a top-level column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> Sql:
    """Build a SQL literal. Strings with special characters are hex-encoded to avoid escaping."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return f"({value})"
    return (
        f"'{value}'"
        if _PLAIN_TEXT_PATTERN.fullmatch(value)
        else f"string(X'{value.encode().hex()}')"
    )


def array(elements: Iterable[Sql], element_type: str) -> Sql:
    """Build an array expression that keeps its element type even when empty."""
    return f"CAST(array({', '.join(elements)}) AS array<{element_type}>)"


def texts(values: Iterable[str]) -> Sql:
    """Build an array of string literals."""
    return array(map(literal, values), "string")


def case(branches: Iterable[tuple[Sql, Sql]], otherwise: Sql = "NULL") -> Sql:
    """Build a ``CASE WHEN`` expression from ``(condition, value)`` pairs."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def matches(text: Sql, pattern: str) -> Sql:
    """Return a predicate that is true where the text contains a match for a Java regex."""
    return f"rlike({text}, {literal(pattern)})"


def clamp(number: Sql, low: float, high: float) -> Sql:
    """Clamp a non-null number to ``[low, high]``."""
    return f"least(greatest({number}, {literal(low)}), {literal(high)})"
