"""Spark column expression helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, functions as F

from tableprep.functions.sql import quoted


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return F.col(quoted(name))


def sanitized_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def deterministic_uniform(*values: Column) -> Column:
    """Hash the given values to a deterministic, uniformly distributed number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def build_struct(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(body: Callable[..., Column], *values: Column) -> Column:
    """Evaluate ``values`` once and pass them to ``body``.

    Spark would otherwise re-evaluate them for each reference or array element.
    """
    if len(values) == 1:
        return F.transform(F.array(*values), lambda value: body(value))[0]
    bindings = {f"v{i}": value for i, value in enumerate(values)}
    return let(
        lambda struct: body(*(struct[name] for name in bindings)),
        build_struct(**bindings),
    )
