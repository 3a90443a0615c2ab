"""Helpers for inspecting physical query plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return re.split(r"\n\+- == Initial Plan ==", buffer.getvalue())[0]


def downstream_operators(plan: str, substring: str) -> str:
    """Return the operators downstream of the first plan node containing `substring`."""
    lines = plan[: plan.index(substring)].splitlines()
    ancestors = []
    depth = len(lines[-1]) - len(lines[-1].lstrip(" :+-"))
    for line in reversed(lines):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            ancestors, depth = [*ancestors, line], indent
    return "\n".join(ancestors)
