"""Advisers choose a step's action for columns that the caller did not configure."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tableprep.operators.recommend import NONE
from tableprep.report import Report


class Adviser(Protocol):
    """Interface called by the fill, date, text and scaling steps for advice on their input."""

    def advise(self, step: str, df: DataFrame, rule_advice: Report) -> Report:
        """Revise the rule-based advice, which has one row per column, including its profile."""


@dataclass(frozen=True)
class RuleBasedAdviser:
    """Adviser that follows the built-in rules."""

    def advise(self, step: str, df: DataFrame, rule_advice: Report) -> Report:
        """Return the rule-based advice unchanged."""
        return rule_advice


RULE_BASED_ADVISER = RuleBasedAdviser()


def with_rules_source(advice: Report) -> Report:
    """Add a ``source`` column that attributes each row of advice to the built-in rules."""
    rows = [row | {"source": "rules"} for row in advice.rows]
    return Report(f"{advice.schema}, source string", rows)


def override_advice(
    rule_advice: Report, source: str, overrides: Mapping[str, tuple[str, str]]
) -> Report:
    """Replace each column's action and reason with another adviser's, preserving the profile.

    Columns not in ``overrides`` get the action ``none``.
    """
    rows = []
    for row in rule_advice.rows:
        action, reason = overrides.get(
            row["column_name"], (NONE, "the adviser did not pick it")
        )
        rows.append(row | {"action": action, "reason": reason, "source": source})
    return Report(rule_advice.schema, rows)
