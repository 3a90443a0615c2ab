"""The two scaling formulas, as plain arithmetic that stays inside generated code."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from tableprep.functions.columns import validate_option
from tableprep.functions.sql import Sql, literal

MINMAX = "minmax"
ZSCORE = "zscore"
METHODS = (MINMAX, ZSCORE)


@dataclass(frozen=True)
class Scaler:
    """A scaling method. ``low`` and ``high`` are the target range of ``minmax``.

    Both methods measure a value from an *origin* in *units*: from the minimum in lengths of the
    range, or from the mean in sample standard deviations. Everything is halved first, which is
    exact and keeps the range between two huge doubles of opposite sign from overflowing.
    """

    method: str = MINMAX
    low: float = 0.0
    high: float = 1.0

    def __post_init__(self) -> None:
        validate_option("scaling method", self.method, METHODS)
        if not -math.inf < self.low < self.high < math.inf:
            raise ValueError(
                f"the range must start below its end, not [{self.low}, {self.high}]"
            )
        if self.method == ZSCORE and (self.low, self.high) != (0, 1):
            raise ValueError("only minmax scaling takes a range")

    @classmethod
    def of(cls, method: "str | Scaler") -> "Scaler":
        """Accept a method's name in place of a scaler."""
        return method if isinstance(method, Scaler) else cls(method)

    def origin_and_half_unit(self, statistics: Mapping[str, Sql]) -> tuple[Sql, Sql]:
        """Derive both from ``min``, ``max``, ``mean`` and ``stddev``; null without values."""
        low, high = statistics["min"], statistics["max"]
        if self.method == ZSCORE:
            return (
                statistics["mean"],
                f"if({low} = {high}, 0, {statistics['stddev']} / 2)",
            )
        return low, f"({high} / 2 - {low} / 2)"

    def scale(self, number: Sql, origin: Sql, half_unit: Sql) -> Sql:
        """Scale a double. A constant column, whose unit is 0, lands on the middle of the scale."""
        position = f"({number} * 0.5D - {origin} * 0.5D) / {half_unit}"
        if (self.low, self.high) != (0, 1):
            position = (
                f"{position} * {literal(self._width())} + {literal(float(self.low))}"
            )
        middle = 0.0 if self.method == ZSCORE else (self.low + self.high) / 2
        return (
            f"if({half_unit} = 0, nvl2({number}, {literal(middle)}, NULL), {position})"
        )

    def _width(self) -> float:
        """The range's width, rounded down if the maximum would otherwise overshoot the range."""
        width = float(self.high - self.low)
        return width if self.low + width <= self.high else math.nextafter(width, 0)
