"""Shared aggregate expressions for profiling."""

from tableprep.functions.missing import non_finite_to_null
from tableprep.functions.sql import Sql, literal

SUMMARY_STATS_SCHEMA = "n bigint, mean double, stddev double, min double, max double"

SUM_SCALE_FACTOR = 2.0**48
SQUARE_SCALE_FACTOR = 2.0**540


def describe(number: Sql) -> dict[str, Sql]:
    """Build count, mean, sample standard deviation, min and max aggregates for a finite double.

    Rounding error gives a constant column a standard deviation near 1e-17, which would inflate its
    z-scores. Constant columns are therefore detected by comparing min and max.

    Values are scaled down before summing, which is exact and prevents overflow. Squares overflow
    beyond about 1e154; the standard deviation then uses scaled squares of only very large values.
    """
    varies = f"min({number}) < max({number})"
    n = f"count({number})"
    mean = f"(sum({number} * {literal(1 / SUM_SCALE_FACTOR)}) / {n} * {literal(SUM_SCALE_FACTOR)})"
    scale = literal(SQUARE_SCALE_FACTOR)
    sum_sq = f"sum(if(abs({number}) > 1e100, power({number} / {scale}, 2), 0))"
    fallback = f"sqrt(greatest({sum_sq} - {n} * power({mean} / {scale}, 2), 0) / ({n} - 1)) * {scale}"
    stddev = f"coalesce({non_finite_to_null(f'stddev_samp({number})')}, {fallback})"
    return {
        "n": n,
        "mean": f"if({varies}, {mean}, min({number}))",
        "stddev": f"if({varies}, {stddev}, if({n} > 1, 0, NULL))",
        "min": f"min({number})",
        "max": f"max({number})",
    }


def count_where(condition: Sql) -> Sql:
    """Count matching rows. Avoids ``count_if``, which can evaluate a costly condition twice."""
    return f"count(if({condition}, 1, NULL))"


def percentage(count: Sql, total: Sql) -> Sql:
    """Compute 100 * count / total to two decimals, rounding half up with exact integer math."""
    return (
        f"if({total} > 0, (({count} * 20000 + {total}) div ({total} * 2)) / 100D, NULL)"
    )
