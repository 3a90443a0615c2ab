"""Sigma-clipped standardization statistics, robust to outliers such as data entry errors."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, functions as F

from tableprep.functions.columns import NUMERIC, get_fields_by_name
from tableprep.functions.missing import finite
from tableprep.functions.sql import array, literal
from tableprep.operators.aggregate import unpivot_values
from tableprep.report import Report
from tableprep.sources.locations import staged

_RESULT_SCHEMA = "column_name string, n bigint, rounds int, n_kept bigint, mean double, stddev double"

# Sums of squares lose precision when centred many standard deviations away from the mean.
_MAX_CENTRE_OFFSET = 30

# The second pass has the right scale unit and an in-range centre; the third is centred on the mean.
_MAX_CENTRING_PASSES = 3

# Values with a magnitude above _HUGE are divided by _HUGE_UNIT before squaring to avoid
# overflow.
_HUGE, _HUGE_UNIT = 2.0**450, 2.0**560


@dataclass(frozen=True)
class _ClipInterval:
    """A column's current clipping bounds, estimated mean and scale unit."""

    low: float = -math.inf
    high: float = math.inf
    centre: float = 0.0
    unit: float = 1.0


@dataclass(frozen=True)
class _InlierStats:
    """Statistics of the values within a clipping interval."""

    n: int = 0
    mean: float | None = None
    stddev: float | None = None
    smallest: float | None = None
    largest: float | None = None


def fit_zscore_without_outliers(
    df: DataFrame, columns: Sequence[str], deviations: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Fit z-score statistics using iterative sigma clipping.

    Each pass excludes values more than ``deviations`` standard deviations from the inlier mean.
    Columns are clipped independently and converge when a pass would remove nothing. The result has
    each column's finite value count ``n``, the number of passes that removed values, and the
    inliers' ``n_kept``, ``mean`` and sample ``stddev``.

    The table is scanned once to compute value counts. Each pass is one aggregation over those
    counts for all columns that have not converged.
    """
    if not deviations >= 1:
        raise ValueError(f"deviations must be at least 1, not {deviations!r}")
    fields = get_fields_by_name(df.schema, columns, NUMERIC)
    cells = (
        unpivot_values(df, list(map(finite, fields)), "double")
        .toDF("position", "x")
        .dropna()
    )

    with staged(cells.groupBy("position", "x").count()) as counts:
        intervals = dict.fromkeys(range(len(fields)), _ClipInterval())
        initial_stats = _compute_inlier_stats(counts, intervals)
        stats, passes = dict(initial_stats), dict.fromkeys(intervals, 0)
        for pass_number in range(1, max_passes + 1):
            narrowed = {
                i: _narrow_interval(interval, stats[i], deviations)
                for i, interval in intervals.items()
            }
            intervals = {i: interval for i, interval in narrowed.items() if interval}
            if not intervals:
                break
            stats |= _compute_inlier_stats(counts, intervals)
            passes |= dict.fromkeys(intervals, pass_number)

    rows = [
        {
            "column_name": field.name,
            "n": initial_stats[i].n,
            "rounds": passes[i],
            "n_kept": stats[i].n,
            "mean": stats[i].mean,
            "stddev": stats[i].stddev,
        }
        for i, field in enumerate(fields)
    ]
    return Report(_RESULT_SCHEMA, rows).to_frame(df.sparkSession)


def _narrow_interval(
    interval: _ClipInterval, stats: _InlierStats, deviations: float
) -> _ClipInterval | None:
    """Return the clipping interval for the next pass, or None if it would remove nothing."""
    if not stats.stddev:
        return None
    low = stats.mean - deviations * stats.stddev
    high = stats.mean + deviations * stats.stddev
    if not (stats.smallest < low or stats.largest > high):
        return None
    return _ClipInterval(max(low, interval.low), min(high, interval.high), stats.mean)


def _compute_inlier_stats(
    counts: DataFrame, intervals: Mapping[int, _ClipInterval]
) -> dict[int, _InlierStats]:
    """Compute statistics per interval, recentring and retrying those that are ill-conditioned."""
    stats: dict[int, _InlierStats] = {}
    for _ in range(_MAX_CENTRING_PASSES):
        if not intervals:
            break
        stats |= _compute_centred_stats(counts, intervals)
        intervals = {
            i: replace(interval, centre=stats[i].mean, unit=_scale_unit_for(stats[i]))
            for i, interval in intervals.items()
            if stats[i].smallest != stats[i].largest
            and not _is_well_conditioned(interval, stats[i])
        }
    return stats


def _scale_unit_for(stats: _InlierStats) -> float:
    return _HUGE_UNIT if max(-stats.smallest, stats.largest) > _HUGE else 1.0


def _is_well_conditioned(interval: _ClipInterval, stats: _InlierStats) -> bool:
    spread = min(stats.stddev, stats.largest - stats.smallest)
    is_centred = abs(stats.mean - interval.centre) <= _MAX_CENTRE_OFFSET * spread
    return is_centred and interval.unit == _scale_unit_for(stats)


def _compute_centred_stats(
    counts: DataFrame, intervals: Mapping[int, _ClipInterval]
) -> dict[int, _InlierStats]:
    # A single map literal keeps the intervals out of the generated code, so all passes reuse it.
    entries = ", ".join(
        f"{i}, {array(map(literal, astuple(interval)), 'double')}"
        for i, interval in intervals.items()
    )
    sums = (
        counts.selectExpr("*", f"map({entries})[position] AS window")
        .filter("x BETWEEN window[0] AND window[1]")
        .selectExpr(
            "position", "x", "count", "x / window[3] - window[2] / window[3] AS d"
        )
        .groupBy("position")
        .agg(
            F.expr(
                "struct(sum(count), sum(count * d), sum(count * d * d), min(x), max(x))"
            )
        )
    )
    stats = dict.fromkeys(intervals, _InlierStats())
    for i, (n, sum_deltas, sum_squares, min_value, max_value) in sums.collect():
        if min_value == max_value:
            mean, stddev = min_value, 0.0 if n > 1 else None
        else:
            centre = intervals[i].centre
            unit = intervals[i].unit
            mean = min(max(min_value, centre + sum_deltas / n * unit), max_value)
            stddev = (
                math.sqrt(max(0.0, sum_squares - sum_deltas * sum_deltas / n) / (n - 1))
                * unit
            )
        stats[i] = _InlierStats(n, mean, stddev, min_value, max_value)
    return stats
