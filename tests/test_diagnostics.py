"""Tests for missing-value patterns, outliers and preparation impact against Python references."""

import random
import statistics
from math import inf, nan

import pytest
from pyspark.sql.functions import col

from tableprep.operators.impact import (
    compare_fill_strategies,
    profile_drift,
    text_cleaning_impact,
)
from tableprep.operators.impute import impute_numeric
from tableprep.operators.outliers import fit_zscore_without_outliers
from tableprep.operators.patterns import choose_columns_to_drop, missing_patterns
from tableprep.operators.profile import profile_numeric
from tests.support.compare import assert_same_rows, by_column, collect_sorted_rows


def test_missing_patterns_span_multiple_bitmasks(frame):
    null_indices = [{0, 62, 63, 129}, {0, 62, 63, 129}, set(), {64}]
    rows = [
        tuple(None if i in missing else 1 for i in range(130))
        for missing in null_indices
    ]
    df = frame(", ".join(f"c{i} int" for i in range(130)), *rows)
    assert collect_sorted_rows(missing_patterns(df)) == [
        ("", 0, 1, 0.25),
        ("c0,c62,c63,c129", 4, 2, 0.5),
        ("c64", 1, 1, 0.25),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_columns_to_drop_are_chosen_greedily(frame, seed):
    rng, names = random.Random(seed), list("fedcba")
    rows = [
        {name: None if rng.random() < 0.45 else 1 for name in names} for _ in range(20)
    ]
    df = frame(
        ", ".join(f"{name} int" for name in names), *(tuple(r.values()) for r in rows)
    )

    def count_complete(columns):
        return sum(all(row[name] for name in columns) for row in rows)

    remaining = set(names)
    expected = [(0, None, count_complete(names), 20)]
    while count_complete(remaining) < 16:
        to_drop = min(
            remaining,
            key=lambda name: (
                -count_complete(remaining - {name}),
                count_complete([name]),
                name,
            ),
        )
        remaining.remove(to_drop)
        expected.append((len(expected), to_drop, count_complete(remaining), 20))
    assert collect_sorted_rows(choose_columns_to_drop(df)) == expected


def clip_by_hand(values):
    remaining, iterations = values, 0
    while iterations < 20 and len(set(remaining)) > 1:
        mean, stddev = statistics.mean(remaining), statistics.stdev(remaining)
        inliers = [x for x in remaining if abs(x - mean) <= 3 * stddev]
        if inliers == remaining:
            break
        remaining, iterations = inliers, iterations + 1
    return (
        len(values),
        iterations,
        len(remaining),
        statistics.mean(remaining),
        statistics.stdev(remaining),
    )


def test_outlier_removal_matches_reference_sigma_clipping(frame):
    rng = random.Random(2)
    columns = {
        "skewed": [round(rng.lognormvariate(0, 2), 1) for _ in range(200)],
        "far_from_zero": [1e12 + rng.random() for _ in range(199)] + [1e40],
        "endless": [rng.random() for _ in range(170)]
        + [100.0**i for i in range(1, 31)],
        "turns_constant": [0.1] * 199 + [5.0],
    }
    rows = [*zip(*columns.values(), strict=True), (nan, inf, -inf, None)]
    df = frame(", ".join(f"{name} double" for name in columns), *rows)
    fitted = by_column(
        fit_zscore_without_outliers(df, list(columns)),
        "n",
        "rounds",
        "n_kept",
        "mean",
        "stddev",
    )
    assert fitted["endless"][1] == 20
    assert_same_rows(fitted.values(), map(clip_by_hand, columns.values()))


@pytest.mark.parametrize("strategy", ["min", "max", "mode"])
def test_fill_strategy_comparison_matches_imputed_statistics(frame, strategy):
    df = frame(
        "x double, one int",
        (1.0, 4),
        (2.0, None),
        (2.0, None),
        (9.0, None),
        (nan, None),
    )
    predicted = compare_fill_strategies(df).filter(col("strategy") == strategy)
    actual = profile_numeric(impute_numeric(df, strategy))
    columns = ("column_name", "mean", "stddev")
    assert_same_rows(
        collect_sorted_rows(predicted, *columns), collect_sorted_rows(actual, *columns)
    )


def test_cleaning_impact_counts_code_points_and_merged_values(frame):
    long_text = "word " * 50
    df = frame(
        "t string",
        None,
        "",
        "a",
        "a1",
        "a1",
        "1 \U0001f600",
        long_text,
        long_text + "!",
        long_text + "?",
    )
    assert collect_sorted_rows(text_cleaning_impact(df)) == [("t", 1, 5, 1, 6, 7, 4)]


def test_drift_counts_values_outside_baseline_range(frame):
    baseline_df = frame("x double, y int", (1.0, None), (3.0, None))
    current_df = frame("x double, y int", (0.0, 1), (3.0, 1), (inf, 1), (nan, 1))
    assert collect_sorted_rows(profile_drift(baseline_df, current_df)) == [
        ("x", 0.0, 0.25, 2.0, 1.5, 1, False),
        ("y", 1.0, 0.0, None, 1.0, 0, True),
    ]


def test_excludes_outliers_whose_squares_overflow(frame):
    df = frame("x double", *[1.0, 3.0] * 20, 1e200, -1.7e308)
    fitted = fit_zscore_without_outliers(df, ["x"]).first()
    assert (fitted.rounds, fitted.n_kept, fitted.mean) == (2, 40, 2)
