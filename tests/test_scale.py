"""Tests for numeric feature scaling."""

import random
import statistics
from math import inf, nan

import pytest
from pyspark.ml.feature import MinMaxScaler, StandardScaler
from pyspark.ml.linalg import DenseVector

from tableprep.functions.scaling import Scaler
from tableprep.operators.scale import (
    fit_scale,
    scale_columns,
    scale_minmax,
    scale_zscore,
    to_vector,
)
from tests.support.compare import collect_sorted_rows, collect_column


def test_minmax_and_zscore_scaling(frame):
    df = frame("x bigint", 10, 20, 30)
    assert collect_column(scale_minmax(df, "x"), "normalized_x") == [0.0, 0.5, 1.0]
    assert collect_column(scale_zscore(df, "x", output="z"), "z") == [-1.0, 0.0, 1.0]


@pytest.mark.parametrize("method", [Scaler("minmax", -3, 5), Scaler("zscore")])
def test_scaling_matches_mllib(frame, method):
    rng = random.Random(5)
    df = to_vector(
        frame("x double", *(rng.lognormvariate(0, 2) for _ in range(200))), "x"
    )
    column_params = {"inputCol": "x_vector", "outputCol": "expected"}
    if method.method == "minmax":
        estimator = MinMaxScaler(min=-3, max=5, **column_params)
    else:
        estimator = StandardScaler(withMean=True, **column_params)
    for row in estimator.fit(df).transform(scale_columns(df, ["x"], method)).collect():
        assert row.normalized_x == pytest.approx(row.expected[0])


def test_missing_and_infinite_values_are_excluded_from_fit_and_scale_to_null(frame):
    scaled_df = scale_minmax(frame("x double", 2.0, None, nan, inf, 4.0), "x")
    assert collect_column(scaled_df, "normalized_x") == [0.0, None, None, None, 1.0]


@pytest.mark.parametrize("values", [[0.1] * 7, [0.1]], ids=["constant", "single"])
def test_constant_column_scales_to_midpoint(frame, values):
    df = frame("x double", *values, None)
    assert collect_column(scale_minmax(df, "x", 2, 6), "normalized_x") == [4.0] * len(
        values
    ) + [None]
    assert collect_column(scale_zscore(df, "x"), "normalized_x") == [0.0] * len(
        values
    ) + [None]


def test_extreme_integers_do_not_overflow(frame):
    scaled_df = scale_minmax(frame("x bigint", -(2**63), 0, 2**63 - 1), "x")
    assert collect_column(scaled_df, "normalized_x") == [0.0, 0.5, 1.0]


@pytest.mark.parametrize("first", [2**63 - 3, 10**18, -(2**63)])
def test_large_consecutive_integers_do_not_lose_precision(frame, first):
    df = frame("x bigint", first, first + 1, first + 2, None)
    assert collect_column(scale_minmax(df, "x"), "normalized_x") == [
        0.0,
        0.5,
        1.0,
        None,
    ]
    assert collect_column(scale_zscore(df, "x"), "normalized_x") == [
        -1.0,
        0.0,
        1.0,
        None,
    ]
    stats = fit_scale(df, {"x": "zscore"}).describe("x")
    assert (stats["mean"], stats["stddev"]) == (float(first), 1.0)


@pytest.mark.parametrize(("low", "high"), [(0.3, 0.9), (-0.1, 0.2), (0.1, 0.3)])
def test_minmax_output_stays_within_target_range(frame, low, high):
    scaled_min, scaled_max = collect_column(
        scale_minmax(frame("x int", 1, 8), "x", low, high), "normalized_x"
    )
    assert (
        scaled_min == low and scaled_max <= high and scaled_max == pytest.approx(high)
    )


def test_new_values_are_not_clipped_and_unfitted_column_scales_to_null(frame):
    fitted = fit_scale(
        frame("x int, y int", (0, None), (10, None)), {"x": "minmax", "y": "zscore"}
    )
    assert collect_sorted_rows(fitted.apply(frame("x int, y int", (20, 1)))) == [
        (20, 1, 2.0, None)
    ]


def test_to_vector_preserves_zero_and_maps_missing_to_null(frame):
    vectors = collect_column(
        to_vector(frame("x double", 0.0, nan, None), "x"), "x_vector"
    )
    assert vectors == [DenseVector([0.0]), None, None]


@pytest.mark.parametrize(
    "arguments",
    [
        ("minmax", 1, 1),
        ("minmax", 2, 1),
        ("minmax", 0, nan),
        ("zscore", 2, 3),
        ("log",),
    ],
)
def test_invalid_scalers_are_rejected(arguments):
    with pytest.raises(ValueError, match="range|method"):
        Scaler(*arguments)


def test_output_column_collision_is_rejected(frame):
    with pytest.raises(ValueError, match="already has"):
        scale_minmax(frame("x int, Normalized_X int", (1, 1)), "x")


@pytest.mark.parametrize("values", [[1.0, 2.0, 1e200], [1.5e308, 1.7e308, 0.0, -1e308]])
def test_values_whose_squares_overflow_are_standardized(frame, values):
    mean = statistics.mean(values)
    stddev = statistics.stdev(values)
    scaled = collect_column(
        scale_zscore(frame("x double", *values), "x"), "normalized_x"
    )
    assert scaled == pytest.approx([x / stddev - mean / stddev for x in values])
