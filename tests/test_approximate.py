"""Tests that approximate profiles match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tableprep.jobs import profiling
from tableprep.operators.approximate import (
    approx_column_modes,
    approx_distinct_counts,
    approx_numeric_quartiles,
    sampled_missing_profile,
)
from tableprep.operators.profile import profile_missing
from tableprep.sources.tables import read_table
from tests.support.compare import by_column

parametrize_tables = pytest.mark.parametrize(
    "tables", ["sf0.01", "hostile", "empty", "null"]
)


def non_missing_values(input_dir, table_name, column):
    values = pq.read_table(f"{input_dir}/{table_name}.parquet", columns=[column])[
        column
    ].to_pylist()
    return [x for x in values if x is not None and x == x]


def assert_near_mode(row, values):
    counts = Counter(values)
    tolerance = len(values) / 1000
    assert row.n_present == len(values)
    if not values:
        assert (row.mode_value, row.mode_count) == (None, 0)
        return
    assert counts[row.mode_value] >= max(1, max(counts.values()) - tolerance)
    assert (
        row.mode_count >= 1
        and abs(row.mode_count - counts[row.mode_value]) <= tolerance
    )


@parametrize_tables
def test_review_modes_within_error_bounds(spark, data_dir, tables):
    rows = profiling.approx_column_modes(spark, data_dir(tables)).collect()
    assert len(rows) == 6
    for row in rows:
        assert_near_mode(
            row, non_missing_values(data_dir(tables), "reviews", row.column_name)
        )


def test_modes_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 90_000, 1, 3).selectExpr(
        "string(id) AS unique",
        "if(id % 400 = 0, '', string(id)) AS rare",
        "repeat('x', 200) || if(id % 400 = 0, 0, id) AS long",
        "repeat('x', 200) || id AS long_and_unique",
    )
    values = df.toArrow().to_pydict()
    for row in approx_column_modes(df).collect():
        assert_near_mode(row, values[row.column_name])


def test_error_bounds_hold_after_two_level_sketch_merge(spark, monkeypatch):
    monkeypatch.setattr("tableprep.operators.approximate.SKETCHES_PER_MERGE", 8)
    n = 400_000
    df = spark.range(0, n, 1, 64).selectExpr(
        "id", "if(id % 400 = 0, '', string(id)) AS t"
    )
    assert_near_mode(approx_column_modes(df).first(), df.toArrow()["t"].to_pylist())
    assert approx_distinct_counts(df).first()[1:] == (n, pytest.approx(n, rel=0.03))
    expected = pytest.approx((n, 0, n / 4, n / 2, 3 * n / 4, n - 1), abs=n / 1000)
    assert approx_numeric_quartiles(df).first()[1:] == expected


@parametrize_tables
def test_distinct_counts_within_error_bounds(spark, data_dir, tables):
    rows = profiling.approx_distinct_counts(spark, data_dir(tables)).collect()
    assert len(rows) == 17
    for row in rows:
        values = non_missing_values(data_dir(tables), "screenings", row.column_name)
        assert row.n_present == len(values)
        assert min(1, len(values)) <= row.n_distinct <= len(values)
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.05, abs=2)


@parametrize_tables
def test_quartiles_within_rank_error_bounds(spark, data_dir, tables):
    rows = profiling.approx_numeric_quartiles(spark, data_dir(tables)).collect()
    assert len(rows) == 7
    for name, n, min_value, *quartiles, max_value in rows:
        numbers = map(float, non_missing_values(data_dir(tables), "screenings", name))
        values = sorted(filter(math.isfinite, numbers))
        assert n == len(values)
        if not values:
            assert {min_value, *quartiles, max_value} == {None}
            continue
        assert (min_value, max_value) == (
            values[0],
            values[-1],
        ) and quartiles == sorted(quartiles)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert quartile in values
            assert bisect_left(values, quartile) <= (probability + 0.001) * n + 1
            assert bisect_right(values, quartile) >= (probability - 0.001) * n - 1


@parametrize_tables
def test_sampled_missing_ratios_within_margin_of_error(spark, data_dir, tables):
    exact = profile_missing(read_table(spark, data_dir(tables), "viewer_surveys"))
    exact = by_column(exact, "n_rows", "missing_ratio")
    rows = profiling.sampled_missing_profile(spark, data_dir(tables)).collect()
    assert len(rows) == len(exact)
    for name, n_sampled, ratio, margin, action in rows:
        n_rows, true_ratio = exact[name]
        assert abs(n_sampled - n_rows / 10) <= 2 * math.sqrt(n_rows) + 1
        if n_sampled == 0:
            assert (ratio, margin, action) == (None, None, "unsure")
            continue
        assert margin == pytest.approx(3 / math.sqrt(n_sampled))
        assert abs(ratio - true_ratio) <= margin


def test_sampled_advice_is_unsure_only_near_threshold(spark):
    df = spark.range(50_000).selectExpr(
        "id", "if(id % 5 = 0, 1, NULL) near", "int(NULL) empty"
    )
    actions = by_column(sampled_missing_profile(df), "action")
    assert actions == {"id": "keep", "near": "unsure", "empty": "drop"}
