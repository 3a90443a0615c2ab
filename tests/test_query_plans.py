"""Tests for the physical plan properties that keep jobs scalable."""

import re
from unittest import mock

import pytest

from tableprep.jobs.registry import all_jobs
from tableprep.plans.preparation import Preparation
from tableprep.plans.steps import ALL_AUTO_STEPS, TYPE_PRESERVING_STEPS, Fill, Scale
from tableprep.sources.tables import read_table
from tests.support.plans import executed_plan

JOBS = all_jobs()

ROW_WISE_JOBS = (
    "auto_dates auto_duration auto_impute auto_scale auto_text clean_text_columns date_duration"
    " impute_max impute_mode parse_date prepare scale_columns scale_minmax strip_non_alpha"
    " recover_mixed_dates"
).split()

AGGREGATE_JOBS = (
    "approx_distinct_counts approx_numeric_quartiles column_extremes column_modes csv_type_drift"
    " profile_missing profile_missing_by_venue profile_numeric profile_text recommend_imputation"
    " recommend_scaling recommend_thresholds text_cleaning_impact"
).split()

FORBIDDEN_OPERATORS = re.compile(
    "EvalPython|MapInArrow|CartesianProduct|NestedLoopJoin|Window|ExistingRDD"
)


@pytest.fixture
def plan_of(spark, data_dir, setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    return lambda job: executed_plan(JOBS[job](spark, data_dir("sf0.001")))


@pytest.mark.parametrize("job", ROW_WISE_JOBS)
def test_row_wise_job_scans_once_without_shuffle(plan_of, job):
    plan = plan_of(job)
    assert (
        plan.count("FileScan") == 1
        and "Exchange" not in plan
        and not FORBIDDEN_OPERATORS.search(plan)
    )


@pytest.mark.parametrize("job", AGGREGATE_JOBS)
def test_aggregate_job_scans_once_with_partial_aggregation_before_shuffle(plan_of, job):
    plan = plan_of(job)
    assert plan.count("FileScan") == 1 and not FORBIDDEN_OPERATORS.search(plan)
    scan_stage = plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert "partial_" in scan_stage


@pytest.mark.parametrize(
    ("steps", "scans"),
    [
        ([Fill()], 2),
        ([Fill(strategy="min")], 2),
        ([Scale()], 1),
        (TYPE_PRESERVING_STEPS, 5),
        (ALL_AUTO_STEPS, 6),
    ],
)
def test_fit_scan_count_is_independent_of_column_count(spark, data_dir, steps, scans):
    wide_df = read_table(spark, data_dir("sf0.001"), "viewer_surveys")
    original_collect = type(wide_df).collect
    with mock.patch.object(
        type(wide_df), "collect", autospec=True, side_effect=original_collect
    ) as mock_collect:
        Preparation.fit(wide_df, steps)
    plans = [executed_plan(call.args[0]) for call in mock_collect.call_args_list]
    assert sum(plan.count("FileScan") for plan in plans) == scans


def test_null_filters_are_pushed_down_and_columns_are_pruned(plan_of):
    plan = plan_of("clean_text")
    assert "PushedFilters: [IsNotNull(body)]" in plan
    assert "ReadSchema: struct<review_id:bigint,film_id:bigint,body:string>" in plan


def test_preview_avoids_global_sort(plan_of):
    plan = plan_of("preview")
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
