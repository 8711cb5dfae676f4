"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

from __future__ import annotations

import re

import pytest

from clickpulse.plans import action_jobs, ad_jobs, area_jobs, behaviour_jobs, category_jobs, funnel_jobs, report_jobs, session_jobs
from clickpulse.plans.session_jobs import DEFAULT_TASK
from clickpulse.sources.tables import read_user_info


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    action_jobs.normalize_actions,
    session_jobs.session_cohort,
    session_jobs.sample_sessions,
    category_jobs.top_sessions_per_category,
    funnel_jobs.packed_page_conversion,
    area_jobs.area_top_products,
    ad_jobs.ad_province_top3,
    ad_jobs.approx_daily_ad_reach,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_task_date_range_reaches_the_scan(spark, sf_small):
    plan = _plan(session_jobs.session_cohort(spark, sf_small))
    assert "GreaterThanOrEqual(date,2024-03-01)" in plan and "LessThanOrEqual(date,2024-03-31)" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(category_jobs.top_categories(spark, sf_small))
    assert "search_keyword" not in plan and "pay_product_ids" not in plan


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf_small):
    for df in (area_jobs.area_top_products(spark, sf_small), category_jobs.top_sessions_per_category(spark, sf_small)):
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in final


def test_page_transitions_read_the_log_once(spark, sf_small):
    df = funnel_jobs.page_transitions(spark, sf_small)
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert final.count("FileScan") == 1


def test_session_funnel_reads_the_log_twice(spark, sf_small):
    df = funnel_jobs.session_funnel_by_hour(spark, sf_small)
    df.collect()
    assert _plan(df).split("Initial Plan")[0].count("FileScan") <= 2


def test_repeated_rows_are_merged_after_the_shuffle(spark, sf_small):
    for job in (behaviour_jobs.page_engagement, behaviour_jobs.search_term_results):
        before_shuffle = _plan(job(spark, sf_small)).split("FileScan")[0].rsplit("Exchange", 1)[1]
        assert "Aggregate" not in before_shuffle


def test_sessions_are_counted_only_within_top_categories(spark, sf_small):
    plan = _plan(category_jobs.top_sessions_per_category(spark, sf_small))
    below = re.split(r"Aggregate\(keys=\[category_id#\d+L?, session_id#\d+\]", plan)
    assert len(below) > 1 and "BroadcastHashJoin [category_id#" in below[-1]


def test_cohort_actions_are_not_sorted(spark, sf_small):
    joined = _plan(session_jobs.cohort_actions(spark, sf_small)).split("FileScan")[0]
    assert "ShuffledHashJoin [session_id#" in joined and "Sort" not in joined


def test_reports_of_a_session_task_do_not_sort_the_log(spark, sf_small):
    actions = session_jobs.task_actions(spark, sf_small)
    task = report_jobs.SessionTask(actions, read_user_info(spark, sf_small), DEFAULT_TASK)
    for name, rows in task.reports(10, 1).items():
        assert "SortMergeJoin [session_id#" not in _plan(rows), name


def test_sessions_are_summarized_in_small_parts_not_in_file_splits(spark, sf_small):
    above_scan = _plan(session_jobs.summarize_sessions(spark, sf_small)).split("FileScan")[0]
    dealt = above_scan.rsplit("Exchange hashpartitioning(session_id#", 1)[1]
    assert "Aggregate" not in dealt
    assert int(re.search(r", (\d+)\), REPARTITION", dealt)[1]) >= 64


def test_sampled_actions_are_found_without_shuffling_the_log(spark, sf_small):
    actions = session_jobs.task_actions(spark, sf_small)
    task = report_jobs.SessionTask(actions, read_user_info(spark, sf_small), DEFAULT_TASK)
    details = _plan(task.random_extract(10, 1)[1])
    assert "BroadcastHashJoin [session_id#" in details and "ShuffledHashJoin" not in details


def test_top_sessions_shuffle_the_log_twice(spark, sf_small):
    df = category_jobs.top_sessions_per_category(spark, sf_small)
    df.collect()
    assert len(re.findall(r"FileScan parquet .*click_category_id", _plan(df).split("Initial Plan")[0])) <= 2
