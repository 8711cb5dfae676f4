"""Report jobs append the rows of their queries under one task id per run."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from clickpulse.operators import categories, funnel
from clickpulse.plans import action_jobs, area_jobs, category_jobs, funnel_jobs, report_jobs, session_jobs
from clickpulse.sources.tables import read_stored_actions
from tests.conftest import as_bag


def _without(df, *cols):
    return as_bag(df.drop(*cols).collect())


def test_single_reports_carry_their_query_rows(spark, odd_dir):
    top = report_jobs.top10_category_report(spark, odd_dir)
    assert top.columns[0] == "task_id" and top.select("task_id").distinct().count() == 1
    assert _without(top, "task_id") == _without(category_jobs.top_categories(spark, odd_dir), "rank")

    sessions_rep = report_jobs.top10_session_report(spark, odd_dir)
    assert _without(sessions_rep, "task_id") == _without(category_jobs.top_sessions_per_category(spark, odd_dir), "rank")

    ratios = report_jobs.session_aggr_stat_report(spark, odd_dir)
    assert _without(ratios, "task_id") == as_bag(session_jobs.session_length_ratios(spark, odd_dir).collect())

    packed = report_jobs.page_convert_report(spark, odd_dir)
    assert _without(packed, "task_id") == as_bag(funnel_jobs.packed_page_conversion(spark, odd_dir).collect())

    area = report_jobs.area_top3_report(spark, odd_dir)
    assert _without(area, "task_id") == _without(area_jobs.area_top_products(spark, odd_dir), "rank")


def test_sample_report_text_columns(spark, odd_dir):
    rows = report_jobs.session_random_extract_report(spark, odd_dir)
    quotas = session_jobs.sample_quotas(spark, odd_dir).agg(F.sum("quota")).collect()[0][0]
    assert rows.count() == quotas
    for r in rows.limit(50).collect():
        assert len(r.start_time) == 19 and r.start_time[10] == " "
        assert r.search_keywords == "" or not r.search_keywords.startswith(",")


def test_analysis_run_counts_and_shares_one_task(spark, odd_dir):
    run = {r.report: r for r in report_jobs.session_analysis_run(spark, odd_dir).collect()}
    assert set(run) == {"session_aggr_stat", "session_random_extract", "session_detail", "top10_category", "top10_session"}
    assert len({r.task_id for r in run.values()}) == 1
    assert run["session_aggr_stat"].row_count == 1
    quotas = session_jobs.sample_quotas(spark, odd_dir).agg(F.sum("quota")).collect()[0][0]
    assert run["session_random_extract"].row_count == quotas
    assert run["top10_category"].row_count == category_jobs.top_categories(spark, odd_dir).count()
    assert run["top10_session"].row_count == category_jobs.top_sessions_per_category(spark, odd_dir).count()
    assert run["session_detail"].row_count == session_jobs.sample_session_details(spark, odd_dir).count()


def test_weeks_share_lasting_tables_and_match_the_raw_log(spark, sf_small, tmp_path):
    tables = report_jobs.ReportTables(spark, str(tmp_path / "reports"))
    single = report_jobs.top10_category_report(spark, sf_small, tables=tables).first()
    weeks = report_jobs.weekly_task_history(spark, sf_small, tables=tables).orderBy("start_date").collect()
    assert len(weeks) == 5 and len({w.task_id for w in weeks}) == 5
    week = weeks[1]
    params = replace(session_jobs.DEFAULT_TASK, start_date=week.start_date, end_date=week.end_date)
    assert (week.end_date - week.start_date).days == 6
    raw = session_jobs.task_actions(spark, sf_small, params)
    assert week.session_count == session_jobs.cohort(spark, sf_small, params).count()
    assert week.convert_rate == funnel.packed_page_conversion(raw, params.target_page_flow).first()[0]
    top = categories.top_categories(session_jobs.task_cohort_actions(spark, sf_small, params), 1).first()
    assert (week.top_category_id, week.top_category_clicks) == (top.category_id, top.click_count)
    stored = report_jobs.ReportTables(spark, str(tmp_path / "reports")).read("top10_category", [single.task_id])
    assert stored.count() == 10


def test_stored_actions_are_pruned_by_date(spark, odd_dir, tmp_path):
    path = str(tmp_path / "actions")
    action_jobs.ingest_user_actions_to(spark, odd_dir, path)
    task = session_jobs.DEFAULT_TASK
    stored = read_stored_actions(spark, path, task.start_date, task.end_date)
    assert as_bag(stored.collect()) == as_bag(session_jobs.task_actions(spark, odd_dir, task).collect())
    assert "PartitionFilters: [isnotnull(date" in stored._jdf.queryExecution().executedPlan().toString()
