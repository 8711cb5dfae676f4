"""Laws for jobs whose exact rows are open: sampling and approximate aggregates."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from clickpulse.functions.actions import normalize_actions
from clickpulse.functions.ads import format_lines, parse_lines
from clickpulse.operators import ads, sampling, sessions
from clickpulse.plans import action_jobs, ad_jobs, session_jobs
from clickpulse.sources import tables as src
from tests.conftest import as_bag


def test_sample_meets_every_quota_exactly_and_repeats(spark, odd_dir):
    cohort = session_jobs.cohort(spark, odd_dir)
    quotas = sampling.sample_quotas(sessions.sessions_per_hour(cohort), 1000)
    first = sampling.sample_sessions(cohort, quotas, 42)
    rows = first.collect()
    ids = [r.session_id for r in rows]
    assert len(ids) == len(set(ids))
    cohort_ids = {r.session_id for r in cohort.select("session_id").collect()}
    assert set(ids) <= cohort_ids
    per_hour = (
        first.groupBy(F.to_date("start_time").alias("date"), F.hour("start_time").alias("hour")).count().collect()
    )
    got = {(r.date, r.hour): r["count"] for r in per_hour}
    want = {(r.date, r.hour): r.quota for r in quotas.collect() if r.quota > 0}
    assert got == want
    assert sum(want.values()) <= 1000
    again = sorted(r.session_id for r in sampling.sample_sessions(cohort, quotas, 42).collect())
    assert again == sorted(ids)
    other = sorted(r.session_id for r in sampling.sample_sessions(cohort, quotas, 7).collect())
    assert other != sorted(ids)


def test_quotas_spread_over_days(spark):
    hourly = spark.createDataFrame(
        [("2024-03-01", 0, 30), ("2024-03-01", 1, 70), ("2024-03-02", 5, 10), ("2024-03-03", 9, 1)],
        "date string, hour int, session_count long",
    ).withColumn("date", F.to_date("date"))
    got = {(str(r.date), r.hour): r.quota for r in sampling.sample_quotas(hourly, 100).collect()}
    # per_day = 100 div 3 = 33; 30*33/100 floors to 9, 70*33/100 to 23; small days are capped by their count.
    assert got == {("2024-03-01", 0): 9, ("2024-03-01", 1): 23, ("2024-03-02", 5): 10, ("2024-03-03", 9): 1}
    assert sampling.sample_quotas(hourly.limit(0), 100).count() == 0


def test_sample_details_are_all_rows_of_sampled_sessions(spark, odd_dir):
    sample = session_jobs.task_sample(spark, odd_dir)
    details = sampling.sample_session_details(session_jobs.task_cohort_actions(spark, odd_dir), sample)
    sampled = {r.session_id for r in sample.collect()}
    actions = session_jobs.task_cohort_actions(spark, odd_dir)
    want = actions.where(F.col("session_id").isin(list(sampled))).count()
    assert details.count() == want
    assert {r.session_id for r in details.select("session_id").distinct().collect()} == sampled


def test_quantiles_are_within_rank_error(spark, odd_dir):
    summary = sessions.summarize_sessions(normalize_actions(src.read_raw_actions(spark, odd_dir)))
    approx = {r.date: r for r in sessions.approx_session_length_quantiles(summary).collect()}
    lengths = {}
    for r in summary.where(F.col("start_time").isNotNull()).select(
        F.to_date("start_time").alias("d"), "visit_length"
    ).collect():
        lengths.setdefault(r.d, []).append(r.visit_length)
    assert set(approx) == set(lengths)
    for day, values in lengths.items():
        values.sort()
        n = len(values)
        assert approx[day].session_count == n
        for q, got in ((0.5, approx[day].p50_visit_length), (0.9, approx[day].p90_visit_length)):
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, f"{got} is not a duration of {day}"
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_reach_estimates_are_close(spark, odd_dir):
    clicks = ad_jobs.clicks(spark, odd_dir)
    approx = {(r.date, r.ad_id): r for r in ads.approx_daily_ad_reach(clicks).collect()}
    exact = {
        (r.date, r.ad_id): r
        for r in clicks.groupBy(F.date_format("ts", "yyyy-MM-dd").alias("date"), "ad_id")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("users"))
        .collect()
    }
    assert set(approx) == set(exact)
    errors = []
    for key, row in exact.items():
        assert approx[key].click_count == row.n
        errors.append(abs(approx[key].approx_users - row.users) / row.users)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_latency_profile_matches_exact_counts(spark, odd_dir):
    clicks = ad_jobs.clicks(spark, odd_dir)
    got = {(r.ingest_hour, r.msg_partition): r for r in ads.ad_click_latency(clicks).collect()}
    delays = {}
    for r in clicks.select("ingest_ts", "ts", "msg_partition").collect():
        key = (r.ingest_ts.replace(minute=0, second=0, microsecond=0), r.msg_partition)
        delays.setdefault(key, []).append((r.ingest_ts - r.ts).total_seconds())
    assert set(got) == set(delays)
    for key, values in delays.items():
        row = got[key]
        values.sort()
        assert row.click_count == len(values)
        assert row.late_clicks == sum(v > 60 for v in values)
        assert abs(row.max_delay_seconds - values[-1]) < 1e-6
        assert values[0] - 1e-6 <= row.p50_delay_seconds <= values[-1] + 1e-6


def test_ingest_replaces_instead_of_doubling(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="ingest-") + "/actions"
    first_bad = action_jobs.ingest_user_actions_to(spark, odd_dir, target)
    first = spark.read.parquet(target).count()
    second_bad = action_jobs.ingest_user_actions_to(spark, odd_dir, target)
    assert spark.read.parquet(target).count() == first == src.read_raw_actions(spark, odd_dir).count()
    assert first_bad == second_bad > 0
    assert {f.name for f in spark.read.parquet(target).schema.fields} >= {"date", "action_time", "order_category_ids"}


def test_every_message_is_parsed_or_quarantined_once(spark, odd_dir):
    log = src.read_ad_click_log(spark, odd_dir)
    parsed = ads.parse_ad_clicks(log).select("msg_partition", "msg_offset")
    rejected = ads.ad_click_rejects(log).select("msg_partition", "msg_offset")
    messages = log.select("msg_partition", "msg_offset").distinct()
    both = parsed.unionByName(rejected)
    assert both.count() == messages.count() == both.distinct().count()


def test_published_lines_parse_back_to_the_same_clicks(spark, odd_dir):
    clicks = ad_jobs.clicks(spark, odd_dir)
    cols = ["ts", "province", "city", "user_id", "ad_id"]
    lines = format_lines(clicks).select(
        F.lit(0).cast("int").alias("msg_partition"),
        F.lit(0).cast("bigint").alias("msg_offset"),
        F.current_timestamp().alias("ingest_ts"),
        "value",
    )
    again = as_bag(parse_lines(lines).select(*cols).collect())
    assert again == as_bag(clicks.select(*cols).collect())
