"""Visitor behaviour jobs: the purchase forecast's ranking, and hand-worked attribution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickpulse.operators.attribution import ad_payment_attribution
from clickpulse.operators.forecast import purchase_forecast
from clickpulse.plans import behaviour_jobs
from clickpulse.plans.action_jobs import typed_actions
from tests.conftest import data_root


def _ranking(scores: dict, payers: set) -> float:
    """Share of (payer, other) pairs in which the payer scores higher; equal scores count half."""
    yes, no = [s for u, s in scores.items() if u in payers], [s for u, s in scores.items() if u not in payers]
    return sum((y > n) + (y == n) / 2 for y in yes for n in no) / (len(yes) * len(no))


def test_forecast_ranks_buyers_and_reads_nothing_later(spark):
    actions = typed_actions(spark, f"{data_root()}/sf0.01").select("user_id", "session_id", "action_time", "pay_category_ids")
    cutoff = behaviour_jobs.FORECAST_CUTOFF
    scores = {r.user_id: r.score for r in purchase_forecast(actions, cutoff).collect()}
    before = actions.where(F.col("action_time") < F.lit(cutoff))
    visits = dict(before.groupBy("user_id").agg(F.count_distinct("session_id")).collect())
    assert set(scores) == set(visits) and all(0 <= s <= 1 for s in scores.values())
    week = actions.where((F.col("action_time") >= F.lit(cutoff)) & (F.col("action_time") < F.lit(cutoff + dt.timedelta(days=7))))
    payers = {r[0] for r in week.where("pay_category_ids is not null").select("user_id").distinct().collect()}
    assert _ranking(scores, payers) >= _ranking(visits, payers) - 0.03
    again = {r.user_id: r.score for r in purchase_forecast(before, cutoff).collect()}
    assert all(abs(scores[u] - again[u]) < 1e-9 for u in scores)
    assert not purchase_forecast(actions.where("false"), cutoff).collect()


def test_payment_goes_to_the_last_click_within_a_week(spark):
    clicks = spark.sql(
        """select * from values (1L, timestamp'2024-03-01 10:00:00', 5L), (1L, timestamp'2024-03-01 10:00:00', 4L),
           (1L, timestamp'2024-03-03 09:00:00', 6L), (2L, timestamp'2024-03-01 00:00:00', 6L) as t(user_id, ts, ad_id)"""
    )
    payments = spark.sql(
        """select * from values (1L, timestamp'2024-03-01 10:00:00'), (1L, timestamp'2024-03-02 10:00:00'),
           (1L, timestamp'2024-03-03 08:59:59'), (2L, timestamp'2024-03-08 00:00:00'),
           (2L, timestamp'2024-03-08 00:00:01'), (3L, timestamp'2024-03-02 00:00:00') as t(user_id, action_time)"""
    )
    rows = {r.ad_id: tuple(r)[1:] for r in ad_payment_attribution(clicks, payments).collect()}
    assert rows == {4: (1, 3, 1, 3.0), 5: (1, 0, 0, 0.0), 6: (2, 1, 1, 0.5)}


def test_unreadable_rows_are_set_apart(spark, odd_dir, tmp_path):
    audit = behaviour_jobs.audit_actions(spark, odd_dir, str(tmp_path / "apart"))
    assert spark.read.parquet(str(tmp_path / "apart")).count() == audit.agg(F.sum("unreadable_times")).first()[0] > 0
