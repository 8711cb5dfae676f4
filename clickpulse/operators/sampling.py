"""Hour-stratified random sampling of cohort sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.text import int_div

# Number of sub-groups one (date, hour) stratum is split into for the first
# sampling pass, so a busy hour is ranked by many tasks instead of one.
SAMPLE_SALTS = 64


def sample_quotas(hourly: DataFrame, n: int) -> DataFrame:
    """How many sessions to draw from each (date, hour), spreading ``n`` evenly over days.

    ``per_day = n div days``; each hour gets
    ``min(hour_count, floor(hour_count * per_day / day_count))`` in exact
    integers.  ``hourly`` is the per-hour session count (at most 24 rows per
    date), so its un-partitioned windows stay small.
    """
    all_rows = Window.partitionBy()
    by_date = Window.partitionBy("date")
    planned = (
        hourly.select("date", "hour", F.col("session_count").alias("hour_count"))
        .withColumn("day_count", F.sum("hour_count").over(by_date))
        .withColumn("day_rank", F.dense_rank().over(Window.orderBy("date")))
        .withColumn("days", F.max("day_rank").over(all_rows))
    )
    per_day = int_div(F.lit(int(n)).cast("bigint"), F.col("days"))
    quota = F.least(F.col("hour_count"), int_div(F.col("hour_count") * per_day, F.col("day_count")))
    return planned.select(
        "date", "hour", "hour_count", F.col("day_count").cast("bigint").alias("day_count"), quota.alias("quota")
    )


def sample_sessions(sessions: DataFrame, quotas: DataFrame, seed: int = 42) -> DataFrame:
    """Exactly each stratum's quota of sessions, chosen by a seeded hash order.

    Every session gets the pseudo-random key ``xxhash64(seed, session_id)``;
    the sample of a stratum is its ``quota`` smallest keys, so every subset of
    that size is equally likely and the same seed gives the same rows.  The
    ranking runs in two passes: first within ``SAMPLE_SALTS`` sub-groups of
    each stratum (keeping at most ``quota`` per sub-group), then over the few
    survivors.  The result is exact, and a busy hour never sits in one task.
    """
    keyed = sessions.where(F.col("start_time").isNotNull()).select(
        "session_id",
        "start_time",
        "search_keywords",
        "click_category_ids",
        F.to_date("start_time").alias("date"),
        F.hour("start_time").alias("hour"),
        F.xxhash64(F.lit(int(seed)), F.col("session_id")).alias("sample_key"),
    )
    # Quotas sum to at most n (each day's hours share at most n div days), so at
    # most n strata have a positive quota: the plan is bounded by n rows.
    plan = F.broadcast(quotas.where(F.col("quota") > 0).select("date", "hour", "quota"))
    candidates = keyed.join(plan, ["date", "hour"], "inner").withColumn(
        "salt", F.pmod(F.xxhash64(F.lit(int(seed) + 1), F.col("session_id")), F.lit(SAMPLE_SALTS))
    )
    order = [F.asc("sample_key"), F.asc("session_id")]
    first = candidates.withColumn(
        "rn", F.row_number().over(Window.partitionBy("date", "hour", "salt").orderBy(*order))
    ).where(F.col("rn") <= F.col("quota"))
    final = first.withColumn("rn", F.row_number().over(Window.partitionBy("date", "hour").orderBy(*order))).where(
        F.col("rn") <= F.col("quota")
    )
    return final.select("session_id", "start_time", "search_keywords", "click_category_ids")


def sample_session_details(actions: DataFrame, sample: DataFrame) -> DataFrame:
    """Every action of the sampled sessions.

    A sample drawn by :func:`sample_sessions` holds at most ``n`` sessions (the
    quotas sum to at most ``n``), so its ids are broadcast to a semi join.
    """
    ids = F.broadcast(sample.select("session_id"))
    return actions.join(ids, "session_id", "left_semi").select(
        "user_id",
        "session_id",
        "page_id",
        "action_time",
        "search_keyword",
        "click_category_id",
        "click_product_id",
        "order_category_ids",
        "order_product_ids",
        "pay_category_ids",
        "pay_product_ids",
    )
