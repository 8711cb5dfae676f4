"""Ad-click reports: running counts, blacklist, per-province top ads and trends.

Every function accepts a batch ``DataFrame`` of parsed clicks; the streaming
jobs call the same functions on each micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.ads import MESSAGE_KEY, click_date, format_lines, parse_lines, reject_lines

USER_AD_KEY = ("date", "user_id", "ad_id")
AD_STAT_KEY = ("date", "province", "city", "ad_id")
TREND_KEY = ("date", "hour", "minute", "ad_id")
PROVINCE_GROUP = ("date", "province")

# Tasks over which micro-batches, which run without adaptive execution, spread one user's clicks.
BUSY_USER_TASKS = 16


def delivered_once(messages: DataFrame) -> DataFrame:
    """One row per message ``(msg_partition, msg_offset)``.

    Repeated deliveries are identical copies, so whole rows are compared, which Spark
    does by hashing instead of sorting.
    """
    return messages.distinct()


def parse_ad_clicks(messages: DataFrame) -> DataFrame:
    """Typed clicks of the valid messages, each delivered message once.

    Validation runs before the de-duplication shuffle, so rejected lines never
    cross it; retries (same text, new offset) stay separate clicks.
    """
    return delivered_once(parse_lines(messages))


def ad_click_rejects(messages: DataFrame) -> DataFrame:
    """Messages that break the wire format, each delivered message once, value as received."""
    return delivered_once(reject_lines(messages))


def ad_user_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (UTC click day, user, ad)."""
    return (
        clicks.groupBy(click_date(F.col("ts")).alias("date"), "user_id", "ad_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def stored_counts(stored: DataFrame) -> DataFrame:
    """The stored running counts with keys stored more than once summed."""
    return stored.groupBy(*USER_AD_KEY).agg(F.sum("click_count").cast("bigint").alias("click_count"))


def lookup_click_counts(keys: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored count of every (date, user, ad) key in ``keys``, 0 when none is stored."""
    found = stored_counts(stored).withColumnRenamed("click_count", "stored_count")
    return (
        keys.select(*USER_AD_KEY)
        .join(found, list(USER_AD_KEY), "left")
        .select(*USER_AD_KEY, F.coalesce(F.col("stored_count"), F.lit(0).cast("bigint")).alias("stored_count"))
    )


def derive_blacklist(counts: DataFrame, threshold: int) -> DataFrame:
    """Users with at least one (date, ad) whose click count reaches ``threshold``."""
    return counts.where(F.col("click_count") >= int(threshold)).select("user_id").distinct()


def read_blacklist(blacklist: DataFrame) -> DataFrame:
    """Distinct listed users, however often listed."""
    return blacklist.select(F.col("user_id").cast("bigint").alias("user_id")).distinct()


def join_users(clicks: DataFrame, users: DataFrame, how: str, spread: int) -> DataFrame:
    """Join ``clicks`` to ``users`` (one row each) by user_id, any user's clicks dealt out to ``spread`` tasks.

    Each row of ``users`` is sent to all of these tasks.
    """
    message = F.pmod(F.xxhash64(*MESSAGE_KEY), F.lit(spread))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)).cast("array<bigint>"))
    dealt = clicks.withColumn("_task", message)
    return dealt.join(users.withColumn("_task", everywhere), ["user_id", "_task"], how).drop("_task")


def drop_blacklisted_clicks(clicks: DataFrame, blacklist: DataFrame, spread: int = 1) -> DataFrame:
    """Clicks of users not on the blacklist.

    An anti join never duplicates rows, even for users listed twice.  The
    blacklist grows with the data, so it is left to the planner (adaptive
    execution broadcasts it once its real size is known to be small, and splits a busy user's
    clicks).  Where adaptive execution is off, ``spread`` does the latter.
    """
    listed = read_blacklist(blacklist)
    kept = join_users(clicks, listed, "left_anti", spread) if spread > 1 else clicks.join(listed, "user_id", "left_anti")
    return kept.select(*clicks.columns)


def ad_stat(clicks: DataFrame) -> DataFrame:
    """Clicks per (UTC day, province, city, ad)."""
    return clicks.groupBy(click_date(F.col("ts")).alias("date"), "province", "city", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def ad_province_top3(stat: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-clicked ads per (date, province), summed over cities; ties to the lower ad id."""
    totals = stat.groupBy(*PROVINCE_GROUP, "ad_id").agg(F.sum("click_count").cast("bigint").alias("click_count"))
    w = Window.partitionBy(*PROVINCE_GROUP).orderBy(F.desc("click_count"), F.asc("ad_id"))
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("date", "province", "rank", "ad_id", "click_count")
    )


def ad_click_trend(clicks: DataFrame) -> DataFrame:
    """Clicks per ad and UTC minute, keyed by date, two-digit hour and minute."""
    return clicks.groupBy(
        click_date(F.col("ts")).alias("date"),
        F.date_format("ts", "HH").alias("hour"),
        F.date_format("ts", "mm").alias("minute"),
        "ad_id",
    ).agg(F.count(F.lit(1)).alias("click_count"))


def approx_daily_ad_reach(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact clicks and approximate distinct users per (UTC day, ad).

    HyperLogLog++ sketches merge map-side, so a hot ad never gathers its users
    in one place; ``rsd`` is the relative standard deviation of the estimate.
    """
    return clicks.groupBy(click_date(F.col("ts")).alias("date"), "ad_id").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"),
    )


def merge_add(stored: DataFrame, delta: DataFrame, keys: Sequence[str], value: str = "click_count") -> DataFrame:
    """Stored counts plus ``delta`` per key: new keys inserted, existing keys added to.

    A union followed by one aggregation: both sides pre-aggregate map-side and
    meet in a single shuffle by key.
    """
    cols = [*keys, value]
    return (
        stored.select(*cols)
        .unionByName(delta.select(*cols))
        .groupBy(*keys)
        .agg(F.sum(value).cast("bigint").alias(value))
    )


def merge_overwrite(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: rows of ``new`` replace rows of ``old`` with the same key; other old rows stay."""
    return old.join(new.select(*keys), list(keys), "left_anti").unionByName(new.select(*old.columns))


def replace_groups(old: DataFrame, new: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Every row of ``new`` plus the rows of ``old`` whose group has no row in ``new``."""
    touched = new.select(*group_keys).distinct()
    return old.join(touched, list(group_keys), "left_anti").unionByName(new.select(*old.columns))


def append_blacklist(existing: DataFrame, derived: DataFrame) -> DataFrame:
    """Union of the blacklist and newly derived users, with ``newly_listed`` for the additions."""
    old = read_blacklist(existing).withColumn("listed", F.lit(True))
    new = derived.select(F.col("user_id").cast("bigint").alias("user_id")).distinct()
    return new.join(old, "user_id", "full_outer").select(
        "user_id", F.col("listed").isNull().alias("newly_listed")
    )


def publish_lines(clicks: DataFrame) -> DataFrame:
    """Clicks in the wire format ``epoch_millis province city user_id ad_id``."""
    return format_lines(clicks)


def ad_click_latency(clicks: DataFrame, late_seconds: int = 60, accuracy: int = 10000) -> DataFrame:
    """Delay between click time and bus ingest time, per ingest hour and bus partition.

    Exact click count, maximum delay and number of clicks later than
    ``late_seconds``; approximate median and 99th percentile delay from a
    mergeable quantile sketch.  Used to size de-duplication and trend watermarks.
    """
    delay = (F.unix_millis("ingest_ts") - F.unix_millis("ts")) / F.lit(1000.0)
    q = F.percentile_approx(delay, [0.5, 0.99], accuracy)
    return (
        clicks.groupBy(F.date_trunc("hour", "ingest_ts").alias("ingest_hour"), "msg_partition")
        .agg(
            F.count(F.lit(1)).alias("click_count"),
            F.count_if(delay > F.lit(float(late_seconds))).alias("late_clicks"),
            F.max(delay).alias("max_delay_seconds"),
            q.alias("q"),
        )
        .select(
            "ingest_hour",
            "msg_partition",
            "click_count",
            "late_clicks",
            "max_delay_seconds",
            F.col("q")[0].alias("p50_delay_seconds"),
            F.col("q")[1].alias("p99_delay_seconds"),
        )
    )
