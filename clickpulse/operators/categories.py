"""Category popularity: touches by kind, combined counts and top-k rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("click", "order", "pay")


def _touch_array():
    """Per action row, its category touches as an array of ``(category_id, kind)`` structs."""

    def tag(c, kind):
        return F.struct(c.alias("category_id"), F.lit(kind).alias("kind"))

    empty = F.array().cast("array<struct<category_id:bigint,kind:string>>")
    click = F.when(F.col("click_category_id").isNotNull(), F.array(tag(F.col("click_category_id"), "click")))
    return F.concat(
        F.coalesce(click, empty),
        F.coalesce(F.transform("order_category_ids", lambda x: tag(x, "order")), empty),
        F.coalesce(F.transform("pay_category_ids", lambda x: tag(x, "pay")), empty),
    )


def _touches_with_time(actions: DataFrame) -> DataFrame:
    """Category touches with their session and action time (one row per touch)."""
    return actions.select("session_id", "action_time", F.inline(_touch_array()))


def category_conversion(actions: DataFrame) -> DataFrame:
    """Per category: sessions that clicked it, and how many of those later ordered and paid for it.

    "Later" means at a readable action time strictly after the session's first
    click on the category.  Two aggregations: per (session, category) the first
    click and last order and payment times, then per category the counts and
    shares (null when no session clicked it).
    """
    per_session = (
        _touches_with_time(actions)
        .where(F.col("action_time").isNotNull())
        .groupBy("session_id", "category_id")
        .agg(
            F.min(F.when(F.col("kind") == "click", F.col("action_time"))).alias("first_click"),
            F.max(F.when(F.col("kind") == "order", F.col("action_time"))).alias("last_order"),
            F.max(F.when(F.col("kind") == "pay", F.col("action_time"))).alias("last_pay"),
        )
        .where(F.col("first_click").isNotNull())
    )
    counts = per_session.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("clicked_sessions"),
        F.count_if(F.coalesce(F.col("last_order") > F.col("first_click"), F.lit(False))).alias("ordered_sessions"),
        F.count_if(F.coalesce(F.col("last_pay") > F.col("first_click"), F.lit(False))).alias("paid_sessions"),
    )
    return counts.select(
        "category_id",
        "clicked_sessions",
        "ordered_sessions",
        "paid_sessions",
        (F.col("ordered_sessions") / F.col("clicked_sessions")).alias("order_share"),
        (F.col("paid_sessions") / F.col("clicked_sessions")).alias("pay_share"),
    )


def category_events(actions: DataFrame) -> DataFrame:
    """One ``(category_id, kind)`` row per click and per element of order and pay lists.

    The three kinds are read independently from the same row in one pass: the
    row's touches are concatenated into an array of structs and exploded, so
    the scan is read once (no union of three scans).
    """
    return actions.select(F.inline(_touch_array()))


def active_categories(actions: DataFrame) -> DataFrame:
    """Distinct categories clicked, ordered or paid for."""
    return category_events(actions).select("category_id").distinct()


def category_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per category (repeated rows counted each time)."""
    return (
        actions.where(F.col("click_category_id").isNotNull())
        .groupBy(F.col("click_category_id").alias("category_id"))
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def _list_counts(actions: DataFrame, column: str, out: str) -> DataFrame:
    return (
        actions.select(F.explode(column).alias("category_id"))
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias(out))
    )


def category_orders(actions: DataFrame) -> DataFrame:
    """Occurrences of each category over all order lists."""
    return _list_counts(actions, "order_category_ids", "order_count")


def category_pays(actions: DataFrame) -> DataFrame:
    """Occurrences of each category over all pay lists."""
    return _list_counts(actions, "pay_category_ids", "pay_count")


def category_counts(actions: DataFrame) -> DataFrame:
    """Click, order and pay counts per active category, 0 where a kind is absent.

    Equivalent to left-joining the three per-kind counts to the active
    categories, but done as one aggregation over the touches: one shuffle by
    category instead of three aggregations and three joins.
    """
    return _kind_counts(category_events(actions))


def _kind_counts(touches: DataFrame) -> DataFrame:
    return touches.groupBy("category_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}_count") for kind in KINDS]
    )


def _popularity() -> list[Column]:
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


def top_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` categories by clicks, orders, payments (descending), then id.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once, so
    only ``k`` rows per task reach the final step; ranks are numbered on those.
    """
    order = _popularity()
    top = category_counts(actions).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
    )


def top_category_clicks(actions: DataFrame, top: DataFrame) -> DataFrame:
    """Clicks on the top categories; ``top`` is bounded by its ``k``, so it is broadcast."""
    ids = F.broadcast(top.select(F.col("category_id").alias("click_category_id")))
    return actions.join(ids, "click_category_id", "left_semi").select(
        "session_id", F.col("click_category_id").alias("category_id"), "action_time"
    )


def category_session_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per (category, session)."""
    return (
        actions.where(F.col("click_category_id").isNotNull())
        .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def category_sessions(actions: DataFrame) -> DataFrame:
    """The category touches of each session: ``session_id``, ``category_id`` and ``kind``, one row per touch.

    Both top-ten reports follow from this table: category totals are its counts, and sessions are
    ranked by its clicks.
    """
    return actions.select("session_id", F.inline(_touch_array())).where(F.col("category_id").isNotNull())


def top_sessions_per_category(touches: DataFrame, categories: int = 10, k: int = 10) -> DataFrame:
    """For each of the top ``categories``, the ``k`` sessions with most clicks (ties by session id).

    ``touches`` is :func:`category_sessions`.  It is used twice, for the totals and for the ranks, with the
    same columns, so Spark shuffles the actions below it once.  Totals are counted by category alone and
    sessions only within the top categories, so no task holds a count for every category of every session.
    The ``row_number() <= k`` filter plans as a window group limit, applied before
    and after the shuffle, so each task forwards at most ``k`` rows per category.
    """
    top = _kind_counts(touches).orderBy(*_popularity()).limit(categories).select("category_id")
    clicks = (
        touches.where(F.col("kind") == "click")
        .join(F.broadcast(top), "category_id", "left_semi")
        .groupBy("category_id", "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    w = Window.partitionBy("category_id").orderBy(F.desc("click_count"), F.asc("session_id"))
    return (
        clicks.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("category_id", "rank", "session_id", "click_count")
    )
