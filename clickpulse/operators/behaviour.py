"""Visitor behaviour: page engagement, search results, weekly retention and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.funnel import action_walk


def page_engagement(actions: DataFrame) -> DataFrame:
    """Per page: views, sessions, entries, exits, bounces and mean seconds until the next action.

    ``actions`` hold each action once; those without a time are left out.
    """
    leaves = F.col("next_time").isNull()
    seconds = F.unix_seconds("next_time") - F.unix_seconds("action_time")
    per_session = (
        action_walk(actions)
        .groupBy("page_id", "session_id")
        .agg(
            F.count("*").alias("views"),
            F.count_if("enters").alias("entries"),
            F.count_if(leaves).alias("exits"),
            F.count_if(F.col("enters") & leaves).alias("bounces"),
            F.sum(seconds).alias("seconds"),
            F.count("next_time").alias("followed"),
        )
    )
    return (
        per_session.groupBy("page_id")
        .agg(
            F.sum("views").alias("view_count"),
            F.count("*").alias("session_count"),
            F.sum("entries").alias("entry_count"),
            F.sum("exits").alias("exit_count"),
            F.sum("bounces").alias("bounce_count"),
            F.sum("seconds").alias("seconds"),
            F.sum("followed").alias("followed"),
        )
        .withColumns(
            {
                "exit_rate": F.col("exit_count") / F.col("view_count"),
                "avg_seconds": F.when(F.col("followed") > 0, F.col("seconds") / F.col("followed")),
            }
        )
        .drop("seconds", "followed")
    )


def search_term_results(searches: DataFrame, actions: DataFrame) -> DataFrame:
    """Per search term: searches, their sessions, and how many of those later click and pay.

    ``searches`` hold each action once; ``actions`` are where clicks and payments are
    looked for, and may repeat.  A term is the keyword in lower case without white
    space of any kind at its ends.
    """
    term = F.lower(F.regexp_replace("search_keyword", r"(?U)\A\s+|\s+\z", ""))
    by_session = (
        searches.where("action_time is not null and search_keyword is not null")
        .select(term.alias("term"), "session_id", "action_time")
        .where("term != ''")
        .groupBy("term", "session_id")
        .agg(F.count("*").alias("searches"), F.min("action_time").alias("since"))
    )
    last = actions.groupBy("session_id").agg(
        F.max(F.when(F.col("click_category_id").isNotNull(), F.col("action_time"))).alias("clicked"),
        F.max(F.when(F.col("pay_category_ids").isNotNull(), F.col("action_time"))).alias("paid"),
    )
    return (
        by_session.join(last, "session_id", "left")
        .groupBy("term")
        .agg(
            F.sum("searches").alias("search_count"),
            F.count("*").alias("session_count"),
            F.count_if(F.col("clicked") >= F.col("since")).alias("clicked_sessions"),
            F.count_if(F.col("paid") >= F.col("since")).alias("paid_sessions"),
        )
        .withColumn("paid_rate", F.col("paid_sessions") / F.col("session_count"))
    )


def cohort_retention_by_week(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Share of each week's first-time users who act again in each later week.

    Weeks start on Monday.  Only users with a profile count.  Every later week in which
    anybody acts has a row, also when nobody of the first-time week returns.
    """
    weeks = (
        actions.where("action_time is not null")
        .select("user_id", F.to_date(F.date_trunc("week", "action_time")).alias("activity_week"))
        .distinct()
        .join(users.select("user_id"), "user_id", "left_semi")
        .withColumn("cohort_week", F.min("activity_week").over(Window.partitionBy("user_id")))
    )
    active = weeks.groupBy("cohort_week", "activity_week").agg(F.count("*").alias("users"))
    # From here on there is one row for each pair of weeks, so one task holds them all.
    every_week = F.collect_set("activity_week").over(Window.partitionBy())
    grid = (
        active.withColumn("weeks", every_week)
        .where("activity_week = cohort_week")
        .select("cohort_week", F.col("users").alias("cohort_users"), F.explode("weeks").alias("activity_week"))
        .where("activity_week > cohort_week")
    )
    retained = F.coalesce("users", F.lit(0))
    return grid.join(active, ["cohort_week", "activity_week"], "left").select(
        "cohort_week",
        "activity_week",
        (F.date_diff("activity_week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "cohort_users",
        retained.alias("retained_users"),
        (retained / F.col("cohort_users")).alias("retention"),
    )


def also_bought_products(actions: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products most often paid for in the same session.

    Ties go to the lower id.  A basket is a session's set of known paid products.  Each
    pair of a basket is counted once and turned round afterwards; counts merge before
    the shuffle, into at most one row for each pair of products of the catalogue.
    """
    baskets = (
        actions.select("session_id", F.explode("pay_product_ids").alias("product_id"))
        .join(products.select("product_id"), "product_id", "left_semi")
        .distinct()
    )
    other = baskets.select("session_id", F.col("product_id").alias("other_id"))
    pairs = (
        baskets.join(other, "session_id").where("product_id < other_id").groupBy("product_id", "other_id")
        .agg(F.count("*").alias("shared_baskets"))
    )
    both = pairs.select(
        F.inline(
            F.array(
                F.struct("product_id", "other_id", "shared_baskets"),
                F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"), "shared_baskets"),
            )
        )
    )
    order = Window.partitionBy("product_id").orderBy(F.desc("shared_baskets"), "other_id")
    top = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    held = baskets.groupBy("product_id").agg(F.count("*").alias("held"))
    others = held.join(products, "product_id").select(
        F.col("product_id").alias("other_id"), F.col("product_name").alias("other_name"), F.col("held").alias("other_held")
    )
    total = baskets.select(F.count_distinct("session_id")).scalar()
    share = F.col("shared_baskets") / F.col("held")
    return top.join(held, "product_id").join(others, "other_id").select(
        "product_id",
        "rank",
        "other_id",
        "other_name",
        "shared_baskets",
        share.alias("share"),
        (share / (F.col("other_held") / total)).alias("lift"),
    )
