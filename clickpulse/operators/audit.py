"""Quality of the raw action log, per log date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.actions import parse_action_time, spread_repeats

MEASURES = (
    "row_count",
    "repeated_rows",
    "unreadable_times",
    "misfiled_rows",
    "unknown_users",
    "unknown_products",
    "unknown_cities",
    "mixed_session_rows",
)


def unreadable_actions(raw: DataFrame) -> DataFrame:
    """Raw rows whose action time cannot be read, repeats kept."""
    return raw.where(parse_action_time(F.col("action_time")).isNull())


def action_log_audit(raw: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """Per log date: rows, repeats, bad times, misfiled rows, unknown ids and rows of sessions with two users.

    Rows are counted by date and key before they meet a dimension, so a key with many
    rows is one row in each join.
    """
    time = parse_action_time(F.col("action_time"))
    rows = spread_repeats(raw).groupBy(*raw.columns).agg(F.count("*").alias("n"))
    whole = rows.groupBy("date").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
        F.sum(F.when(time.isNull(), F.col("n"))).alias("unreadable_times"),
        F.sum(F.when(F.date_format(time, "yyyy-MM-dd") != F.col("date"), F.col("n"))).alias("misfiled_rows"),
    )

    def unknown(given: DataFrame, column: str, known: DataFrame, key: str, measure: str) -> DataFrame:
        counts = given.groupBy("date", F.col(column).alias(key)).agg(F.count("*").alias(measure))
        return counts.join(known.select(key), key, "left_anti").select("date", measure)

    session = Window.partitionBy("session_id")
    mixed = (
        raw.groupBy("date", "session_id")
        .agg(F.count("*").alias("mixed_session_rows"), F.min("user_id").alias("low"), F.max("user_id").alias("high"))
        .withColumns({"low": F.min("low").over(session), "high": F.max("high").over(session)})
        .where("low < high")
        .select("date", "mixed_session_rows")
    )
    parts = [
        whole,
        unknown(raw, "user_id", users, "user_id", "unknown_users"),
        unknown(raw.where("click_product_id != -1"), "click_product_id", products, "product_id", "unknown_products"),
        unknown(raw.where("city_id is not null"), "city_id", cities, "city_id", "unknown_cities"),
        mixed,
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy("date").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES])
