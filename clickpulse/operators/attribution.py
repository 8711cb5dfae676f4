"""Payments credited to the ad click before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_HOURS = 168


def credited_payments(clicks: DataFrame, payments: DataFrame, most_hours: int = MOST_HOURS) -> DataFrame:
    """``user_id`` and ``ad_id`` of each payment with a click of the same user before it.

    The latest click counts that is not after the payment and at most ``most_hours``
    older; of clicks at the same time, the one on the lowest ad.  A user's events are
    ordered hour by hour, and one row for each hour carries the last click on, so a
    user with very many clicks does not end up in one task.
    """
    click = F.struct(F.col("ts").alias("at"), (-F.col("ad_id")).alias("minus_ad"))
    events = clicks.select("user_id", F.col("ts").alias("time"), click.alias("click")).unionByName(
        payments.select("user_id", F.col("action_time").alias("time")), allowMissingColumns=True
    )
    events = events.where("user_id is not null").withColumn("hour", F.floor(F.unix_seconds("time") / 3600))
    # A range window takes in all rows of the same time, so a click at the payment's own second counts.
    so_far = Window.partitionBy("user_id", "hour").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = events.withColumn("own", F.max("click").over(so_far)).where("click is null").drop("click")
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("user_id", "hour").agg(F.max("click").alias("last"))
    carried = hours.select("user_id", "hour", F.max("last").over(earlier).alias("carried"))
    found = own.join(carried, ["user_id", "hour"]).withColumn("click", F.coalesce("own", "carried"))
    return found.where(F.col("click.at") >= F.col("time") - F.make_dt_interval(hours=F.lit(most_hours))).select(
        "user_id", (-F.col("click.minus_ad")).alias("ad_id")
    )


def ad_payment_attribution(clicks: DataFrame, payments: DataFrame, most_hours: int = MOST_HOURS) -> DataFrame:
    """Per clicked ad: clicks, payments credited to it, their distinct users and payments per click."""
    credited = (
        credited_payments(clicks, payments, most_hours)
        .groupBy("ad_id", "user_id")
        .agg(F.count("*").alias("payments"))
        .groupBy("ad_id")
        .agg(F.sum("payments").alias("payments"), F.count("*").alias("buyers"))
    )
    count = F.coalesce("payments", F.lit(0))
    return (
        clicks.groupBy("ad_id")
        .agg(F.count("*").alias("click_count"))
        .join(credited, "ad_id", "left")
        .select(
            "ad_id",
            "click_count",
            count.alias("payment_count"),
            F.coalesce("buyers", F.lit(0)).alias("buyer_count"),
            (count / F.col("click_count")).alias("payment_rate"),
        )
    )
