"""Product clicks by area: city labels, product info and per-area top products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.dimensions import city_label, with_area_level, with_product_status
from clickpulse.functions.text import group_concat_distinct


def clicks_with_area(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Product clicks with their city's name and area; unknown or null cities are dropped."""
    clicks = actions.where(F.col("click_product_id").isNotNull()).select(
        "city_id", F.col("click_product_id").alias("product_id")
    )
    dim = cities.select("city_id", "city_name", "area")
    return clicks.join(dim, "city_id", "inner").select("city_id", "city_name", "area", "product_id")


def area_product_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (area, product) with the sorted distinct ``id:name`` labels of their cities."""
    return clicks.groupBy("area", "product_id").agg(
        F.count(F.lit(1)).alias("click_count"),
        group_concat_distinct(city_label(F.col("city_id"), F.col("city_name"))).alias("city_infos"),
    )


def area_city_labels(clicks: DataFrame) -> DataFrame:
    """Per area, its distinct clicked-city labels sorted as text and joined by commas."""
    return clicks.groupBy("area").agg(
        group_concat_distinct(city_label(F.col("city_id"), F.col("city_name"))).alias("city_infos")
    )


def product_clicks_with_info(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Per-area product counts with name and status; unknown products are dropped."""
    info = with_product_status(products)
    return counts.join(info, "product_id", "inner").select(
        "area", "product_id", "click_count", "city_infos", "product_name", "product_status"
    )


def area_top_products(counts_with_info: DataFrame, k: int = 3) -> DataFrame:
    """Products ranked ``k`` or better by clicks in each area; ties share a rank and are kept.

    The ``rank() <= k`` filter plans as a window group limit on both sides of
    the shuffle by area, so each task forwards only its top rows per area.
    """
    w = Window.partitionBy("area").orderBy(F.desc("click_count"))
    ranked = counts_with_info.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)
    return with_area_level(ranked).select(
        "area",
        "area_level",
        "product_id",
        "city_infos",
        "click_count",
        "product_name",
        "product_status",
        "rank",
    )
