"""Area jobs: product clicks by area, city labels and the top products per area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import areas
from clickpulse.plans.action_jobs import PRODUCT_STATUS_SQL, typed_actions
from clickpulse.plans.session_jobs import COHORT_ACTIONS_SQL, DEFAULT_TASK, task_cohort_actions
from clickpulse.plans.sqltext import normalized_actions
from clickpulse.sources import tables as src

TOP_K = 3


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.clicks_with_area(typed_actions(spark, data_dir), src.read_city_area(spark, data_dir))


def clicks_with_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clicks(spark, data_dir)


CLICKS_WITH_AREA_SQL = f"""
SELECT c.city_id, c.city_name, c.area, a.click_product_id AS product_id
FROM ({normalized_actions()}) a JOIN city_area c ON a.city_id = c.city_id
WHERE a.click_product_id IS NOT NULL
"""


def area_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.area_product_clicks(_clicks(spark, data_dir))


AREA_PRODUCT_CLICKS_SQL = f"""
SELECT area, product_id, count(*) AS click_count,
       array_to_string(list_sort(list_distinct(list(city_id || ':' || city_name))), ',') AS city_infos
FROM ({CLICKS_WITH_AREA_SQL}) GROUP BY area, product_id
"""


def area_city_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.area_city_labels(_clicks(spark, data_dir))


AREA_CITY_LABELS_SQL = f"""
SELECT area, array_to_string(list_sort(list_distinct(list(city_id || ':' || city_name))), ',') AS city_infos
FROM ({CLICKS_WITH_AREA_SQL}) GROUP BY area
"""


def _with_info(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = areas.area_product_clicks(_clicks(spark, data_dir))
    return areas.product_clicks_with_info(counts, src.read_product_info(spark, data_dir))


def product_clicks_with_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_info(spark, data_dir)


PRODUCT_CLICKS_WITH_INFO_SQL = f"""
SELECT c.area, c.product_id, c.click_count, c.city_infos, p.product_name, p.product_status
FROM ({AREA_PRODUCT_CLICKS_SQL}) c JOIN ({PRODUCT_STATUS_SQL}) p ON c.product_id = p.product_id
"""


def area_top_products(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    return areas.area_top_products(_with_info(spark, data_dir), k)


AREA_TOP_PRODUCTS_SQL = f"""
SELECT area,
       CASE WHEN area IN ('华北', '华东') THEN 'A' WHEN area IN ('华南', '华中') THEN 'B'
            WHEN area IN ('西北', '西南') THEN 'C' ELSE 'D' END AS area_level,
       product_id, city_infos, click_count, product_name, product_status, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rank
      FROM ({PRODUCT_CLICKS_WITH_INFO_SQL}))
WHERE rank <= {TOP_K}
"""


def area_top_products_by_cohort(spark: SparkSession, data_dir: str, params=DEFAULT_TASK, k: int = TOP_K) -> DataFrame:
    """The top products per area, counting only the task cohort's product clicks."""
    clicks = areas.clicks_with_area(task_cohort_actions(spark, data_dir, params), src.read_city_area(spark, data_dir))
    counts = areas.product_clicks_with_info(areas.area_product_clicks(clicks), src.read_product_info(spark, data_dir))
    return areas.area_top_products(counts, k)


AREA_TOP_PRODUCTS_BY_COHORT_SQL = (
    AREA_TOP_PRODUCTS_SQL.replace(f"({normalized_actions()})", f"({COHORT_ACTIONS_SQL})")
)
