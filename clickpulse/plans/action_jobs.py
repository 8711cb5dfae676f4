"""Jobs over the raw action log and the dimensions: scan, typing, keys, loads.

Each job takes a session and the folder holding the tables and returns a
DataFrame; the SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import schemas
from clickpulse.functions.actions import actions_of_kind as _actions_of_kind
from clickpulse.functions.actions import normalize_actions as _normalize
from clickpulse.functions.actions import with_time_keys
from clickpulse.functions.dimensions import with_area_level, with_product_status
from clickpulse.operators.categories import category_events as _category_events
from clickpulse.plans.sqltext import ACTION_TIME, normalized_actions
from clickpulse.session import prepare, run_folder, work_root
from clickpulse.sinks.stored import StoredTable
from clickpulse.sinks.tables import replace_table
from clickpulse.sources import tables as src

log = logging.getLogger(__name__)

# A week of log dates used by the range-scan job.
SCAN_START, SCAN_END = "2024-03-08", "2024-03-14"


def typed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole action log, typed."""
    return _normalize(src.read_raw_actions(prepare(spark), data_dir))


def scan_actions(spark: SparkSession, data_dir: str, start_date=SCAN_START, end_date=SCAN_END) -> DataFrame:
    """Raw rows of an inclusive range of log dates (filter pushed to the scan)."""
    return src.scan_actions(prepare(spark), data_dir, start_date, end_date)


SCAN_ACTIONS_SQL = f"""
SELECT * FROM user_visit_action
WHERE CAST(date AS DATE) BETWEEN DATE '{SCAN_START}' AND DATE '{SCAN_END}'
"""


def normalize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw action row, typed."""
    return typed_actions(spark, data_dir)


NORMALIZE_ACTIONS_SQL = normalized_actions()


def action_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, hour, compact-day and minute keys of every action's time."""
    return with_time_keys(typed_actions(spark, data_dir)).select(
        "session_id", "action_time", "date_key", "hour_key", "day_key", "minute_key"
    )


ACTION_TIME_KEYS_SQL = f"""
SELECT session_id, action_time,
       strftime(action_time, '%Y-%m-%d') AS date_key, strftime(action_time, '%Y-%m-%d_%H') AS hour_key,
       strftime(action_time, '%Y%m%d') AS day_key, strftime(action_time, '%Y%m%d%H%M') AS minute_key
FROM ({normalized_actions()})
"""


def actions_of_kind(spark: SparkSession, data_dir: str, kind: str = "order") -> DataFrame:
    """The actions of one kind (by default the orders)."""
    columns = {
        "order": ("order_category_ids", "order_product_ids"),
        "pay": ("pay_category_ids", "pay_product_ids"),
        "category_click": ("click_category_id", "click_product_id"),
        "product_click": ("click_category_id", "click_product_id"),
    }[kind]
    return _actions_of_kind(typed_actions(spark, data_dir), kind).select(
        "session_id", "user_id", "action_time", *columns
    )


ACTIONS_OF_KIND_SQL = f"""
SELECT session_id, user_id, action_time, order_category_ids, order_product_ids
FROM ({normalized_actions()}) WHERE order_category_ids IS NOT NULL
"""


def category_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per category touch: each click and each order and pay list element."""
    return _category_events(typed_actions(spark, data_dir))


CATEGORY_EVENTS_SQL = f"""
WITH na AS ({normalized_actions()})
SELECT click_category_id AS category_id, 'click' AS kind FROM na WHERE click_category_id IS NOT NULL
UNION ALL SELECT unnest(order_category_ids) AS category_id, 'order' AS kind FROM na WHERE order_category_ids IS NOT NULL
UNION ALL SELECT unnest(pay_category_ids) AS category_id, 'pay' AS kind FROM na WHERE pay_category_ids IS NOT NULL
"""


def product_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's operating status read from its JSON extra information."""
    return with_product_status(src.read_product_info(prepare(spark), data_dir))


PRODUCT_STATUS_SQL = """
SELECT product_id, product_name,
       CASE WHEN json_valid(extend_info) AND json_type(extend_info) = 'OBJECT'
                 AND json_extract_string(extend_info, '$.product_status') = '1'
            THEN 'Self' ELSE 'Third Party' END AS product_status
FROM product_info
"""


def city_area_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city dimension with each area's tier."""
    return with_area_level(src.read_city_area(prepare(spark), data_dir))


CITY_AREA_LEVELS_SQL = """
SELECT city_id, city_name, area,
       CASE WHEN area IN ('华北', '华东') THEN 'A' WHEN area IN ('华南', '华中') THEN 'B'
            WHEN area IN ('西北', '西南') THEN 'C' ELSE 'D' END AS area_level
FROM city_area
"""


def ingest_user_actions_to(spark: SparkSession, data_dir: str, target: str) -> int:
    """Load the raw action files into a typed table at ``target``, partitioned by log date.

    Any previous table at ``target`` is replaced as a whole (static overwrite),
    so a second run with the same input gives the same table.  Returns the
    number of rows whose action time could not be read.
    """
    typed = typed_actions(spark, data_dir)
    replace_table(typed, target, partition_by=("date",))
    written = spark.read.parquet(target)
    unreadable = written.where(F.col("action_time").isNull()).count()
    log.info("ingested actions into %s; %d rows with unreadable action_time", target, unreadable)
    return unreadable


def ingest_user_actions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the action log into the table at ``target``, by default a new one in the work folder, and read it back."""
    target = target or run_folder(spark, "user_visit_action")
    ingest_user_actions_to(spark, data_dir, target)
    return spark.read.schema(schemas.ACTIONS).parquet(target).select(*schemas.ACTIONS.fieldNames())


INGEST_USER_ACTIONS_SQL = NORMALIZE_ACTIONS_SQL


def load_user_info(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the user profiles stored at ``target`` by those of ``data_dir``, and read them back.

    A load that fails leaves the profiles of the load before.  Without a target, the table is
    ``user_info`` in the work folder.
    """
    profiles = src.read_user_info(prepare(spark), data_dir)
    table = StoredTable(spark, target or f"{work_root(spark)}/user_info", schemas.USER_INFO)
    table.replace(profiles)
    return table.read()


LOAD_USER_INFO_SQL = "SELECT * FROM user_info"

UNREADABLE_ACTION_TIMES_SQL = f"SELECT count(*) FROM user_visit_action WHERE ({ACTION_TIME}) IS NULL"
