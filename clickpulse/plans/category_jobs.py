"""Category jobs: touches by kind, combined counts, the cohort's top categories and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import categories
from clickpulse.plans.action_jobs import typed_actions
from clickpulse.plans.session_jobs import COHORT_ACTIONS_SQL, DEFAULT_TASK, task_cohort_actions
from clickpulse.plans.sqltext import normalized_actions

TOP_K = 10


def active_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.active_categories(typed_actions(spark, data_dir))


def _events_sql(src: str) -> str:
    return f"""
SELECT click_category_id AS category_id, 'click' AS kind FROM {src} WHERE click_category_id IS NOT NULL
UNION ALL SELECT unnest(order_category_ids), 'order' FROM {src} WHERE order_category_ids IS NOT NULL
UNION ALL SELECT unnest(pay_category_ids), 'pay' FROM {src} WHERE pay_category_ids IS NOT NULL
"""


ACTIVE_CATEGORIES_SQL = f"""
WITH na AS ({normalized_actions()}) SELECT DISTINCT category_id FROM ({_events_sql('na')})
"""


def category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_clicks(typed_actions(spark, data_dir))


CATEGORY_CLICKS_SQL = f"""
SELECT click_category_id AS category_id, count(*) AS click_count
FROM ({normalized_actions()}) WHERE click_category_id IS NOT NULL GROUP BY 1
"""


def category_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_orders(typed_actions(spark, data_dir))


CATEGORY_ORDERS_SQL = f"""
SELECT category_id, count(*) AS order_count
FROM (SELECT unnest(order_category_ids) AS category_id FROM ({normalized_actions()})) GROUP BY 1
"""


def category_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_pays(typed_actions(spark, data_dir))


CATEGORY_PAYS_SQL = f"""
SELECT category_id, count(*) AS pay_count
FROM (SELECT unnest(pay_category_ids) AS category_id FROM ({normalized_actions()})) GROUP BY 1
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_counts(typed_actions(spark, data_dir))


def _counts_sql(src: str) -> str:
    return f"""
SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
       count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM ({_events_sql(src)}) GROUP BY category_id
"""


CATEGORY_COUNTS_SQL = f"WITH na AS ({normalized_actions()}) {_counts_sql('na')}"


def cohort_top_categories(spark: SparkSession, data_dir: str, params=DEFAULT_TASK, k: int = TOP_K) -> DataFrame:
    return categories.top_categories(task_cohort_actions(spark, data_dir, params), k)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_top_categories(spark, data_dir)


TOP_CATEGORIES_SQL = f"""
WITH ca AS ({COHORT_ACTIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER)
           AS rank, category_id, click_count, order_count, pay_count
FROM ({_counts_sql('ca')})
ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT {TOP_K}
"""


def cohort_top_category_clicks(spark: SparkSession, data_dir: str, params=DEFAULT_TASK) -> DataFrame:
    actions = task_cohort_actions(spark, data_dir, params)
    return categories.top_category_clicks(actions, categories.top_categories(actions, TOP_K))


def top_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_top_category_clicks(spark, data_dir)


TOP_CATEGORY_CLICKS_SQL = f"""
SELECT session_id, click_category_id AS category_id, action_time
FROM ({COHORT_ACTIONS_SQL})
WHERE click_category_id IN (SELECT category_id FROM ({TOP_CATEGORIES_SQL}))
"""


def category_session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_session_clicks(typed_actions(spark, data_dir))


CATEGORY_SESSION_CLICKS_SQL = f"""
SELECT click_category_id AS category_id, session_id, count(*) AS click_count
FROM ({normalized_actions()}) WHERE click_category_id IS NOT NULL GROUP BY 1, 2
"""


def cohort_top_sessions(spark: SparkSession, data_dir: str, params=DEFAULT_TASK, k: int = TOP_K) -> DataFrame:
    touches = categories.category_sessions(task_cohort_actions(spark, data_dir, params))
    return categories.top_sessions_per_category(touches, TOP_K, k)


def top_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_top_sessions(spark, data_dir)


TOP_SESSIONS_PER_CATEGORY_SQL = f"""
SELECT category_id, CAST(rank AS INTEGER) AS rank, session_id, click_count FROM (
  SELECT category_id, session_id, click_count,
         row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rank
  FROM (SELECT category_id, session_id, count(*) AS click_count FROM ({TOP_CATEGORY_CLICKS_SQL}) GROUP BY 1, 2)
) WHERE rank <= {TOP_K}
"""


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, sessions that clicked it and the share that later ordered and paid for it."""
    return categories.category_conversion(typed_actions(spark, data_dir))


CATEGORY_CONVERSION_SQL = f"""
WITH na AS ({normalized_actions()}),
t AS (
  SELECT session_id, action_time, click_category_id AS category_id, 'click' AS kind FROM na
  WHERE click_category_id IS NOT NULL
  UNION ALL SELECT session_id, action_time, unnest(order_category_ids), 'order' FROM na WHERE order_category_ids IS NOT NULL
  UNION ALL SELECT session_id, action_time, unnest(pay_category_ids), 'pay' FROM na WHERE pay_category_ids IS NOT NULL
),
s AS (
  SELECT session_id, category_id,
         min(action_time) FILTER (WHERE kind = 'click') AS first_click,
         max(action_time) FILTER (WHERE kind = 'order') AS last_order,
         max(action_time) FILTER (WHERE kind = 'pay') AS last_pay
  FROM t WHERE action_time IS NOT NULL GROUP BY 1, 2
)
SELECT category_id, count(*) AS clicked_sessions,
       count(*) FILTER (WHERE last_order > first_click) AS ordered_sessions,
       count(*) FILTER (WHERE last_pay > first_click) AS paid_sessions,
       (count(*) FILTER (WHERE last_order > first_click))::DOUBLE / count(*) AS order_share,
       (count(*) FILTER (WHERE last_pay > first_click))::DOUBLE / count(*) AS pay_share
FROM s WHERE first_click IS NOT NULL GROUP BY category_id
"""
