"""Jobs on visitor behaviour: engagement, search, retention, products bought together, buyers of ads.

Where a repeated delivery must not count twice, identical raw rows are merged before typing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickpulse.functions.actions import normalize_actions, spread_repeats
from clickpulse.operators import attribution, audit, behaviour, forecast
from clickpulse.plans import ad_jobs
from clickpulse.plans.action_jobs import typed_actions
from clickpulse.plans.sqltext import ACTION_TIME, normalized_actions
from clickpulse.session import prepare, run_folder
from clickpulse.sinks.tables import replace_table
from clickpulse.sources import tables as src

FORECAST_CUTOFF = dt.datetime(2024, 3, 22, tzinfo=dt.timezone.utc)

# Typed actions with a time, identical raw rows once.
ONCE_SQL = normalized_actions().replace("FROM user_visit_action", "FROM (SELECT DISTINCT * FROM user_visit_action)")
TIMED_ONCE_SQL = f"SELECT * FROM ({ONCE_SQL}) WHERE action_time IS NOT NULL"


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: views, entries, exits, bounces and time spent."""
    return behaviour.page_engagement(normalize_actions(spread_repeats(src.read_raw_actions(prepare(spark), data_dir)).distinct()))


PAGE_ENGAGEMENT_SQL = f"""
WITH w AS (
  SELECT page_id, session_id, row_number() OVER s = 1 AS enters, lead(action_time) OVER s IS NULL AS leaves,
         date_diff('second', action_time, lead(action_time) OVER s) AS seconds
  FROM ({TIMED_ONCE_SQL}) WINDOW s AS (PARTITION BY session_id ORDER BY action_time, page_id)
)
SELECT page_id, count(*) AS view_count, count(DISTINCT session_id) AS session_count,
       count(*) FILTER (WHERE enters) AS entry_count, count(*) FILTER (WHERE leaves) AS exit_count,
       count(*) FILTER (WHERE enters AND leaves) AS bounce_count,
       count(*) FILTER (WHERE leaves) / count(*) AS exit_rate, avg(seconds) AS avg_seconds
FROM w GROUP BY page_id
"""


def search_term_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term: searches, sessions, and the sessions that click and pay afterwards."""
    raw = src.read_raw_actions(prepare(spark), data_dir)
    searches = normalize_actions(spread_repeats(raw.where("search_keyword is not null")).distinct())
    return behaviour.search_term_results(searches, normalize_actions(raw))


SEARCH_TERM_RESULTS_SQL = f"""
WITH a AS ({TIMED_ONCE_SQL}),
s AS (SELECT term, session_id, count(*) AS n, min(action_time) AS since
      FROM (SELECT *, lower(regexp_replace(search_keyword, '^[\\s\\v\\p{{Z}}\\x{{85}}]+|[\\s\\v\\p{{Z}}\\x{{85}}]+$', '', 'g')) AS term FROM a)
      WHERE term != '' GROUP BY 1, 2),
c AS (SELECT session_id, max(action_time) FILTER (WHERE click_category_id IS NOT NULL) AS clicked,
             max(action_time) FILTER (WHERE pay_category_ids IS NOT NULL) AS paid FROM a GROUP BY 1)
SELECT term, CAST(sum(n) AS BIGINT) AS search_count, count(*) AS session_count,
       count(*) FILTER (WHERE clicked >= since) AS clicked_sessions, count(*) FILTER (WHERE paid >= since) AS paid_sessions,
       count(*) FILTER (WHERE paid >= since) / count(*) AS paid_rate
FROM s JOIN c USING (session_id) GROUP BY term
"""


def cohort_retention_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's first-time users who act again in each later week."""
    return behaviour.cohort_retention_by_week(typed_actions(spark, data_dir), src.read_user_info(spark, data_dir))


COHORT_RETENTION_BY_WEEK_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', action_time) AS DATE) AS week
           FROM ({normalized_actions()}) WHERE action_time IS NOT NULL AND user_id IN (SELECT user_id FROM user_info)),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
c AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY 1),
r AS (SELECT cohort_week, week, count(*) AS n FROM w JOIN f USING (user_id) GROUP BY 1, 2)
SELECT c.cohort_week, a.week AS activity_week, CAST(date_diff('day', c.cohort_week, a.week) // 7 AS INTEGER) AS weeks_later,
       cohort_users, coalesce(n, 0) AS retained_users, coalesce(n, 0) / cohort_users AS retention
FROM c JOIN (SELECT DISTINCT week FROM w) a ON a.week > c.cohort_week
LEFT JOIN r ON r.cohort_week = c.cohort_week AND r.week = a.week
"""


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten products most often paid for in the same session."""
    return behaviour.also_bought_products(typed_actions(spark, data_dir), src.read_product_info(spark, data_dir))


ALSO_BOUGHT_PRODUCTS_SQL = f"""
WITH b AS (SELECT DISTINCT session_id, product_id
           FROM (SELECT session_id, unnest(pay_product_ids) AS product_id FROM ({normalized_actions()}))
           WHERE product_id IN (SELECT product_id FROM product_info)),
h AS (SELECT product_id, count(*) AS held FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS other_id, count(*) AS shared
      FROM b x JOIN b y ON x.session_id = y.session_id AND x.product_id != y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, other_id) AS rank FROM p)
SELECT r.product_id, CAST(rank AS INTEGER) AS rank, other_id, product_name AS other_name, shared AS shared_baskets,
       shared / h.held AS share, (shared / h.held) / (o.held / (SELECT count(DISTINCT session_id) FROM b)) AS lift
FROM r JOIN h ON h.product_id = r.product_id JOIN h o ON o.product_id = other_id
JOIN product_info i ON i.product_id = other_id WHERE rank <= 10
"""


def audit_actions(spark: SparkSession, data_dir: str, quarantine: str) -> DataFrame:
    """Audit the raw log per log date, and write its rows without a readable time to ``quarantine``."""
    raw = src.read_raw_actions(prepare(spark), data_dir)
    replace_table(audit.unreadable_actions(raw), quarantine)
    dimensions = (read(spark, data_dir) for read in (src.read_user_info, src.read_product_info, src.read_city_area))
    return audit.action_log_audit(raw, *dimensions)


def action_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit with its quarantine table in a new folder under the work folder."""
    return audit_actions(spark, data_dir, run_folder(spark, "unreadable_actions"))


ACTION_LOG_AUDIT_SQL = f"""
WITH t AS (SELECT * REPLACE (({ACTION_TIME}) AS action_time) FROM user_visit_action),
m AS (SELECT session_id FROM user_visit_action GROUP BY 1 HAVING count(DISTINCT user_id) > 1),
d AS (SELECT date, count(*) AS n FROM (SELECT DISTINCT * FROM user_visit_action) GROUP BY 1)
SELECT date, count(*) AS row_count, count(*) - any_value(d.n) AS repeated_rows,
       count(*) FILTER (WHERE action_time IS NULL) AS unreadable_times,
       count(*) FILTER (WHERE strftime(action_time, '%Y-%m-%d') != date) AS misfiled_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_users,
       count(*) FILTER (WHERE click_product_id != -1 AND click_product_id NOT IN (SELECT product_id FROM product_info)) AS unknown_products,
       count(*) FILTER (WHERE city_id NOT IN (SELECT city_id FROM city_area)) AS unknown_cities,
       count(*) FILTER (WHERE session_id IN (SELECT session_id FROM m)) AS mixed_session_rows
FROM t JOIN d USING (date) GROUP BY date
"""


def ad_payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad: clicks, and the payments of users whose last click before paying was on it."""
    raw = src.read_raw_actions(prepare(spark), data_dir).where("pay_category_ids is not null")
    payments = normalize_actions(spread_repeats(raw).distinct()).where("pay_category_ids is not null and action_time is not null")
    return attribution.ad_payment_attribution(ad_jobs.drop_blacklisted_clicks(spark, data_dir), payments)


AD_PAYMENT_ATTRIBUTION_SQL = f"""
WITH c AS ({ad_jobs.DROP_BLACKLISTED_CLICKS_SQL}),
k AS (SELECT user_id, ts, min(ad_id) AS ad_id FROM c GROUP BY 1, 2),
p AS (SELECT user_id, action_time FROM ({TIMED_ONCE_SQL}) WHERE pay_category_ids IS NOT NULL),
j AS (SELECT k.ad_id, p.user_id FROM p ASOF JOIN k ON p.user_id = k.user_id AND p.action_time >= k.ts
      WHERE k.ts >= p.action_time - INTERVAL 168 HOUR),
a AS (SELECT ad_id, count(*) AS payments, count(DISTINCT user_id) AS buyers FROM j GROUP BY 1),
n AS (SELECT ad_id, count(*) AS clicks FROM c GROUP BY 1)
SELECT n.ad_id, clicks AS click_count, coalesce(payments, 0) AS payment_count, coalesce(buyers, 0) AS buyer_count,
       coalesce(payments, 0) / clicks AS payment_rate
FROM n LEFT JOIN a ON n.ad_id = a.ad_id
"""


def purchase_forecast(spark: SparkSession, data_dir: str, cutoff: dt.datetime = FORECAST_CUTOFF) -> DataFrame:
    """Each visitor's chance of paying within seven days of the cutoff."""
    return forecast.purchase_forecast(typed_actions(spark, data_dir), cutoff)
