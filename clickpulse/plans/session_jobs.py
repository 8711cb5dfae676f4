"""Session jobs: summaries, profile enrichment, filters, the cohort and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.functions.actions import normalize_actions
from clickpulse.operators import sampling, sessions
from clickpulse.params import TaskParams
from clickpulse.plans.sqltext import normalized_actions, session_summary
from clickpulse.session import prepare, work_root
from clickpulse.sources import tables as src

# The standing monthly task: log dates of March 2024, users aged 20 to 50.
DEFAULT_TASK = TaskParams(start_date="2024-03-01", end_date="2024-03-31", start_age=20, end_age=50)
# Example attribute and interest filters of a campaign task.
CAMPAIGN_PROFESSIONALS = ("teacher", "engineer", "教师")
CAMPAIGN_CITIES = ("桐城", "梅城")
CAMPAIGN_SEX = ("female",)
CAMPAIGN_KEYWORDS = ("desk lamp", "台灯", "umbrella")
CAMPAIGN_CATEGORIES = (0, 17, 42)
# Sample size of the hour-stratified session sample, and its seed.
SAMPLE_SIZE = 1000
SAMPLE_SEED = 42


def _all_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.summarize_sessions(normalize_actions(src.read_raw_actions(prepare(spark), data_dir)))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.enrich_sessions(_all_sessions(spark, data_dir), src.read_user_info(spark, data_dir))


def task_actions(spark: SparkSession, data_dir: str, params: TaskParams = DEFAULT_TASK) -> DataFrame:
    """Typed actions of the task's log dates (the date filter reaches the scan)."""
    raw = src.scan_actions(prepare(spark), data_dir, params.start_date, params.end_date)
    return normalize_actions(raw)


def summarize_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _all_sessions(spark, data_dir)


SUMMARIZE_SESSIONS_SQL = session_summary(f"({normalized_actions()})")


def enrich_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


ENRICH_SESSIONS_SQL = f"""
SELECT s.session_id, s.user_id, s.start_time, s.end_time, s.visit_length, s.step_length,
       s.search_keywords, s.click_category_ids, u.age, u.professional, u.city, u.sex
FROM ({SUMMARIZE_SESSIONS_SQL}) s JOIN user_info u ON s.user_id = u.user_id
"""


def filter_sessions_by_age(spark: SparkSession, data_dir: str, start_age=20, end_age=50) -> DataFrame:
    return sessions.filter_sessions_by_age(_enriched(spark, data_dir), start_age, end_age).select(
        "session_id", "user_id", "visit_length", "step_length", "age"
    )


FILTER_SESSIONS_BY_AGE_SQL = f"""
SELECT session_id, user_id, visit_length, step_length, age
FROM ({ENRICH_SESSIONS_SQL}) WHERE age BETWEEN 20 AND 50
"""


def filter_sessions_by_attributes(
    spark: SparkSession,
    data_dir: str,
    professionals=CAMPAIGN_PROFESSIONALS,
    cities=CAMPAIGN_CITIES,
    sex=CAMPAIGN_SEX,
) -> DataFrame:
    return sessions.filter_sessions_by_attributes(_enriched(spark, data_dir), professionals, cities, sex).select(
        "session_id", "user_id", "professional", "city", "sex"
    )


FILTER_SESSIONS_BY_ATTRIBUTES_SQL = f"""
SELECT session_id, user_id, professional, city, sex
FROM ({ENRICH_SESSIONS_SQL})
WHERE professional IN ('teacher', 'engineer', '教师') AND city IN ('桐城', '梅城') AND sex IN ('female')
"""


def filter_sessions_by_interests(
    spark: SparkSession, data_dir: str, keywords=CAMPAIGN_KEYWORDS, category_ids=CAMPAIGN_CATEGORIES
) -> DataFrame:
    return sessions.filter_sessions_by_interests(_all_sessions(spark, data_dir), keywords, category_ids).select(
        "session_id", "user_id", "search_keywords", "click_category_ids"
    )


FILTER_SESSIONS_BY_INTERESTS_SQL = f"""
SELECT session_id, user_id, search_keywords, click_category_ids
FROM ({SUMMARIZE_SESSIONS_SQL})
WHERE list_has_any(search_keywords, ['desk lamp', '台灯', 'umbrella'])
  AND list_has_any(click_category_ids, [0, 17, 42]::BIGINT[])
"""


def cohort(spark: SparkSession, data_dir: str, params: TaskParams = DEFAULT_TASK) -> DataFrame:
    """The task's filtered sessions with profiles."""
    return sessions.session_cohort(task_actions(spark, data_dir, params), src.read_user_info(spark, data_dir), params)


def session_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort(spark, data_dir, DEFAULT_TASK)


TASK_ACTIONS_SQL = normalized_actions("CAST(date AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'")

SESSION_COHORT_SQL = f"""
SELECT s.session_id, s.user_id, s.start_time, s.end_time, s.visit_length, s.step_length,
       s.search_keywords, s.click_category_ids, u.age, u.professional, u.city, u.sex
FROM ({session_summary(f"({TASK_ACTIONS_SQL})")}) s JOIN user_info u ON s.user_id = u.user_id
WHERE u.age BETWEEN 20 AND 50
"""


def task_cohort_actions(spark: SparkSession, data_dir: str, params: TaskParams = DEFAULT_TASK) -> DataFrame:
    actions = task_actions(spark, data_dir, params)
    return sessions.cohort_actions(actions, cohort(spark, data_dir, params))


def cohort_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return task_cohort_actions(spark, data_dir, DEFAULT_TASK)


COHORT_ACTIONS_SQL = f"""
SELECT * FROM ({TASK_ACTIONS_SQL}) a
WHERE a.session_id IN (SELECT session_id FROM ({SESSION_COHORT_SQL}))
"""


def visit_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.visit_length_histogram(cohort(spark, data_dir))


def _histogram_sql(measure: str, buckets) -> str:
    rows = ", ".join(f"('{label}', {low}, {high if high is not None else 'NULL'})" for label, low, high in buckets)
    return f"""
SELECT b.bucket, count(c.session_id) AS session_count
FROM (VALUES {rows}) b(bucket, lo, hi)
LEFT JOIN ({SESSION_COHORT_SQL}) c ON c.{measure} >= b.lo AND (b.hi IS NULL OR c.{measure} <= b.hi)
GROUP BY b.bucket
"""


VISIT_LENGTH_HISTOGRAM_SQL = _histogram_sql("visit_length", sessions.VISIT_LENGTH_BUCKETS)


def step_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.step_length_histogram(cohort(spark, data_dir))


STEP_LENGTH_HISTOGRAM_SQL = _histogram_sql("step_length", sessions.STEP_LENGTH_BUCKETS)


def session_length_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_length_ratios(cohort(spark, data_dir))


def _ratio_sql(measure: str, label: str, low: int, high: int | None) -> str:
    cond = f"{measure} >= {low}" + (f" AND {measure} <= {high}" if high is not None else "")
    n = f"count(*) FILTER (WHERE {cond})"
    return (
        f"CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * {n} + count(*)) // (2 * count(*))) / 100.0 END"
        f" AS {measure}_{label}_ratio"
    )


SESSION_LENGTH_RATIOS_SQL = (
    "SELECT count(*) AS session_count, "
    + ", ".join(
        [_ratio_sql("visit_length", *b) for b in sessions.VISIT_LENGTH_BUCKETS]
        + [_ratio_sql("step_length", *b) for b in sessions.STEP_LENGTH_BUCKETS]
    )
    + f" FROM ({SESSION_COHORT_SQL})"
)


def sessions_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessions_per_hour(cohort(spark, data_dir))


SESSIONS_PER_HOUR_SQL = f"""
SELECT CAST(start_time AS DATE) AS date, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS session_count
FROM ({SESSION_COHORT_SQL}) WHERE start_time IS NOT NULL GROUP BY 1, 2
"""


def task_sample_quotas(spark: SparkSession, data_dir: str, params=DEFAULT_TASK, n: int = SAMPLE_SIZE):
    return sampling.sample_quotas(sessions.sessions_per_hour(cohort(spark, data_dir, params)), n)


def sample_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    return task_sample_quotas(spark, data_dir)


SAMPLE_QUOTAS_SQL = f"""
WITH h AS ({SESSIONS_PER_HOUR_SQL}),
p AS (SELECT date, hour, session_count AS hour_count, sum(session_count) OVER (PARTITION BY date) AS day_count,
             {SAMPLE_SIZE} // (SELECT count(DISTINCT date) FROM h) AS per_day FROM h)
SELECT date, hour, hour_count, CAST(day_count AS BIGINT) AS day_count,
       least(hour_count, (hour_count * per_day) // day_count) AS quota
FROM p
"""


def task_sample(spark: SparkSession, data_dir: str, params=DEFAULT_TASK, n: int = SAMPLE_SIZE, seed=SAMPLE_SEED):
    """A random sample of the task's cohort, with each start hour's share.

    The cohort is built once and kept in the shared work folder: its hours are counted before it is sampled.
    """
    work_root(spark)
    c = cohort(spark, data_dir, params).checkpoint(eager=True)
    quotas = sampling.sample_quotas(sessions.sessions_per_hour(c), n)
    return sampling.sample_sessions(c, quotas, seed)


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return task_sample(spark, data_dir)


def sample_session_details(spark: SparkSession, data_dir: str) -> DataFrame:
    # Sampled sessions are in the cohort, so their actions need no other filter than the task's dates.
    return sampling.sample_session_details(task_actions(spark, data_dir), task_sample(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.approx_session_length_quantiles(_all_sessions(spark, data_dir))
