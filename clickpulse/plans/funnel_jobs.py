"""Page-flow funnel jobs: over the whole action log, and over one task cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import funnel
from clickpulse.plans.action_jobs import typed_actions
from clickpulse.plans.session_jobs import COHORT_ACTIONS_SQL, DEFAULT_TASK, task_cohort_actions
from clickpulse.operators.sessions import summarize_sessions
from clickpulse.plans.sqltext import normalized_actions, session_summary

# The target page flow of the conversion report.
TARGET_FLOW = (1, 2, 3, 4, 5, 6, 7)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.page_transitions(typed_actions(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
SELECT session_id, from_page, to_page FROM (
  SELECT session_id, page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
  FROM ({normalized_actions()}) WHERE action_time IS NOT NULL
) WHERE to_page IS NOT NULL
"""


def target_page_transitions(spark: SparkSession, data_dir: str, flow=TARGET_FLOW) -> DataFrame:
    return funnel.target_page_transitions(funnel.page_transitions(typed_actions(spark, data_dir)), flow)


def _pairs_values(flow) -> str:
    return ", ".join(f"({s}, {a}, {b})" for s, a, b in funnel.flow_pairs(flow))


TARGET_PAGE_TRANSITIONS_SQL = f"""
SELECT t.session_id, t.from_page, t.to_page FROM ({PAGE_TRANSITIONS_SQL}) t
WHERE (t.from_page, t.to_page) IN (SELECT (a, b) FROM (VALUES {_pairs_values(TARGET_FLOW)}) p(s, a, b))
"""


def page_pair_counts(spark: SparkSession, data_dir: str, flow=TARGET_FLOW) -> DataFrame:
    transitions = funnel.page_transitions(typed_actions(spark, data_dir))
    return funnel.page_pair_counts(funnel.target_page_transitions(transitions, flow), flow)


PAGE_PAIR_COUNTS_SQL = f"""
SELECT CAST(p.s AS INTEGER) AS step, CAST(p.a AS BIGINT) AS from_page, CAST(p.b AS BIGINT) AS to_page,
       count(t.session_id) AS pair_count
FROM (VALUES {_pairs_values(TARGET_FLOW)}) p(s, a, b)
LEFT JOIN ({PAGE_TRANSITIONS_SQL}) t ON t.from_page = p.a AND t.to_page = p.b
GROUP BY 1, 2, 3
"""


def entry_page_views(spark: SparkSession, data_dir: str, flow=TARGET_FLOW) -> DataFrame:
    return funnel.entry_page_views(typed_actions(spark, data_dir), flow)


ENTRY_PAGE_VIEWS_SQL = f"SELECT count(*) FILTER (WHERE page_id = {TARGET_FLOW[0]}) AS entry_views FROM user_visit_action"


def page_conversion(spark: SparkSession, data_dir: str, flow=TARGET_FLOW) -> DataFrame:
    return funnel.page_conversion(typed_actions(spark, data_dir), flow)


PAGE_CONVERSION_SQL = f"""
WITH c AS ({PAGE_PAIR_COUNTS_SQL}),
d AS (SELECT step, from_page, to_page, pair_count,
             coalesce(lag(pair_count) OVER (ORDER BY step), ({ENTRY_PAGE_VIEWS_SQL})) AS den FROM c)
SELECT step, from_page, to_page, pair_count,
       CASE WHEN den > 0 THEN pair_count::DOUBLE / den END AS rate
FROM d
"""


def packed_page_conversion(spark: SparkSession, data_dir: str, flow=TARGET_FLOW) -> DataFrame:
    return funnel.packed_page_conversion(typed_actions(spark, data_dir), flow)


PACKED_PAGE_CONVERSION_SQL = f"""
WITH c AS ({PAGE_PAIR_COUNTS_SQL}),
d AS (SELECT step, from_page, to_page, pair_count,
             coalesce(lag(pair_count) OVER (ORDER BY step), ({ENTRY_PAGE_VIEWS_SQL})) AS den FROM c),
e AS (SELECT step, from_page || '_' || to_page || '=' ||
             CASE WHEN den > 0 THEN
               CAST(((2 * pair_count * 1000000 + den) // (2 * den)) // 1000000 AS VARCHAR) || '.' ||
               lpad(CAST(((2 * pair_count * 1000000 + den) // (2 * den)) % 1000000 AS VARCHAR), 6, '0')
             ELSE 'null' END AS entry FROM d)
SELECT string_agg(entry, '|' ORDER BY step) AS convert_rate FROM e
"""


def page_conversion_by_cohort(spark: SparkSession, data_dir: str, params=DEFAULT_TASK, flow=TARGET_FLOW) -> DataFrame:
    """One-hop conversion along the flow over the task cohort's actions only."""
    return funnel.page_conversion(task_cohort_actions(spark, data_dir, params), flow)


def _conversion_sql(actions_sql: str) -> str:
    pairs = f"""
SELECT session_id, from_page, to_page FROM (
  SELECT session_id, page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
  FROM ({actions_sql}) WHERE action_time IS NOT NULL
) WHERE to_page IS NOT NULL
"""
    counts = f"""
SELECT CAST(p.s AS INTEGER) AS step, CAST(p.a AS BIGINT) AS from_page, CAST(p.b AS BIGINT) AS to_page,
       count(t.session_id) AS pair_count
FROM (VALUES {_pairs_values(TARGET_FLOW)}) p(s, a, b)
LEFT JOIN ({pairs}) t ON t.from_page = p.a AND t.to_page = p.b
GROUP BY 1, 2, 3
"""
    entry = f"SELECT count(*) FILTER (WHERE page_id = {TARGET_FLOW[0]}) FROM ({actions_sql})"
    return f"""
WITH c AS ({counts}),
d AS (SELECT step, from_page, to_page, pair_count,
             coalesce(lag(pair_count) OVER (ORDER BY step), ({entry})) AS den FROM c)
SELECT step, from_page, to_page, pair_count, CASE WHEN den > 0 THEN pair_count::DOUBLE / den END AS rate FROM d
"""


PAGE_CONVERSION_BY_COHORT_SQL = _conversion_sql(COHORT_ACTIONS_SQL)


def session_funnel_by_hour(spark: SparkSession, data_dir: str, flow=TARGET_FLOW) -> DataFrame:
    """Per start hour, the share of sessions that visit the flow's pages in order up to each step."""
    actions = typed_actions(spark, data_dir)
    return funnel.session_funnel_by_hour(summarize_sessions(actions), actions, flow)


def _session_funnel_sql(flow) -> str:
    timed = f"SELECT session_id, page_id, action_time FROM ({normalized_actions()}) WHERE action_time IS NOT NULL"
    ctes = [f"tm AS ({timed})", f"r1 AS (SELECT session_id, min(action_time) AS t FROM tm WHERE page_id = {flow[0]} GROUP BY 1)"]
    for step, page in enumerate(flow[1:], start=2):
        ctes.append(
            f"r{step} AS (SELECT tm.session_id, min(tm.action_time) AS t FROM tm JOIN r{step - 1} p "
            f"ON tm.session_id = p.session_id WHERE tm.page_id = {page} AND tm.action_time > p.t GROUP BY 1)"
        )
    reach = " UNION ALL ".join(f"SELECT session_id, {step} AS step FROM r{step}" for step in range(1, len(flow) + 1))
    ctes.append(f"reach AS (SELECT session_id, max(step) AS steps FROM ({reach}) GROUP BY 1)")
    ctes.append(
        f"s AS (SELECT session_id, CAST(start_time AS DATE) AS date, CAST(hour(start_time) AS INTEGER) AS hour "
        f"FROM ({session_summary(f'({normalized_actions()})')}) WHERE start_time IS NOT NULL)"
    )
    steps = ", ".join(f"({step}, {page})" for step, page in enumerate(flow, start=1))
    return f"""
WITH {', '.join(ctes)},
j AS (SELECT s.date, s.hour, coalesce(r.steps, 0) AS steps FROM s LEFT JOIN reach r ON s.session_id = r.session_id),
g AS (SELECT date, hour, count(*) AS sessions FROM j GROUP BY 1, 2)
SELECT g.date, g.hour, CAST(f.step AS INTEGER) AS step, CAST(f.page AS BIGINT) AS page_id, g.sessions,
       (SELECT count(*) FROM j WHERE j.date = g.date AND j.hour = g.hour AND j.steps >= f.step) AS reached_sessions,
       (SELECT count(*) FROM j WHERE j.date = g.date AND j.hour = g.hour AND j.steps >= f.step)::DOUBLE / g.sessions
           AS reached_share
FROM g CROSS JOIN (VALUES {steps}) f(step, page)
"""


SESSION_FUNNEL_BY_HOUR_SQL = _session_funnel_sql(TARGET_FLOW)
