"""Shared pieces of the DuckDB SQL that states what each job returns.

The SQL runs over the input tables registered as views under their own names
and is used by the tests to check the Spark jobs.  These fragments type the raw
action log exactly as :func:`clickpulse.functions.actions.normalize_actions`
does.
"""

from __future__ import annotations

LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")


def id_list(column: str) -> str:
    """DuckDB expression: comma list text -> list of BIGINT, null when no integer is left."""
    ids = (
        f"list_filter(list_transform(string_split({column}, ','), "
        "lambda x: TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') "
        "THEN regexp_replace(x, '^\\s+|\\s+$', '', 'g') END AS BIGINT)), lambda y: y IS NOT NULL)"
    )
    return f"CASE WHEN len({ids}) > 0 THEN {ids} END"


ACTION_TIME = (
    "CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END"
)

NORMALIZED_ACTIONS = f"""
SELECT CAST(date AS DATE) AS date, user_id, session_id, page_id,
       {ACTION_TIME} AS action_time,
       nullif(search_keyword, '') AS search_keyword,
       nullif(click_category_id, -1) AS click_category_id,
       nullif(click_product_id, -1) AS click_product_id,
       {id_list('order_category_ids')} AS order_category_ids,
       {id_list('order_product_ids')} AS order_product_ids,
       {id_list('pay_category_ids')} AS pay_category_ids,
       {id_list('pay_product_ids')} AS pay_product_ids,
       city_id
FROM user_visit_action
"""


def normalized_actions(where: str = "") -> str:
    """Typed actions, optionally restricted by a predicate on the raw columns."""
    return NORMALIZED_ACTIONS + (f" WHERE {where}" if where else "")


SESSION_SUMMARY_FROM = """
SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time, max(action_time) AS end_time,
       date_diff('second', min(action_time), max(action_time)) AS visit_length,
       count(*) AS step_length,
       list_sort(list_distinct(list(search_keyword))) AS search_keywords,
       list_sort(list_distinct(list(click_category_id))) AS click_category_ids
FROM {src}
GROUP BY session_id
"""


def session_summary(src: str) -> str:
    return SESSION_SUMMARY_FROM.format(src=src)


PARSED_CLICKS = """
SELECT DISTINCT msg_partition, msg_offset, CAST(ingest_ts AS TIMESTAMP) AS ingest_ts,
       make_timestamp(TRY_CAST(split_part(value, ' ', 1) AS BIGINT) * 1000) AS ts,
       split_part(value, ' ', 2) AS province, split_part(value, ' ', 3) AS city,
       TRY_CAST(split_part(value, ' ', 4) AS BIGINT) AS user_id, TRY_CAST(split_part(value, ' ', 5) AS BIGINT) AS ad_id
FROM ad_click_log
WHERE regexp_full_match(value, '[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+')
"""
