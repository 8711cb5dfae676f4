"""Every job with a SQL statement of its result gives the same rows as DuckDB on that SQL."""

from __future__ import annotations

import pytest

from clickpulse.plans import action_jobs, ad_jobs, area_jobs, behaviour_jobs, category_jobs, funnel_jobs, session_jobs, stream_jobs
from tests.conftest import as_bag, duck

CASES = [
    ("scan_actions", action_jobs.scan_actions, action_jobs.SCAN_ACTIONS_SQL),
    ("normalize_actions", action_jobs.normalize_actions, action_jobs.NORMALIZE_ACTIONS_SQL),
    ("action_time_keys", action_jobs.action_time_keys, action_jobs.ACTION_TIME_KEYS_SQL),
    ("actions_of_kind", action_jobs.actions_of_kind, action_jobs.ACTIONS_OF_KIND_SQL),
    ("category_events", action_jobs.category_events, action_jobs.CATEGORY_EVENTS_SQL),
    ("product_status", action_jobs.product_status, action_jobs.PRODUCT_STATUS_SQL),
    ("city_area_levels", action_jobs.city_area_levels, action_jobs.CITY_AREA_LEVELS_SQL),
    ("ingest_user_actions", action_jobs.ingest_user_actions, action_jobs.INGEST_USER_ACTIONS_SQL),
    ("load_user_info", action_jobs.load_user_info, action_jobs.LOAD_USER_INFO_SQL),
    ("summarize_sessions", session_jobs.summarize_sessions, session_jobs.SUMMARIZE_SESSIONS_SQL),
    ("enrich_sessions", session_jobs.enrich_sessions, session_jobs.ENRICH_SESSIONS_SQL),
    ("filter_sessions_by_age", session_jobs.filter_sessions_by_age, session_jobs.FILTER_SESSIONS_BY_AGE_SQL),
    (
        "filter_sessions_by_attributes",
        session_jobs.filter_sessions_by_attributes,
        session_jobs.FILTER_SESSIONS_BY_ATTRIBUTES_SQL,
    ),
    (
        "filter_sessions_by_interests",
        session_jobs.filter_sessions_by_interests,
        session_jobs.FILTER_SESSIONS_BY_INTERESTS_SQL,
    ),
    ("session_cohort", session_jobs.session_cohort, session_jobs.SESSION_COHORT_SQL),
    ("cohort_actions", session_jobs.cohort_actions, session_jobs.COHORT_ACTIONS_SQL),
    ("visit_length_histogram", session_jobs.visit_length_histogram, session_jobs.VISIT_LENGTH_HISTOGRAM_SQL),
    ("step_length_histogram", session_jobs.step_length_histogram, session_jobs.STEP_LENGTH_HISTOGRAM_SQL),
    ("session_length_ratios", session_jobs.session_length_ratios, session_jobs.SESSION_LENGTH_RATIOS_SQL),
    ("sessions_per_hour", session_jobs.sessions_per_hour, session_jobs.SESSIONS_PER_HOUR_SQL),
    ("sample_quotas", session_jobs.sample_quotas, session_jobs.SAMPLE_QUOTAS_SQL),
    ("active_categories", category_jobs.active_categories, category_jobs.ACTIVE_CATEGORIES_SQL),
    ("category_clicks", category_jobs.category_clicks, category_jobs.CATEGORY_CLICKS_SQL),
    ("category_orders", category_jobs.category_orders, category_jobs.CATEGORY_ORDERS_SQL),
    ("category_pays", category_jobs.category_pays, category_jobs.CATEGORY_PAYS_SQL),
    ("category_counts", category_jobs.category_counts, category_jobs.CATEGORY_COUNTS_SQL),
    ("top_categories", category_jobs.top_categories, category_jobs.TOP_CATEGORIES_SQL),
    ("top_category_clicks", category_jobs.top_category_clicks, category_jobs.TOP_CATEGORY_CLICKS_SQL),
    ("category_session_clicks", category_jobs.category_session_clicks, category_jobs.CATEGORY_SESSION_CLICKS_SQL),
    (
        "top_sessions_per_category",
        category_jobs.top_sessions_per_category,
        category_jobs.TOP_SESSIONS_PER_CATEGORY_SQL,
    ),
    ("page_transitions", funnel_jobs.page_transitions, funnel_jobs.PAGE_TRANSITIONS_SQL),
    ("target_page_transitions", funnel_jobs.target_page_transitions, funnel_jobs.TARGET_PAGE_TRANSITIONS_SQL),
    ("page_pair_counts", funnel_jobs.page_pair_counts, funnel_jobs.PAGE_PAIR_COUNTS_SQL),
    ("entry_page_views", funnel_jobs.entry_page_views, funnel_jobs.ENTRY_PAGE_VIEWS_SQL),
    ("page_conversion", funnel_jobs.page_conversion, funnel_jobs.PAGE_CONVERSION_SQL),
    ("packed_page_conversion", funnel_jobs.packed_page_conversion, funnel_jobs.PACKED_PAGE_CONVERSION_SQL),
    ("clicks_with_area", area_jobs.clicks_with_area, area_jobs.CLICKS_WITH_AREA_SQL),
    ("area_product_clicks", area_jobs.area_product_clicks, area_jobs.AREA_PRODUCT_CLICKS_SQL),
    ("area_city_labels", area_jobs.area_city_labels, area_jobs.AREA_CITY_LABELS_SQL),
    ("product_clicks_with_info", area_jobs.product_clicks_with_info, area_jobs.PRODUCT_CLICKS_WITH_INFO_SQL),
    ("area_top_products", area_jobs.area_top_products, area_jobs.AREA_TOP_PRODUCTS_SQL),
    ("parse_ad_clicks", ad_jobs.parse_ad_clicks, ad_jobs.PARSE_AD_CLICKS_SQL),
    ("ad_click_rejects", ad_jobs.ad_click_rejects, ad_jobs.AD_CLICK_REJECTS_SQL),
    ("read_blacklist", ad_jobs.read_blacklist, ad_jobs.READ_BLACKLIST_SQL),
    ("ad_user_click_counts", ad_jobs.ad_user_click_counts, ad_jobs.AD_USER_CLICK_COUNTS_SQL),
    ("lookup_click_counts", ad_jobs.lookup_click_counts, ad_jobs.LOOKUP_CLICK_COUNTS_SQL),
    ("derive_blacklist", ad_jobs.derive_blacklist, ad_jobs.DERIVE_BLACKLIST_SQL),
    ("drop_blacklisted_clicks", ad_jobs.drop_blacklisted_clicks, ad_jobs.DROP_BLACKLISTED_CLICKS_SQL),
    ("ad_stat", ad_jobs.ad_stat, ad_jobs.AD_STAT_SQL),
    ("ad_province_top3", ad_jobs.ad_province_top3, ad_jobs.AD_PROVINCE_TOP3_SQL),
    ("ad_click_trend", ad_jobs.ad_click_trend, ad_jobs.AD_CLICK_TREND_SQL),
    ("merge_user_ad_counts", ad_jobs.merge_user_ad_counts, ad_jobs.MERGE_USER_AD_COUNTS_SQL),
    ("append_blacklist", ad_jobs.append_blacklist, ad_jobs.APPEND_BLACKLIST_SQL),
    ("publish_ad_lines", ad_jobs.publish_ad_lines, ad_jobs.PUBLISH_AD_LINES_SQL),
    ("blacklist_filtered_stream", stream_jobs.blacklist_filtered_stream, ad_jobs.DROP_BLACKLISTED_CLICKS_SQL),
    ("ad_user_click_counts_stream", stream_jobs.ad_user_click_counts_stream, ad_jobs.MERGE_USER_AD_COUNTS_SQL),
    ("ad_stat_stream", stream_jobs.ad_stat_stream, ad_jobs.AD_STAT_SQL),
    ("ad_province_top3_stream", stream_jobs.ad_province_top3_stream, ad_jobs.AD_PROVINCE_TOP3_SQL),
    ("ad_click_trend_stream", stream_jobs.ad_click_trend_stream, ad_jobs.AD_CLICK_TREND_SQL),
    ("ad_stream_job", stream_jobs.ad_stream_job, stream_jobs.AD_STREAM_JOB_SQL),
    ("page_conversion_by_cohort", funnel_jobs.page_conversion_by_cohort, funnel_jobs.PAGE_CONVERSION_BY_COHORT_SQL),
    ("area_top_products_by_cohort", area_jobs.area_top_products_by_cohort, area_jobs.AREA_TOP_PRODUCTS_BY_COHORT_SQL),
    ("category_conversion", category_jobs.category_conversion, category_jobs.CATEGORY_CONVERSION_SQL),
    ("session_funnel_by_hour", funnel_jobs.session_funnel_by_hour, funnel_jobs.SESSION_FUNNEL_BY_HOUR_SQL),
    ("page_engagement", behaviour_jobs.page_engagement, behaviour_jobs.PAGE_ENGAGEMENT_SQL),
    ("search_term_results", behaviour_jobs.search_term_results, behaviour_jobs.SEARCH_TERM_RESULTS_SQL),
    ("cohort_retention_by_week", behaviour_jobs.cohort_retention_by_week, behaviour_jobs.COHORT_RETENTION_BY_WEEK_SQL),
    ("also_bought_products", behaviour_jobs.also_bought_products, behaviour_jobs.ALSO_BOUGHT_PRODUCTS_SQL),
    ("action_log_audit", behaviour_jobs.action_log_audit, behaviour_jobs.ACTION_LOG_AUDIT_SQL),
    ("ad_payment_attribution", behaviour_jobs.ad_payment_attribution, behaviour_jobs.AD_PAYMENT_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_dirty_tables(spark, odd_dir, name, job, sql):
    got = as_bag(job(spark, odd_dir).collect())
    want = as_bag(duck(odd_dir).sql(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize(
    "name,job,sql",
    [c for c in CASES if c[0] in ("top_categories", "page_conversion", "area_top_products", "ad_stream_job")],
    ids=lambda c: c if isinstance(c, str) else "",
)
def test_headline_jobs_match_sql_on_smallest_scale(spark, sf_small, name, job, sql):
    assert as_bag(job(spark, sf_small).collect()) == as_bag(duck(sf_small).sql(sql).fetchall())
