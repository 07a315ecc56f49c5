"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from clickflow.plans import ad_queries, ad_sql, ingest, session_analysis, session_queries, session_sql
from clickflow.plans import stream_queries
from tests.compare import assert_same

SESSION_CASES = [
    "normalize_actions", "visit_action_rejects", "scan_actions", "scan_users", "task_specs",
    "session_rollup", "enrich_sessions", "filter_age", "filter_professionals", "filter_cities",
    "filter_sex", "filter_keywords", "filter_categories", "filter_sessions", "cohort_actions",
    "category_events", "touched_categories", "category_click_counts", "category_order_counts",
    "category_pay_counts", "category_metrics", "top_categories", "session_category_clicks",
    "top_category_session_clicks", "top_sessions_per_category", "top_session_details",
    "session_detail", "visit_length_histogram", "step_length_histogram", "session_aggr_stat",
    "sessions_per_hour", "hourly_sample_quotas", "stratified_session_sample",
    "sampled_session_details", "daily_session_summary", "top_search_keywords",
]

AD_CASES = [
    "parse_ad_clicks", "ad_click_rejects", "dynamic_blacklist", "kept_ad_clicks", "drop_blacklisted",
    "daily_user_ad_clicks", "over_threshold_users", "running_ad_stats", "province_ad_clicks",
    "province_top_ads", "ad_click_trend", "ad_click_trend_watermarked", "last_hour_trend",
    "blacklist_snapshot",
]


@pytest.mark.parametrize("name", SESSION_CASES)
def test_session_query(spark, sf001, name):
    df = getattr(session_queries, name)(spark, sf001)
    assert_same(df, sf001, getattr(session_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", AD_CASES)
def test_ad_query(spark, sf001, name):
    df = getattr(ad_queries, name)(spark, sf001)
    assert_same(df, sf001, getattr(ad_sql, name.upper() + "_SQL"))


def test_session_analysis_returns_stat_row(spark, sf001):
    assert_same(session_analysis.session_analysis(spark, sf001), sf001, session_sql.SESSION_ANALYSIS_SQL)


def test_ingested_actions_equal_typed_rows(spark, sf001):
    assert_same(ingest.ingest_visit_actions(spark, sf001), sf001, session_sql.NORMALIZE_ACTIONS_SQL)


STREAM_CASES = [
    ("ad_click_analysis", "RUNNING_AD_STATS"), ("running_province_top_ads", "PROVINCE_TOP_ADS"),
    ("ad_click_trend", "AD_CLICK_TREND"), ("ingest_ad_clicks", "PARSE_AD_CLICKS"),
    ("ad_click_stream", "AD_CLICK_STREAM"), ("ad_click_trend_watermarked", "AD_CLICK_TREND_WATERMARKED"), ("upsert_add", "DAILY_USER_AD_CLICKS"),
    ("append_blacklist", "DYNAMIC_BLACKLIST"), ("replace_groups", "REPLACE_GROUPS"),
    ("fixed_ban_ad_stats", "FIXED_BAN_AD_STATS"),
]


@pytest.mark.parametrize("name,sql", STREAM_CASES)
def test_stream_and_sink_queries(spark, sf0001, name, sql):
    df = getattr(stream_queries, name)(spark, sf0001)
    assert_same(df, sf0001, getattr(ad_sql, sql + "_SQL"))


def test_batch_ingest_equals_stream_ingest(spark, sf0001):
    batch = stream_queries.backfilled_job(spark, sf0001).clicks()
    assert_same(batch, sf0001, ad_sql.PARSE_AD_CLICKS_SQL)
