"""Traffic jobs against their reference SQL on the small tables and the odd tables."""

import pytest

from hitlens.plans import journeys, journeys_sql, traffic
from hitlens.plans import traffic_sql as sql

from .compare import assert_same, duck

CASES = [
    (traffic.daily_page_hits, sql.DAILY_PAGE_HITS_SQL),
    (traffic.daily_browser_hits, sql.DAILY_BROWSER_HITS_SQL),
    (traffic.daily_os_hits, sql.DAILY_OS_HITS_SQL),
    (traffic.daily_city_hits, sql.DAILY_CITY_HITS_SQL),
    (traffic.daily_report, sql.DAILY_REPORT_SQL),
    (traffic.daily_referrer_hits, sql.DAILY_REFERRER_HITS_SQL),
    (traffic.daily_social_hits, sql.DAILY_SOCIAL_HITS_SQL),
    (traffic.daily_unique_visitors, sql.DAILY_UNIQUE_VISITORS_SQL),
    (traffic.all_time_browser_totals, sql.ALL_TIME_BROWSER_TOTALS_SQL),
    (traffic.period_report, sql.PERIOD_REPORT_SQL),
    (traffic.period_unique_visitors, sql.PERIOD_UNIQUE_VISITORS_SQL),
    (traffic.geolocate_hits, sql.GEOLOCATE_HITS_SQL),
    (traffic.city_misses, sql.CITY_MISSES_SQL),
    (traffic.daily_country_hits, sql.DAILY_COUNTRY_HITS_SQL),
    (traffic.hits_time_keys, sql.HITS_TIME_KEYS_SQL),
    (traffic.hits_user_agent, sql.HITS_USER_AGENT_SQL),
    (traffic.hits_referrer, sql.HITS_REFERRER_SQL),
    (traffic.split_page_views, sql.SPLIT_PAGE_VIEWS_SQL),
    (traffic.split_clicks, sql.SPLIT_CLICKS_SQL),
    (traffic.ten_minute_hits, sql.TEN_MINUTE_HITS_SQL),
    (traffic.top_pages, sql.TOP_PAGES_SQL),
    (traffic.top_referrer_hosts, sql.TOP_REFERRER_HOSTS_SQL),
    (traffic.click_div_counts, sql.CLICK_DIV_COUNTS_SQL),
    (traffic.daily_site_summary, sql.DAILY_SITE_SUMMARY_SQL),
    (traffic.new_vs_returning_visitors, sql.NEW_VS_RETURNING_VISITORS_SQL),
    (traffic.hit_quality_report, sql.HIT_QUALITY_REPORT_SQL),
    (traffic.load_hits, sql.LOAD_HITS_SQL),
    (traffic.scan_hits, sql.SCAN_HITS_SQL),
    (traffic.visitor_sessions, sql.VISITOR_SESSIONS_SQL),
    (traffic.weekly_referrer_trends, sql.WEEKLY_REFERRER_TRENDS_SQL),
    (traffic.session_entry_pages, sql.SESSION_ENTRY_PAGES_SQL),
    (journeys.landing_click_through, journeys_sql.LANDING_CLICK_THROUGH_SQL),
    (journeys.page_flows, journeys_sql.PAGE_FLOWS_SQL),
    (journeys.conversion_sources, journeys_sql.CONVERSION_SOURCES_SQL),
    (journeys.visitor_retention, journeys_sql.VISITOR_RETENTION_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, tables_dirs, job, reference):
    for tables_dir in tables_dirs:
        assert_same(job(spark, tables_dir), duck(tables_dir), reference, f"{job.__name__} @ {tables_dir}")
