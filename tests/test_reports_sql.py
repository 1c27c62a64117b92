"""Dashboard and history reports against their SQL statements in DuckDB."""

import pytest

from accesslens.plans import dashboard as db
from accesslens.plans import history as hi
from accesslens.sources.tables import read_log_snapshot, read_sites
from tests.oracle import assert_same

CASES = [
    ("filtered_log_range", lambda l, s: db.filtered_log_range(l), db.FILTERED_LOG_RANGE_SQL),
    ("pages_per_day", lambda l, s: db.pages_per_day(l), db.PAGES_PER_DAY_SQL),
    ("popular_pages_all", lambda l, s: db.popular_pages_all(l), db.POPULAR_PAGES_ALL_SQL),
    ("megabytes_by_path_all", lambda l, s: db.megabytes_by_path_all(l), db.MEGABYTES_BY_PATH_ALL_SQL),
    ("total_megabytes_range", lambda l, s: db.total_megabytes_range(l, s), db.TOTAL_MEGABYTES_RANGE_SQL),
    ("user_agents_range", lambda l, s: db.user_agents_range(l), db.USER_AGENTS_RANGE_SQL),
    ("external_referrals", lambda l, s: db.external_referrals(l, s), db.EXTERNAL_REFERRALS_SQL),
    ("internal_referrals", lambda l, s: db.internal_referrals(l, s), db.INTERNAL_REFERRALS_SQL),
    ("broken_pages_range", lambda l, s: db.broken_pages_range(l), db.BROKEN_PAGES_RANGE_SQL),
    ("daily_site_summary", lambda l, s: hi.daily_site_summary(l), hi.DAILY_SITE_SUMMARY_SQL),
    ("hourly_traffic", lambda l, s: hi.hourly_traffic(l), hi.HOURLY_TRAFFIC_SQL),
    ("status_class_daily", lambda l, s: hi.status_class_daily(l), hi.STATUS_CLASS_DAILY_SQL),
    ("unique_addresses_daily", lambda l, s: hi.unique_addresses_daily(l), hi.UNIQUE_ADDRESSES_DAILY_SQL),
    ("new_vs_returning_daily", lambda l, s: hi.new_vs_returning_daily(l), hi.NEW_VS_RETURNING_DAILY_SQL),
    ("day_over_day_change", lambda l, s: hi.day_over_day_change(l), hi.DAY_OVER_DAY_CHANGE_SQL),
    ("rolling_7day_requests", lambda l, s: hi.rolling_7day_requests(l), hi.ROLLING_7DAY_REQUESTS_SQL),
    ("traffic_anomaly_days", lambda l, s: hi.traffic_anomaly_days(l), hi.TRAFFIC_ANOMALY_DAYS_SQL),
    ("visitor_cohorts", lambda l, s: hi.visitor_cohorts(l), hi.VISITOR_COHORTS_SQL),
    ("month_to_date_report", lambda l, s: db.month_to_date_report(l, s, "2024-10-20"), db.MONTH_TO_DATE_REPORT_SQL),
    ("traffic_change_drivers", lambda l, s: db.traffic_change_drivers(l, "2024-10-20"), db.TRAFFIC_CHANGE_DRIVERS_SQL),
    ("path_first_seen", lambda l, s: hi.path_first_seen(l), hi.PATH_FIRST_SEEN_SQL),
    ("path_daily_counts", lambda l, s: hi.path_daily_counts(l), hi.PATH_DAILY_COUNTS_SQL),
    ("path_weekly_trend", lambda l, s: hi.path_weekly_trend(l), hi.PATH_WEEKLY_TREND_SQL),
    ("path_error_rates", lambda l, s: hi.path_error_rates(l), hi.PATH_ERROR_RATES_SQL),
    ("broken_pages_with_referers", lambda l, s: hi.broken_pages_with_referers(l),
     hi.BROKEN_PAGES_WITH_REFERERS_SQL),
    ("protocol_share_daily", lambda l, s: hi.protocol_share_daily(l), hi.PROTOCOL_SHARE_DAILY_SQL),
    ("bot_traffic_share_daily", lambda l, s: hi.bot_traffic_share_daily(l),
     hi.BOT_TRAFFIC_SHARE_DAILY_SQL),
    ("browser_share_daily", lambda l, s: hi.browser_share_daily(l), hi.BROWSER_SHARE_DAILY_SQL),
    ("top_client_addresses", lambda l, s: hi.top_client_addresses(l), hi.TOP_CLIENT_ADDRESSES_SQL),
    ("client_requests", lambda l, s: hi.client_requests(l), hi.CLIENT_REQUESTS_SQL),
    ("remote_user_requests", lambda l, s: hi.remote_user_requests(l), hi.REMOTE_USER_REQUESTS_SQL),
    ("external_landing_pages", lambda l, s: hi.external_landing_pages(l, s),
     hi.EXTERNAL_LANDING_PAGES_SQL),
    ("referer_host_counts", lambda l, s: hi.referer_host_counts(l, s), hi.REFERER_HOST_COUNTS_SQL),
    ("internal_navigation_pairs", lambda l, s: hi.internal_navigation_pairs(l, s),
     hi.INTERNAL_NAVIGATION_PAIRS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, name, build, sql):
    folder = request.getfixturevalue(which)
    assert_same(build(read_log_snapshot(spark, folder), read_sites(spark, folder)), sql, folder)


def test_referral_law(spark, odd):
    """Internal + external + NULL-referer rows cover the whole range."""
    log, sites = read_log_snapshot(spark, odd), read_sites(spark, odd)
    total = db.filtered_log_range(log).count()
    nulls = db.filtered_log_range(log).filter("http_referer IS NULL").count()
    ext = db.external_referrals(log, sites).groupBy().sum("count").collect()[0][0]
    intl = db.internal_referrals(log, sites).groupBy().sum("count").collect()[0][0]
    assert ext + intl + nulls == total


def test_total_equals_sum_of_paths(spark, odd):
    log, sites = read_log_snapshot(spark, odd), read_sites(spark, odd)
    totals = {r["site"]: r["megabytes"] for r in db.total_megabytes_range(log, sites).collect()}
    per_path = {r["site"]: r["m"] for r in db.megabytes_by_path_all(log)
                .groupBy("site").agg({"megabytes": "sum"}).withColumnRenamed("sum(megabytes)", "m")
                .collect()}
    for site, total in totals.items():
        assert abs(total - per_path.get(site, 0.0)) < 1e-6


def test_dashboard_sections(spark, sf0001):
    out = db.site_dashboard(read_log_snapshot(spark, sf0001), read_sites(spark, sf0001),
                            site="blog")
    assert {r["site"] for r in out.select("site").distinct().collect()} == {"blog"}
    assert len({r["section"] for r in out.select("section").distinct().collect()}) == 9
