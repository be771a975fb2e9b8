"""Traffic jobs over the ``hits`` table (and the geo tables where a report places IPs).

Each job keeps one stored hit per site and millisecond (highest ``seq``) and then runs
its report.  Jobs whose report is a metric of the daily report write it into a
report table partitioned by metric and day, replacing only the days they computed,
and return the stored rows.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import agents, referrer
from ..functions.timekeys import utc_day
from ..operators import geo, reports
from ..operators.dedup import stored_hits, thin_crowds, with_day, with_time_keys
from ..session import checkpointed, run_dir
from ..sources import store
from ..sources.tables import read_table

log = logging.getLogger(__name__)


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_day(stored_hits(read_table(spark, tables_dir, "hits")))


def _blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ip_blocks")


def _as_metric(df: DataFrame, metric: str, column: str) -> DataFrame:
    return df.select("app_id", "day", F.lit(metric).alias("metric"),
                     F.col(column).cast("string").alias("dim_value"), "n")


def _stored_metric(spark: SparkSession, job: str, report: DataFrame, metric: str,
                   column: str) -> DataFrame:
    path = f"{run_dir(spark, job)}/daily_report"
    store.write_report(_as_metric(report, metric, column), path)
    return store.read_report(spark, path, metric).select("app_id", "day", F.col("dim_value").alias(column), "n")


def daily_page_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per site, day and exact page; written as the ``page`` metric."""
    return _stored_metric(spark, "daily_page_hits", reports.page_hits(_stored(spark, tables_dir)),
                          "page", "page")


def daily_browser_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_metric(spark, "daily_browser_hits", reports.browser_hits(_stored(spark, tables_dir)),
                          "browser", "browser")


def daily_os_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_metric(spark, "daily_os_hits", reports.os_hits(_stored(spark, tables_dir)), "os", "os")


def daily_city_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per site, day and city, written as the ``city`` metric.  Hits are counted per
    IP prefix and placed once; that small table is checkpointed, feeds the report, and
    gives the number of hits without a city, which is logged for the run."""
    located = checkpointed(reports.located_counts(_stored(spark, tables_dir), _blocks(spark, tables_dir)))
    cities = (located.where(F.col("city_id").isNotNull())
              .groupBy("app_id", "day", "city_id").agg(F.sum("n").alias("n")))
    out = _stored_metric(spark, "daily_city_hits", cities, "city", "city_id")
    misses = located.where(F.col("city_id").isNull()).agg(F.sum("n")).first()[0] or 0
    log.info("daily_city_hits: %s hits without a city", misses)
    return out.select("app_id", "day", F.col("city_id").cast("int").alias("city_id"), "n")


def daily_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """All four metrics from one read of hits, written by (metric, day).  In a folder used
    before, all metrics of the computed days are replaced and other days stay."""
    path = f"{run_dir(spark, 'daily_report', out)}/daily_report"
    days = with_day(read_table(spark, tables_dir, "hits").select("ts")) if out else None
    hits = reports.report_fields(read_table(spark, tables_dir, "hits"))
    store.write_report(reports.daily_report(stored_hits(hits), _blocks(spark, tables_dir), collected=hits), path, days)
    return store.read_report(spark, path)


def _report_table(spark: SparkSession, tables_dir: str, job: str, report_path: str | None) -> DataFrame:
    """The daily report stored at ``report_path``; without one, it is built and stored first."""
    return store.read_report(spark, report_path) if report_path else daily_report(spark, tables_dir, run_dir(spark, job))


def wide_daily_report(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """One row per site and day, from the stored daily report at ``report_path`` if given."""
    return reports.wide_report(_report_table(spark, tables_dir, "wide_daily_report", report_path))


def period_report(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Week, month, quarter and half-year rollups of the stored daily report (at
    ``report_path`` if given), written as one table partitioned by grain."""
    rolled = reports.period_report(_report_table(spark, tables_dir, "period_report", report_path))
    path = f"{run_dir(spark, 'period_report')}/period_report"
    rolled.write.mode("overwrite").partitionBy("grain").parquet(path)
    return (spark.read.parquet(path)
            .select("app_id", "grain", "period_start", "metric", "dim_value", "n"))


def all_time_browser_totals(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Add up the daily browser counts of the stored report at ``report_path``; without
    one, the counts are built from hits and stored first."""
    if report_path is None:
        report_path = f"{run_dir(spark, 'all_time_browser_totals')}/daily_report"
        store.write_report(_as_metric(reports.browser_hits(_stored(spark, tables_dir)), "browser", "browser"), report_path)
    daily = store.read_report(spark, report_path, "browser")
    return reports.all_time_totals(daily, "browser").select("app_id", F.col("dim_value").alias("browser"), "n")


def daily_referrer_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.referrer_hits(_stored(spark, tables_dir))


def daily_social_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.social_hits(_stored(spark, tables_dir))


def daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_unique_visitors(_stored(spark, tables_dir))


def period_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.period_unique_visitors(_stored(spark, tables_dir))


def approx_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily HyperLogLog sketches are stored once; weeks and months merge them."""
    path = f"{run_dir(spark, 'approx_unique_visitors')}/visitor_sketches"
    sketches = reports.daily_visitor_sketches(_stored(spark, tables_dir))
    sketches.write.mode("overwrite").parquet(path)
    return reports.approx_visitors(spark.read.parquet(path))


def shared_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors that each two sites share per quarter, from samples stored per site and month."""
    path = f"{run_dir(spark, 'shared_visitors')}/visitor_sets"
    reports.monthly_visitor_sets(_stored(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return reports.shared_visitors(spark.read.parquet(path))


def geolocate_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = stored_hits(read_table(spark, tables_dir, "hits")).select("app_id", "ts", "ip")
    return geo.geolocate(stored, _blocks(spark, tables_dir))


def city_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_misses(_stored(spark, tables_dir), _blocks(spark, tables_dir))


def daily_country_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_hits(_stored(spark, tables_dir), _blocks(spark, tables_dir),
                                read_table(spark, tables_dir, "cities"),
                                read_table(spark, tables_dir, "countries"))


def hits_time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = read_table(spark, tables_dir, "hits").select("seq", "app_id", "ts")
    return with_time_keys(hits)


def hits_user_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    ua = F.col("user_agent")
    return read_table(spark, tables_dir, "hits").select(
        "seq", "user_agent", agents.browser(ua).alias("browser"), agents.operating_system(ua).alias("os"))


def hits_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    host = referrer.referrer_host(F.col("referrer"))
    return (read_table(spark, tables_dir, "hits").select("seq", "referrer", host.alias("referrer_host"))
            .withColumn("social_network", referrer.social_network(F.col("referrer_host"))))


def split_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.split_page_views(stored_hits(read_table(spark, tables_dir, "hits")))


def split_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.split_clicks(stored_hits(read_table(spark, tables_dir, "hits")))


def ten_minute_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ten_minute_hits(stored_hits(read_table(spark, tables_dir, "hits")))


def top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_pages(_stored(spark, tables_dir))


def top_referrer_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_referrer_hosts(stored_hits(read_table(spark, tables_dir, "hits")))


def click_div_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.click_div_counts(_stored(spark, tables_dir))


def daily_site_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.site_summary(_stored(spark, tables_dir))


def new_vs_returning_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_vs_returning(_stored(spark, tables_dir))


def load_hits(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store hits: one per site and millisecond (the highest ``seq``, hits stored earlier at
    ``out`` included), time keys added, written by day."""
    path = f"{run_dir(spark, 'load_hits', out)}/hits"
    hits = read_table(spark, tables_dir, "hits")
    store.merge_hits(with_time_keys(thin_crowds(hits)), path, store.STORED_HITS_SCHEMA, with_day(hits.select("ts")), by_seq=True)
    return store.read_hits(spark, path).select(
        "seq", "app_id", "ts", "ip", "page", "data_type", "click_div", "header", "user_agent",
        "referrer", "day", "bucket", "offset_ms", "legacy_day")


SCAN_SITE = "0827305519"
SCAN_FIRST_DAY = date(2025, 1, 1)
SCAN_LAST_DAY = date(2025, 3, 31)


def scan_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hits of a chosen site plus the alphabetically first other site, first
    quarter of 2025; the scan runs against the stored, day-partitioned table."""
    hits = read_table(spark, tables_dir, "hits")
    path = f"{run_dir(spark, 'scan_hits')}/hits"
    other = hits.where(F.col("app_id") != SCAN_SITE).agg(F.min("app_id")).first()[0]
    sites = [SCAN_SITE] + ([other] if other is not None else [])
    # Site and time make up the key of a stored hit, so both filters may run before the dedup.
    wanted = hits.where(F.col("app_id").isin(sites)
                        & utc_day(F.col("ts")).between(F.lit(SCAN_FIRST_DAY), F.lit(SCAN_LAST_DAY)))
    store.write_hits(with_time_keys(stored_hits(wanted)), path)
    return store.read_hits(spark, path, app_ids=sites, first_day=SCAN_FIRST_DAY,
                           last_day=SCAN_LAST_DAY).select(*read_table(spark, tables_dir, "hits").columns)


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..operators.sessions import sessions, stored_by_hour
    columns = ["seq", "app_id", "ts", "ip", "user_agent", "page"]
    return sessions(stored_by_hour(read_table(spark, tables_dir, "hits").select(*columns)))


def hit_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..operators.quality import hit_quality
    return hit_quality(read_table(spark, tables_dir, "hits"))


def weekly_referrer_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_referrer_trends(_stored(spark, tables_dir))


def session_entry_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_entry_pages(visitor_sessions(spark, tables_dir))
