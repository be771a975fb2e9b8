"""What visitors do over a visit and over the weeks: clicks after landing, page flows,
sources of conversions and retention.

Windows run inside one visitor's hour and take what they need of other hours from a table
with one row per visitor and hour, so a visitor with millions of hits is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.referrer import DIRECT, URL_HOST_PATTERN, referrer_host
from ..functions.timekeys import period_start, utc_day
from .sessions import VISITOR, session_hits, visitor_hits


def _clicked(element: str) -> Column:
    return F.coalesce((F.col("data_type") == "clickStream") & (F.col("click_div") == element), F.lit(False))


def landing_click_through(stored: DataFrame, element: str) -> DataFrame:
    """Per site and week of session start: sessions, and how many click ``element`` after their first hit."""
    hits = session_hits(stored, _clicked(element).alias("clicked"))
    visits = hits.groupBy(*VISITOR, "_session").agg(F.max(F.col("clicked") & (F.col("ms") > F.col("_session"))).alias("clicked"))
    week = period_start(utc_day(F.timestamp_millis("_session")), "week")
    return (visits.groupBy("app_id", week.alias("week"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("clicked").alias("clicked"))
            .withColumn("click_through", F.col("clicked") / F.col("sessions")))


def _next_views(stored: DataFrame) -> DataFrame:
    """Page views with ``next``, the (page, ms) of the following view in the session, if any."""
    hour, here = [*VISITOR, "_session", "chunk"], F.struct("page", "ms")
    views = session_hits(stored, "page", "data_type").where("data_type = 'pageStream'")
    later = (views.groupBy(*hour).agg(F.min_by(here, "ms").alias("_first"))
             .withColumn("_later", F.lead("_first").over(Window.partitionBy(*VISITOR, "_session").orderBy("chunk"))).drop("_first"))
    following = F.coalesce(F.lead(here).over(Window.partitionBy(*hour).orderBy("ms")), F.col("_later"))
    return views.join(later, hour).withColumn("next", following)


def page_flows(stored: DataFrame) -> DataFrame:
    """Moves from each page to the next page viewed in the session, and their share of the page's views."""
    moves = (_next_views(stored).groupBy("app_id", "page", F.col("next.page").alias("next_page"))
             .agg(F.count(F.lit(1)).alias("moves")))
    return (moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("app_id", "page")))
            .where("next_page is not null"))


READING_ACCURACY = 800  # items a sketch keeps; its ranks are off by well under one percent


def daily_reading_times(stored: DataFrame) -> DataFrame:
    """One mergeable quantile sketch of reading times, in seconds, per site, page and day.  A view's
    reading time ends with the session's next view; its last view has none."""
    seconds = (F.col("next.ms") - F.col("ms")) / 1000
    return (_next_views(stored).where("next is not null").groupBy("app_id", "page", utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("timed_views"), F.kll_sketch_agg_double(seconds, F.lit(READING_ACCURACY)).alias("sketch")))


def reading_times(daily: DataFrame, grain: str = "month") -> DataFrame:
    """Median and 90th percentile per site, page and period, from the daily sketches alone."""
    merged = (daily.groupBy("app_id", "page", period_start(F.col("day"), grain).alias(grain))
              .agg(F.sum("timed_views").alias("timed_views"), F.kll_merge_agg_double("sketch", F.lit(READING_ACCURACY)).alias("sketch")))
    return merged.select("app_id", "page", grain, "timed_views", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_s"),
                         F.kll_sketch_get_quantile_double("sketch", F.lit(0.9)).alias("p90_s"))


def conversion_sources(stored: DataFrame, element: str, lookback_days: int = 30) -> DataFrame:
    """Every click on ``element`` with the outside host that last brought its visitor, at most
    ``lookback_days`` before; ``(direct)`` without one."""
    host = F.when(F.col("referrer").rlike(URL_HOST_PATTERN), referrer_host(F.col("referrer")))
    hits = (visitor_hits(stored, "page", _clicked(element).alias("converts"), host.alias("host"))
            .where(F.col("converts") | F.col("host").isNotNull())
            .withColumn("arrival", F.when(F.col("host").isNotNull(), F.struct("ms", "ts", "host"))))
    hour = [*VISITOR, "chunk"]
    before = Window.partitionBy(*VISITOR).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (hits.groupBy(*hour).agg(F.max("arrival").alias("_last"))
               .withColumn("_earlier", F.max("_last").over(before)).drop("_last"))
    so_far = F.max("arrival").over(Window.partitionBy(*hour).orderBy("ms").rowsBetween(Window.unboundedPreceding, 0))
    credited = F.col("ms") - F.col("source.ms") <= lookback_days * 86_400_000
    return (hits.withColumn("_so_far", so_far).where("converts").join(earlier, hour)
            .withColumn("source", F.coalesce("_so_far", "_earlier"))
            .select("app_id", "ts", "ip", "page",
                    F.coalesce(F.when(credited, F.col("source.host")), F.lit(DIRECT)).alias("referrer_host"),
                    F.when(credited, F.col("source.ts")).alias("arrival_ts")))


def visitor_retention(stored: DataFrame) -> DataFrame:
    """Per site and week of first visit: how many of the new visitors (by ip) come back in each later week."""
    weeks = (stored.where(F.col("ip").isNotNull() & (F.col("ip") != ""))
             .select("app_id", "ip", period_start(utc_day(F.col("ts")), "week").alias("week")).distinct())
    first = F.min("week").over(Window.partitionBy("app_id", "ip"))
    counts = (weeks.withColumn("cohort_week", first)
              .groupBy("app_id", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
              .agg(F.count(F.lit(1)).alias("visitors")))
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("visitors"))).over(Window.partitionBy("app_id", "cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("visitors") / F.col("cohort_size"))
