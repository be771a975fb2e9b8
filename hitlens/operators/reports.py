"""Traffic reports over stored hits: per site and day, per period, and all-time.

Inputs are stored hits (one per site and millisecond, see ``dedup.stored_hits``).
Every report is a grouped count with map-side partial aggregation, so a busy site is
combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import agents, referrer, timekeys
from . import geo
from .dedup import with_day
from .sizing import tasks_for

PAGE_STREAM = "pageStream"
CLICK_STREAM = "clickStream"


def _n():
    return F.count(F.lit(1)).alias("n")


def _daily(stored: DataFrame) -> DataFrame:
    return stored if "day" in stored.columns else with_day(stored)


def page_hits(stored: DataFrame) -> DataFrame:
    """Hits per site, day and exact page string (clicks included)."""
    return _daily(stored).groupBy("app_id", "day", "page").agg(_n())


def browser_hits(stored: DataFrame, rules=agents.BROWSER_RULES) -> DataFrame:
    return (_daily(stored).groupBy("app_id", "day", agents.browser(F.col("user_agent"), rules).alias("browser"))
            .agg(_n()))


def os_hits(stored: DataFrame, rules=agents.OS_RULES) -> DataFrame:
    return (_daily(stored).groupBy("app_id", "day", agents.operating_system(F.col("user_agent"), rules).alias("os"))
            .agg(_n()))


def referrer_hits(stored: DataFrame) -> DataFrame:
    return (_daily(stored).groupBy("app_id", "day", referrer.referrer_host(F.col("referrer")).alias("referrer_host"))
            .agg(_n()))


def social_hits(stored: DataFrame, networks=referrer.SOCIAL_NETWORKS) -> DataFrame:
    net = referrer.social_network(referrer.referrer_host(F.col("referrer")), networks)
    return (_daily(stored).select("app_id", "day", net.alias("social_network"))
            .where(F.col("social_network").isNotNull())
            .groupBy("app_id", "day", "social_network").agg(_n()))


def located_counts(stored: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """(app_id, day, city_id, match_level, n): hits counted per prefix, then placed."""
    return geo.locate_prefix_counts(_daily(stored).select("app_id", "day", "ip"), ip_blocks, ["app_id", "day"])


def city_hits(stored: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Hits per site, day and city; hits without a city are left out."""
    return (located_counts(stored, ip_blocks).where(F.col("city_id").isNotNull())
            .groupBy("app_id", "day", "city_id").agg(F.sum("n").alias("n")))


def city_misses(stored: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Per site and day: all hits and those whose IP found no city."""
    return (located_counts(stored, ip_blocks).groupBy("app_id", "day")
            .agg(F.sum("n").alias("hits"),
                 F.coalesce(F.sum(F.when(F.col("city_id").isNull(), F.col("n"))), F.lit(0)).alias("misses"))
            .select("app_id", "day", F.col("hits").cast("long"), F.col("misses").cast("long")))


def country_hits(stored: DataFrame, ip_blocks: DataFrame, cities: DataFrame,
                 countries: DataFrame) -> DataFrame:
    """Hits per site, day and country: IP to city to country, unknowns left out."""
    city_country = cities.select("city_id", "country_id").dropDuplicates(["city_id"])
    names = countries.select("country_id", F.col("name").alias("country")).dropDuplicates(["country_id"])
    return (located_counts(stored, ip_blocks).where(F.col("city_id").isNotNull())
            .join(city_country, "city_id")
            .join(names, "country_id")
            .groupBy("app_id", "day", "country_id", "country").agg(F.sum("n").alias("n"))
            .select("app_id", "day", "country_id", "country", "n"))


def report_fields(hits: DataFrame) -> DataFrame:
    """What the daily report needs of a hit: short values instead of the agent and address."""
    ua = F.col("user_agent")
    return (geo.with_octets(_daily(hits)).withColumn("browser", agents.browser(ua)).withColumn("os", agents.operating_system(ua))
            .drop("user_agent", "ip", "data_type", "click_div", "header", "referrer"))


def _deal_by_day(hits: DataFrame, tasks: int, days: list[tuple[int | None, int]]) -> DataFrame:
    """Deal ``hits`` out in the order of days, a site's hits of a day to one task (``app_id_task``).

    ``days`` has each day's number and rows, from which tasks of equal shares follow; Spark would
    run all that gives ``hits`` twice to find them.
    """
    total, before, starts = sum(n for _, n in days), 0, []
    for day, n in sorted((d, n) for d, n in days if d is not None):
        starts.append((day, before, n))
        before += n
    starts = hits.sparkSession.createDataFrame(starts, "day_number int, before long, n long")
    # The sites of a day share its tasks by their hash.
    share = F.pmod(F.xxhash64("app_id"), F.lit(1_000_000)) / 1_000_000
    task = (F.col("before") + share * F.col("n")) * tasks / max(total, 1)
    return (hits.join(F.broadcast(starts), F.unix_date("day") == F.col("day_number"), "left")
            .select(*hits.columns, F.coalesce(task.cast("int"), F.lit(0)).alias("app_id_task")).repartitionById(tasks, "app_id_task"))


def daily_report(stored: DataFrame, ip_blocks: DataFrame, gaps: bool = False, most: int = 1_000_000,
                 collected: DataFrame | None = None) -> DataFrame:
    """The long daily report (app_id, day, metric, dim_value, n) in one pass over hits.

    Each hit is placed in its city and cut down to its four values, then dealt out by day and
    site; all metrics are counted there, so rows come in the order of days.  Only a site with
    more than ``most`` hits on a day is counted in many tasks first.  ``stored`` may be reduced
    to ``report_fields`` already.  With ``gaps``, hits without a value give a row with n = 0:
    each day then has rows of all metrics.  ``collected`` are the hits, with ``day``, that ``stored``
    is still to be chosen from: their number tells enough about days and sites to choose only once.
    """
    base = stored if "browser" in stored.columns else report_fields(stored)
    place, crowd = F.xxhash64("day", "app_id"), F.col("n") > most
    days = ((base if collected is None else collected).groupBy("day", place.alias("place")).agg(_n()).groupBy(F.unix_date("day").alias("day"))
            .agg(F.coalesce(F.sum(F.when(~crowd, F.col("n"))), F.lit(0)).alias("n"), F.collect_list(F.when(crowd, F.col("place"))).alias("crowded")).collect())
    crowded = [p for d in days for p in d.crowded]
    placed = (geo.locate(base.select("app_id", "day", "page", "browser", "os", "a", "b", "c"), ip_blocks, salt_misses=True)
              .select("app_id", "day", "page", "browser", "os", F.col("city_id").alias("city")))

    def counted(hits: DataFrame, *dealt: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("dim_value")) for m in ("page", "browser", "os", "city")])
        return (hits.select(*dealt, "app_id", "day", F.explode(values).alias("e")).select(*dealt, "app_id", "day", "e.*")
                .groupBy(*dealt, "app_id", "day", "metric", "dim_value").agg(_n()).drop(*dealt))

    dealt = placed.where(~place.isin(crowded)) if crowded else placed
    sizes = [(d.day, d.n) for d in days]
    report = counted(_deal_by_day(dealt, tasks_for(base, sum(n for _, n in sizes)), sizes), "app_id_task")
    if crowded:
        report = report.unionByName(counted(placed.where(place.isin(crowded))))
    if gaps:
        return report.withColumn("n", F.when(F.col("dim_value").isNull(), 0).otherwise(F.col("n")))
    return report.where("dim_value is not null")


def wide_report(report: DataFrame) -> DataFrame:
    """One row per site and day with one dim_value-to-n map per metric."""
    def metric_map(metric: str, name: str) -> Column:
        entries = F.collect_list(F.when(F.col("metric") == metric, F.struct("dim_value", "n")))
        return F.map_from_entries(entries).alias(name)

    return report.groupBy("app_id", "day").agg(
        metric_map("page", "pages"), metric_map("browser", "browsers"),
        metric_map("os", "systems"), metric_map("city", "cities"))


def period_report(report: DataFrame, grains=("week", "month", "quarter", "half_year")) -> DataFrame:
    """Sum daily counts into weeks (from Monday), months, quarters and half-years.

    A value's days are brought together once, and all its periods are summed there."""
    return (report.repartition(tasks_for(report), "app_id", "metric", "dim_value").select("app_id", "metric", "dim_value", "n",
                          F.explode(timekeys.periods(F.col("day"), grains)).alias("p"))
            .groupBy("app_id", F.col("p.grain").alias("grain"), F.col("p.period_start").alias("period_start"),
                     "metric", "dim_value")
            .agg(F.sum("n").alias("n"))
            .select("app_id", "grain", "period_start", "metric", "dim_value", "n"))


def all_time_totals(report: DataFrame, metric: str = "browser") -> DataFrame:
    """Add a metric's daily counts over all days, per site and value."""
    return (report.where(F.col("metric") == metric).groupBy("app_id", "dim_value")
            .agg(F.sum("n").alias("n")))


def visitor(ip: Column) -> Column:
    """A visitor is a non-null, non-empty IP string compared exactly; else null."""
    return F.when(ip.isNotNull() & (ip != ""), ip)


def daily_unique_visitors(stored: DataFrame) -> DataFrame:
    return (_daily(stored).groupBy("app_id", "day")
            .agg(F.count_distinct(visitor(F.col("ip"))).alias("visitors")))


def period_unique_visitors(stored: DataFrame, grains=timekeys.GRAINS) -> DataFrame:
    """Distinct visitors per site and period, recounted per period (never summed)."""
    daily = _daily(stored).select("app_id", "day", visitor(F.col("ip")).alias("v")).distinct()
    return (daily.select("app_id", "v", F.explode(timekeys.periods(F.col("day"), grains)).alias("p"))
            .groupBy("app_id", F.col("p.grain").alias("grain"), F.col("p.period_start").alias("period_start"))
            .agg(F.count_distinct("v").alias("visitors")))


SKETCH_LG_K = 14


def daily_visitor_sketches(stored: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable HyperLogLog sketch of visitors per site and day."""
    return (_daily(stored).groupBy("app_id", "day")
            .agg(F.hll_sketch_agg(visitor(F.col("ip")), lg_k).alias("sketch")))


def approx_visitors(sketches: DataFrame, grains=("day", "week", "month")) -> DataFrame:
    """Estimated visitors per site and period by merging the daily sketches."""
    return (sketches.select("app_id", "sketch", F.explode(timekeys.periods(F.col("day"), grains)).alias("p"))
            .groupBy("app_id", F.col("p.grain").alias("grain"), F.col("p.period_start").alias("period_start"))
            .agg(F.hll_union_agg("sketch", True).alias("merged"))
            .select("app_id", "grain", "period_start",
                    F.hll_sketch_estimate("merged").cast("double").alias("visitors_est")))


VISITOR_MARKS = 65_536


def monthly_visitor_sets(stored: DataFrame, most: int = VISITOR_MARKS) -> DataFrame:
    """One mergeable sample of visitors per site and month: (app_id, month, marks, below).

    A visitor's mark is a hash of the address.  Up to ``most`` of the lowest marks are kept;
    ``below`` is the lowest one left out, null where ``marks`` holds all visitors.
    """
    marks = (_daily(stored).where(visitor(F.col("ip")).isNotNull())
             .select("app_id", F.trunc("day", "month").alias("month"), F.xxhash64("ip").alias("mark")).distinct())
    kept = F.col("position") <= most
    return (top_k_rows(marks, ["app_id", "month"], [F.col("mark")], most + 1).groupBy("app_id", "month")
            .agg(F.collect_list(F.when(kept, F.col("mark"))).alias("marks"), F.min(F.when(~kept, F.col("mark"))).alias("below")))


def shared_visitors(monthly: DataFrame) -> DataFrame:
    """Estimated number of visitors that each two sites share per quarter, from monthly samples.

    Sites meet where they have a mark in common, so the work follows the visitors that move
    between sites.  Pairs that share nobody are only listed; the result has a row for every two sites.
    """
    sites = (monthly.groupBy(F.trunc("month", "quarter").alias("quarter"), "app_id")
             .agg(F.array_distinct(F.flatten(F.collect_list("marks"))).alias("marks"), F.min("below").alias("below")))
    marks = (sites.select("quarter", "app_id", "below", F.explode("marks").alias("mark"))
             .where("below is null or mark < below"))
    a = marks.select("quarter", "mark", F.col("app_id").alias("app_a"), F.col("below").alias("x"))
    b = marks.select("quarter", "mark", F.col("app_id").alias("app_b"), F.col("below").alias("y"))
    # Both samples are whole below the lower of their bounds: a known share of all marks.
    below = F.least("x", "y")
    share = F.coalesce(F.min(below).cast("double") / 2.0**64 + 0.5, F.lit(1.0))
    found = (a.join(b, ["quarter", "mark"]).where((F.col("app_a") < F.col("app_b")) & F.coalesce(F.col("mark") < below, F.lit(True)))
             .groupBy("quarter", "app_a", "app_b").agg((F.count(F.lit(1)) / share).alias("shared_est"))
             .groupBy("quarter", "app_a").agg(F.collect_list(F.struct("app_b", "shared_est")).alias("found")))
    listed = monthly.select(F.trunc("month", "quarter").alias("quarter"), F.col("app_id").alias("app_a")).distinct()
    others = listed.groupBy("quarter").agg(F.collect_list("app_a").alias("others"))
    found_b = F.coalesce(F.col("found.app_b"), F.array().cast("array<string>"))
    rest = F.array_except(F.filter("others", lambda other: other > F.col("app_a")), found_b)
    none = F.transform(rest, lambda other: F.struct(other.alias("app_b"), F.lit(0.0).alias("shared_est")))
    return (listed.join(F.broadcast(others), "quarter").join(found, ["quarter", "app_a"], "left")
            .select("quarter", "app_a", F.explode(F.when(F.col("found").isNull(), none).otherwise(F.concat("found", none))).alias("pair"))
            .select("quarter", "app_a", "pair.app_b", "pair.shared_est"))


def ten_minute_hits(stored: DataFrame) -> DataFrame:
    return (stored.groupBy("app_id", timekeys.bucket_start(F.col("ts")).alias("bucket_start"))
            .agg(_n(), F.count_if(F.col("data_type") == PAGE_STREAM).alias("page_views")))


def top_k_rows(rows: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """The first k rows of each group by ``order``, with their ``position``.

    The rank filter lets Spark keep only k rows per group in each task before the
    shuffle, so a site with a huge number of pages still ships at most k per task.
    """
    return (rows.withColumn("position", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
            .where(F.col("position") <= k))


def top_k(counts: DataFrame, group: list[str], value: str, k: int) -> DataFrame:
    """Ranks 1..k of ``value`` per group by n descending, then value ascending."""
    return (top_k_rows(counts, group, [F.col("n").desc(), F.col(value).asc()], k)
            .select(*group, "position", value, "n"))


def top_pages(stored: DataFrame, k: int = 10) -> DataFrame:
    monthly = (_daily(stored).groupBy("app_id", F.trunc("day", "month").alias("month"), "page").agg(_n()))
    return top_k(monthly, ["app_id", "month"], "page", k)


def top_referrer_hosts(stored: DataFrame, k: int = 10) -> DataFrame:
    hosts = stored.groupBy("app_id", referrer.referrer_host(F.col("referrer")).alias("referrer_host")).agg(_n())
    return top_k(hosts, ["app_id"], "referrer_host", k)


def click_div_counts(stored: DataFrame) -> DataFrame:
    return (_daily(stored).where(F.col("data_type") == CLICK_STREAM)
            .groupBy("app_id", "day", "page", F.coalesce("click_div", F.lit("")).alias("click_div"))
            .agg(_n()))


def site_summary(stored: DataFrame) -> DataFrame:
    """Headline figures per site and day."""
    is_view = F.col("data_type") == PAGE_STREAM
    return (_daily(stored).groupBy("app_id", "day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(is_view).alias("page_views"),
        F.count_if(~is_view).alias("clicks"),
        F.count_distinct(visitor(F.col("ip"))).alias("visitors"),
        F.count_if(agents.is_bot(F.col("user_agent"))).alias("bot_hits"),
        F.count_distinct("page").alias("pages")))


def new_vs_returning(stored: DataFrame) -> DataFrame:
    """Per site and day: visitors on their first day there, and returning ones."""
    visits = (_daily(stored).select("app_id", "day", visitor(F.col("ip")).alias("v"))
              .where(F.col("v").isNotNull()).distinct())
    first = Window.partitionBy("app_id", "v")
    return (visits.withColumn("first_day", F.min("day").over(first))
            .groupBy("app_id", "day")
            .agg(F.count_if(F.col("day") == F.col("first_day")).alias("new_visitors"),
                 F.count_if(F.col("day") > F.col("first_day")).alias("returning_visitors")))


def split_page_views(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("data_type") == PAGE_STREAM).select("app_id", "ip", "page", "ts")


def split_clicks(stored: DataFrame) -> DataFrame:
    """Every record that is not exactly ``pageStream`` is a click (null type included)."""
    return (stored.where(~F.coalesce(F.col("data_type") == PAGE_STREAM, F.lit(False)))
            .select("app_id", "ip", "page", "ts", "click_div"))


def split_hits(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(page_views, clicks): every record that is not exactly ``pageStream`` is a click."""
    return split_page_views(stored), split_clicks(stored)


def weekly_referrer_trends(stored: DataFrame) -> DataFrame:
    """Hits per site, referring host and week (from Monday), with the previous week's
    hits (0 if none) and the change.  The previous week is found by an equi-join on the
    week shifted by seven days, so no window has to hold a host's whole history."""
    weekly = (_daily(stored).groupBy("app_id", F.trunc("day", "week").alias("week"),
                                     referrer.referrer_host(F.col("referrer")).alias("referrer_host"))
              .agg(_n()))
    before = weekly.select("app_id", F.date_add("week", 7).alias("week"), "referrer_host",
                           F.col("n").alias("previous_n"))
    return (weekly.join(before, ["app_id", "week", "referrer_host"], "left")
            .select("app_id", "week", "referrer_host", "n",
                    F.coalesce("previous_n", F.lit(0)).cast("long").alias("previous_n"),
                    (F.col("n") - F.coalesce("previous_n", F.lit(0))).cast("long").alias("change")))


def session_entry_pages(sessions: DataFrame) -> DataFrame:
    """Per site, UTC day of the session start and entry page: sessions, their hits, and
    bounces (sessions of a single hit)."""
    from ..functions.timekeys import utc_day
    return (sessions.groupBy("app_id", utc_day(F.col("session_start")).alias("day"), "entry_page")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("hits").cast("long").alias("hits"),
                 F.count_if(F.col("hits") == 1).alias("bounces")))
