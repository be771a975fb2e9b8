"""Page sequences that many sessions of a site follow, found by pattern growth.

A session is kept as the pages viewed after the first match of a path.  A path grows by each
page left there, and only paths that enough sessions follow grow on.

A visitor who never pauses has one endless session.  Before a session becomes one row, views that
no path needs are dropped: the first match of a path of up to five pages can't end on them.
Windows find them within an hour, then within a day, then within the session, so what is left
of a busy hour grows with its different pages and not with its views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import Workspace
from .sessions import VISITOR, session_hits
from .sizing import broadcast_if_small

SESSION = [*VISITOR, "_session"]


def _matched_views(views: DataFrame, span: list[str], longest: int) -> DataFrame:
    """The views on which the first match of some path of ``longest`` pages, begun anywhere before
    ``span``, can end.

    A path reaches a view if a path with one page less ends before it, but not before the
    page's previous view: that view would be the first match.
    """
    in_order = Window.partitionBy(*span).orderBy("ms")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    previous = F.lag("ms").over(Window.partitionBy(*span, "page").orderBy("ms"))
    views = views.withColumn("_previous", previous).withColumn("_reached", F.col("_previous").isNull())
    for _ in range(longest - 1):
        last = F.max(F.when(F.col("_reached"), F.col("ms"))).over(before)
        views = views.withColumn("_reached", F.col("_reached") | F.coalesce(last >= F.col("_previous"), F.lit(False)))
    return views.where("_reached").drop("_previous", "_reached")


def frequent_page_paths(stored: DataFrame, longest: int = 5, min_sessions: int = 5, min_share: float = 0.01) -> DataFrame:
    """Per site, paths of 2 to ``longest`` pages with the sessions that view these pages in this
    order, others in between or not, and their share of all sessions of the site.

    A path needs ``min_sessions`` sessions and ``min_share`` of the site's.
    """
    work = Workspace(stored.sparkSession, "page-paths")
    hits = work.keep(session_hits(stored, "page", "data_type"))
    totals = hits.groupBy("app_id").agg(F.count_if(F.col("ms") == F.col("_session")).alias("total"))
    enough = (F.col("sessions") >= min_sessions) & (F.col("sessions") / F.col("total") >= min_share)

    views = hits.where("data_type = 'pageStream'").select(*SESSION, "chunk", "ms", "page")
    usual = (views.select(*SESSION, "page").distinct().groupBy("app_id", "page").agg(F.count(F.lit(1)).alias("sessions"))
             .join(broadcast_if_small(totals), "app_id").where(enough).select("app_id", "page", "total"))
    views = views.join(broadcast_if_small(work.keep(usual)), ["app_id", "page"])
    for span in ([*SESSION, "chunk"], [*SESSION, "_day"], SESSION):
        views = _matched_views(views.withColumn("_day", F.floor(F.col("chunk") / 24)), span, longest)
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("ms", "page"))), lambda view: view["page"])
    # Sessions with the same pages are one row from here on.
    followed = work.keep(views.groupBy(*SESSION).agg(in_order.alias("rest"), F.any_value("total").alias("total"))
                         .groupBy("app_id", "rest", "total").agg(F.count(F.lit(1)).alias("n"))
                         .withColumn("path", F.array().cast("array<string>")))

    found = []
    for length in range(1, longest + 1):
        grown = (followed.withColumn("page", F.explode(F.array_distinct("rest")))
                 .select("app_id", "total", "n", F.array_append("path", F.col("page")).alias("path"),
                         F.expr("slice(rest, array_position(rest, page) + 1, size(rest))").alias("rest")))
        counted = work.keep(grown.groupBy("app_id", "path", "total").agg(F.sum("n").alias("sessions")).where(enough))
        if length > 1:
            found.append(counted)
        if length < longest:
            kept = broadcast_if_small(counted.select("app_id", "path"))
            followed = work.keep(grown.where(F.size("rest") > 0).join(kept, ["app_id", "path"], "left_semi"))
    paths = found[0]
    for more in found[1:]:
        paths = paths.unionByName(more)
    paths = work.keep(paths.select("app_id", "path", "sessions", (F.col("sessions") / F.col("total")).alias("share")))
    work.drop(last=1)
    return paths
