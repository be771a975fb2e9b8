"""Pair each click live with the page view it was made on.

Page views and clicks are two streams, read by one query so that one writer keeps the tables.
Rows may arrive in any order and however late, so no watermark applies: state lives in two
tables partitioned by day that are only ever added to.

- ``hits`` holds what arrived.  A batch reads the days it touches and their neighbours there,
  and of those only visitors and pages that it holds itself.
- ``pairs`` holds every click looked at with the view known at that time.  More views can only bring
  a click a later one, so the last view found is the pair.

Neither changes when a row is stored twice: a batch replayed after a stop adds what is there
already, and nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timekeys import utc_day
from ..operators.reports import PAGE_STREAM
from ..session import Workspace
from ..sources import store
from .sources import stream_query

PLACE = ["app_id", "ip", "user_agent", "page"]
_FIELDS = "seq long, app_id string, ip string, user_agent string, page string, ts timestamp, click_div string"
HIT_SCHEMA = f"{_FIELDS}, is_view boolean, day date"
PAIR_SCHEMA = "click_seq long, app_id string, click_ts timestamp, page string, click_div string, view struct<ts: timestamp, seq: long>, day date"


def last_views(hits: DataFrame, minutes: int = 30) -> DataFrame:
    """Every click of ``hits`` with ``view``, the same visitor's latest view of the page at or
    before it and at most ``minutes`` earlier; null without one.

    Time is cut into slots of ``minutes``, and views count in their own slot and the next: a visitor
    with millions of hits is spread over slots, and each slot is walked through once.
    """
    width = minutes * 60_000
    slot = F.floor(F.unix_millis("ts") / width)
    slots = F.when(F.col("is_view"), F.array(slot, slot + 1)).otherwise(F.array(slot))
    so_far = (Window.partitionBy(*PLACE, "slot").orderBy("ts", F.col("is_view").desc(), "seq")
              .rowsBetween(Window.unboundedPreceding, 0))
    view = F.last(F.when(F.col("is_view"), F.struct("ts", "seq")), ignorenulls=True).over(so_far)
    recent = F.unix_millis("ts") - F.unix_millis("view.ts") <= width
    return (hits.withColumn("slot", F.explode(slots)).withColumn("view", view).where("not is_view")
            .withColumn("view", F.when(recent, F.col("view"))).drop("slot", "is_view"))


def merge_batch(batch: DataFrame, root: str) -> None:
    """Add a batch of ``visit_hits`` rows to the tables under ``root``."""
    spark = batch.sparkSession
    work = Workspace(spark, "click-views")
    arrived = work.keep(batch.where("ip is not null and ip <> ''").select(
        "seq", "app_id", "ip", F.coalesce("user_agent", F.lit("")).alias("user_agent"), "page", "ts", "click_div",
        F.coalesce(F.col("data_type") == PAGE_STREAM, F.lit(False)).alias("is_view"), utc_day(F.col("ts")).alias("day")).distinct())
    # Stored before the others are read, so that no order of batches can miss a pair.
    store.append_partitioned(arrived, f"{root}/hits", ["day"], PLACE)
    around = arrived.select(F.explode(F.array(F.date_sub("day", 1), "day", F.date_add("day", 1))).alias("day")).distinct()
    stored = store.of_partitions(spark.read.schema(HIT_SCHEMA).parquet(f"{root}/hits"), "day", around)
    touched = arrived.select(*PLACE).distinct()
    pairs = last_views(stored.join(touched, PLACE, "left_semi").distinct()).select(
        F.col("seq").alias("click_seq"), "app_id", F.col("ts").alias("click_ts"), "page", "click_div", "view", "day")
    # Clicks on the outer days lack the views before them; they are looked at when their own day is touched.
    own = arrived.select(F.explode(F.array("day", F.date_add("day", 1))).alias("day")).distinct()
    store.append_partitioned(store.of_partitions(pairs, "day", own), f"{root}/pairs", ["day"], ["app_id", "click_ts"])
    work.drop()


def pair_clicks(views: DataFrame, clicks: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Start the query over a stream of page views and one of clicks; tables live under ``root``."""
    spark = views.sparkSession
    store.ensure_table(spark, f"{root}/hits", HIT_SCHEMA, ["day"])
    store.ensure_table(spark, f"{root}/pairs", PAIR_SCHEMA, ["day"])
    return stream_query(views.unionByName(clicks), lambda df, _: merge_batch(df, root), checkpoint, trigger)


def read_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One row per click: its view is the latest one found."""
    return (spark.read.schema(PAIR_SCHEMA).parquet(f"{root}/pairs").groupBy("day", "click_seq")
            .agg(*[F.any_value(c).alias(c) for c in ("app_id", "click_ts", "page", "click_div")], F.max("view").alias("view"))
            .select("click_seq", "app_id", "click_ts", "page", "click_div", F.col("view.seq").alias("view_seq"), F.col("view.ts").alias("view_ts")))
