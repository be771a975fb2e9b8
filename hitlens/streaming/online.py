"""Keep current how many visitors are on each site, minute by minute.

A visitor is online from the first to the last hit of a session, and sessions end with 30 minutes
without a hit.  So a hit, however late, changes only the half hour around it, and it can only put
more visitors online.  Two tables under one folder, partitioned by day, are only ever added to:

- ``active`` holds the minutes in which each visitor had hits, with the first and last of them;
- ``counts`` holds the number online in a minute each time that it rose.  The highest is current.

A batch stores its minutes, then counts again the half hours it touches.  Neither table changes
its meaning when a row is stored twice, so a batch replayed after a stop loses or repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timekeys import utc_day
from ..operators.sessions import VISITOR
from ..operators.sizing import broadcast_if_small
from ..session import Workspace
from ..sources import store
from .sources import stream_query

GAP_MINUTES = 30
MINUTE_MS = 60_000
ACTIVE_SCHEMA = "app_id string, ip string, user_agent string, minute long, first_ms long, last_ms long, day date"
COUNT_SCHEMA = "app_id string, minute long, online long, day date"


def _slot(minute: str) -> F.Column:
    return F.floor(F.col(minute) / GAP_MINUTES)


def _day(minute: F.Column) -> F.Column:
    return utc_day(F.timestamp_millis(minute * MINUTE_MS))


def _around(slots: DataFrame, reach: int) -> DataFrame:
    """The (app_id, slot) rows at most ``reach`` slots away from those of ``slots``."""
    return slots.select("app_id", F.explode(F.sequence(F.col("slot") - reach, F.col("slot") + reach)).alias("slot")).distinct()


def active_minutes(hits: DataFrame) -> DataFrame:
    """One row per visitor and minute with hits; null agents read as '', hits without an ip are left out."""
    ms = F.unix_millis("ts")
    return (hits.where("ip is not null and ip <> ''")
            .groupBy("app_id", "ip", F.coalesce("user_agent", F.lit("")).alias("user_agent"), F.floor(ms / MINUTE_MS).alias("minute"))
            .agg(F.min(ms).alias("first_ms"), F.max(ms).alias("last_ms")).withColumn("day", _day(F.col("minute"))))


def online_counts(active: DataFrame) -> DataFrame:
    """Visitors online per (app_id, minute), from ``active`` rows, repeated ones included.

    Time is cut into slots as long as the gap.  Whether a visitor is online in a slot shows in it
    and the slots beside it, so each slot is counted from at most 90 rows of a visitor.
    """
    once = active.groupBy(*VISITOR, "minute").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    seen = once.withColumn("slot", F.explode(F.sequence(_slot("minute") - 1, _slot("minute") + 1)))
    following = F.lead(F.struct("minute", "first_ms")).over(Window.partitionBy(*VISITOR, "slot").orderBy("minute"))
    stays = F.col("following.first_ms") - F.col("last_ms") <= GAP_MINUTES * MINUTE_MS
    until = F.when(stays, F.col("following.minute") - 1).otherwise(F.col("minute"))
    return (seen.withColumn("following", following)
            .select("app_id", "slot", F.explode(F.sequence("minute", until)).alias("minute"))
            .where(_slot("minute") == F.col("slot")).groupBy("app_id", "minute").agg(F.count(F.lit(1)).alias("online")))


def merge_batch(batch: DataFrame, root: str) -> None:
    """Add a batch of hits to the tables under ``root``."""
    spark = batch.sparkSession
    work = Workspace(spark, "visitors-online")
    arrived = work.keep(active_minutes(batch))
    store.append_partitioned(arrived, f"{root}/active", ["day"], ["app_id", "minute"])

    touched = work.keep(_around(arrived.select("app_id", _slot("minute").alias("slot")).distinct(), 1))
    needed = _around(touched, 1)
    days = arrived.select(F.explode(F.array(F.date_sub("day", 1), "day", F.date_add("day", 1))).alias("day")).distinct()
    active = store.of_partitions(spark.read.schema(ACTIVE_SCHEMA).parquet(f"{root}/active"), "day", days)
    nearby = active.withColumn("slot", _slot("minute")).join(broadcast_if_small(needed), ["app_id", "slot"], "left_semi")
    counted = (online_counts(nearby).withColumn("slot", _slot("minute"))
               .join(broadcast_if_small(touched), ["app_id", "slot"], "left_semi").withColumn("day", _day(F.col("minute"))))
    known = store.of_partitions(spark.read.schema(COUNT_SCHEMA).parquet(f"{root}/counts"), "day", days)
    risen = work.keep(counted.select("app_id", "minute", "online", "day").join(known, ["app_id", "minute", "online", "day"], "left_anti"))
    store.append_partitioned(risen, f"{root}/counts", ["day"], ["app_id", "minute"])
    work.drop()


def count_online(hits: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Start the query over a stream of hits; tables live under ``root``."""
    spark = hits.sparkSession
    store.ensure_table(spark, f"{root}/active", ACTIVE_SCHEMA, ["day"])
    store.ensure_table(spark, f"{root}/counts", COUNT_SCHEMA, ["day"])
    return stream_query(hits, lambda df, _: merge_batch(df, root), checkpoint, trigger)


def read_online(spark: SparkSession, root: str) -> DataFrame:
    """Visitors online per site and minute, as counted last."""
    return (spark.read.schema(COUNT_SCHEMA).parquet(f"{root}/counts").groupBy("app_id", "minute").agg(F.max("online").alias("online"))
            .select("app_id", F.timestamp_millis(F.col("minute") * MINUTE_MS).alias("minute"), "online"))
