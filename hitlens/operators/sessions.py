"""Visitor sessions: a visitor's hits on a site cut by gaps of inactivity.

A window over one visitor would put a bot's millions of hits in one task, so hits
are cut into hourly chunks per visitor.  Windows run inside a chunk; what a chunk
needs from earlier chunks (the previous hit's time, the last session start) comes
from a per-chunk summary table, which stays small: one row per visitor and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .dedup import latest_per_key, thin_crowds
from .sizing import tasks_for

CHUNK_MS = 3_600_000
VISITOR = ["app_id", "ip", "user_agent"]


def hour_chunk(ms: Column) -> Column:
    return ((ms - F.pmod(ms, F.lit(CHUNK_MS))) / CHUNK_MS).cast("long")


def stored_by_hour(hits: DataFrame) -> DataFrame:
    """``stored_hits`` with their hourly ``chunk``, dealt out by site and hour: cutting
    visits within these chunks doesn't move the hits again."""
    chunked = thin_crowds(hits).withColumn("chunk", hour_chunk(F.unix_millis("ts")))
    return latest_per_key(chunked.repartition(tasks_for(hits), "app_id", "chunk"), ["app_id", "chunk", "ts"], ["seq"])


def visitor_hits(stored: DataFrame, *columns) -> DataFrame:
    """Hits of known visitors with ``columns``, their time in ms and hourly chunk; null
    agents read as '', and hits with null or empty ip are left out."""
    ms = F.unix_millis(F.col("ts"))
    return (stored.where(F.col("ip").isNotNull() & (F.col("ip") != ""))
            .select("app_id", "ip", F.coalesce("user_agent", F.lit("")).alias("user_agent"), "ts", *columns,
                    ms.alias("ms"), F.col("chunk") if "chunk" in stored.columns else hour_chunk(ms).alias("chunk")))


def session_hits(stored: DataFrame, *columns, gap_minutes: int = 30) -> DataFrame:
    """``visitor_hits`` with _session, the time in ms at which the hit's session began.

    A session starts at a visitor's first hit and at every hit more than ``gap_minutes``
    after the previous one.
    """
    gap_ms = gap_minutes * 60_000
    base = visitor_hits(stored, *columns)
    # Written once: the three passes below read it instead of re-running the scan and
    # the dedup shuffle behind ``stored``.
    base = checkpointed(base)
    chunk_key = VISITOR + ["chunk"]
    over_chunks = Window.partitionBy(*VISITOR).orderBy("chunk")

    last_in_chunk = (base.groupBy(*chunk_key).agg(F.max("ms").alias("_last"))
                     .select(*chunk_key, F.lag("_last").over(over_chunks).alias("_prev_chunk_last")))
    in_chunk = Window.partitionBy(*chunk_key).orderBy("ms")
    flagged = checkpointed(
        base.join(last_in_chunk, chunk_key)
        .withColumn("_prev", F.coalesce(F.lag("ms").over(in_chunk), F.col("_prev_chunk_last")))
        .withColumn("_start", F.when(F.col("_prev").isNull() | (F.col("ms") - F.col("_prev") > gap_ms),
                                     F.col("ms"))))
    carry = (flagged.groupBy(*chunk_key).agg(F.max("_start").alias("_chunk_start"))
             .select(*chunk_key, F.max("_chunk_start").over(
                 over_chunks.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")))
    running = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    return (flagged.join(carry, chunk_key)
            .withColumn("_session", F.coalesce(F.max("_start").over(running), F.col("_carry")))
            .drop("_prev_chunk_last", "_prev", "_start", "_carry"))


def sessions(stored: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session of (app_id, ip, user_agent), with its times, hits, first and last page.

    Hits are first joined into runs within their chunk; only runs, a few per visitor and hour,
    are then put in order over a visitor's whole history.
    """
    gap_ms = gap_minutes * 60_000

    def numbered(rows: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
        """``rows`` with _part, which rises at every row more than the gap after the one before."""
        order = Window.partitionBy(*keys).orderBy(first)
        late = F.when(F.col(first) - F.lag(last).over(order) > gap_ms, 1).otherwise(0)
        return (rows.withColumn("_late", late)
                .withColumn("_part", F.sum("_late").over(order.rowsBetween(Window.unboundedPreceding, 0))))

    chunk_key = VISITOR + ["chunk"]
    runs = (numbered(visitor_hits(stored, "page"), chunk_key, "ms", "ms").groupBy(*chunk_key, "_part")
            .agg(F.min("ms").alias("_first"), F.max("ms").alias("_last"), F.min("ts").alias("_start"), F.max("ts").alias("_end"),
                 F.count(F.lit(1)).alias("_hits"), F.min_by("page", "ms").alias("_entry"), F.max_by("page", "ms").alias("_exit"))
            .drop("_part"))
    return (numbered(runs, VISITOR, "_first", "_last").groupBy(*VISITOR, "_part")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"), F.sum("_hits").alias("hits"),
                 F.min_by("_entry", "_first").alias("entry_page"), F.max_by("_exit", "_first").alias("exit_page"))
            .select(*VISITOR, "session_start", "session_end", "hits", "entry_page", "exit_page"))
