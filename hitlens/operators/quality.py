"""Defect counts of collected hits, per site and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ip import is_valid_ipv4
from ..functions.timekeys import utc_day
from .reports import CLICK_STREAM, PAGE_STREAM


def hit_quality(hits: DataFrame) -> DataFrame:
    """Rows, replayed copies, same-millisecond collisions, zero times, bad addresses,
    missing agents and odd record types per (app_id, day), over hits as given.

    Counted in three grouped steps (per seq, per millisecond, per day), each combined
    map-side, instead of several distinct counts over raw rows.
    """
    flags = hits.select(
        "app_id", "ts", "seq",
        (F.unix_millis("ts") == 0).cast("int").alias("zero_time"),
        (~is_valid_ipv4(F.col("ip"))).cast("int").alias("bad_ip"),
        (F.col("user_agent").isNull() | (F.col("user_agent") == "")).cast("int").alias("no_agent"),
        (~F.coalesce(F.col("data_type").isin(PAGE_STREAM, CLICK_STREAM), F.lit(False))).cast("int").alias("odd_type"))
    defects = ["zero_time", "bad_ip", "no_agent", "odd_type"]
    per_seq = flags.groupBy("app_id", "ts", "seq").agg(F.count(F.lit(1)).alias("rows"),
                                                       *[F.sum(d).alias(d) for d in defects])
    per_ms = per_seq.groupBy("app_id", "ts").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("seqs"),
                                                 *[F.sum(d).alias(d) for d in defects])
    return (per_ms.groupBy("app_id", utc_day(F.col("ts")).alias("day"))
            .agg(F.sum("rows").alias("n_rows"), (F.sum("rows") - F.sum("seqs")).alias("repeated_rows"),
                 (F.sum("seqs") - F.count(F.lit(1))).alias("same_ms_rows"),
                 *[F.sum(d).alias(d) for d in defects])
            .select("app_id", "day", *[F.col(c).cast("long") for c in
                                       ["n_rows", "repeated_rows", "same_ms_rows", *defects]]))
