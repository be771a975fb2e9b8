"""Keep one row per key: the latest or the earliest by an ordering.

``row_number() == 1`` over the key lets Spark place a partial group limit before the
shuffle, so every map task already keeps a single row per key; a key with millions of
copies never sends them all to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import timekeys


def _order(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_last() if descending else col.asc_nulls_last())
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (compared column by column)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=True))
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row least by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=False))
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def stored_hits(hits: DataFrame) -> DataFrame:
    """The hits a site keeps: per (app_id, ts) the row with the highest ``seq``.

    Two hits of one site in the same millisecond collapse to one; that undercount is
    how the stored table has always behaved.
    """
    return latest_per_key(hits, ["app_id", "ts"], ["seq"])


def thin_crowds(hits: DataFrame, most: int = 1_000_000, places: int = 65_536, rows: int | None = None) -> DataFrame:
    """``hits``, less those of the same site and millisecond as a better one where a great many are.

    Hits may then be dealt out by keys of the caller's choice and reduced to one per site and
    millisecond there, without a flood of them (from a stopped clock, say) in one task.
    Sites and milliseconds are counted in ``places`` hash groups, of which few can be crowded.
    ``rows`` is the number of hits if they were counted.
    """
    total = hits.count() if rows is None else rows
    if total <= most:
        return hits
    place = F.pmod(F.xxhash64("app_id", "ts"), F.lit(places))
    crowded = [r[0] for r in hits.groupBy(place.alias("place")).count()
               .where(F.col("count") > max(most, 4 * total // places)).collect()]
    if not crowded:
        return hits
    return hits.where(~place.isin(crowded)).unionByName(stored_hits(hits.where(place.isin(crowded))))


def with_day(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``day``, the UTC date of ``ts``."""
    return df.withColumn("day", timekeys.utc_day(F.col(ts)))


def with_time_keys(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add day (in zone ``tz``), ten-minute bucket, offset within it, and the legacy
    day label."""
    ts = F.col("ts")
    day = timekeys.local_day(ts, tz)
    return df.select("*", day.alias("day"), timekeys.bucket(ts).alias("bucket"),
                     timekeys.offset_ms(ts).alias("offset_ms"),
                     timekeys.legacy_day(day).alias("legacy_day"))
