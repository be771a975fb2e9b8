"""Broadcast only behind a measured size, with a shuffle join beyond it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a small lookup side is shipped to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


# Rows that one task sorts in memory with ease, even wide ones.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame, rows: int | None = None) -> int:
    """Tasks to deal the rows of ``df`` to, ``rows`` if they were counted: as many as the session
    asks for, more for large tables."""
    rows = df.count() if rows is None else rows
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged
    (the planner then shuffles both sides, and adaptive execution may still switch)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def heavy_keys(df: DataFrame, key: str, max_keys: int = 1000) -> DataFrame:
    """Keys holding more than 1/``max_keys`` of the rows of ``df``.  By counting there
    can be at most ``max_keys`` of them, so the result is always safe to broadcast."""
    total = df.count()
    threshold = max(total // max_keys, 1)
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > threshold).select(key))


def skew_join(big: DataFrame, lookup: DataFrame, key: str, heavy: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``lookup`` (one row per key) on ``key`` without a hot partition.

    Rows of the ``heavy`` keys meet a broadcast of just those keys' lookup rows (at most
    as many rows as there are heavy keys); all other rows take the ordinary shuffle join.
    """
    marks = F.broadcast(heavy.select(key).withColumn("_heavy", F.lit(True)))
    tagged = big.join(marks, key, "left")
    hot = tagged.where(F.col("_heavy")).drop("_heavy")
    cold = tagged.where(F.col("_heavy").isNull()).drop("_heavy")
    hot_lookup = F.broadcast(lookup.join(F.broadcast(heavy.select(key)), key, "left_semi"))
    return hot.join(hot_lookup, key, how).unionByName(cold.join(lookup, key, how))


def spread_join(big: DataFrame, lookup: DataFrame, key: str, rows: int, how: str = "inner") -> DataFrame:
    """``skew_join``, or a plain join where no key can be hot because ``big`` has few ``rows``.

    The lookup side grows with ``big``: beyond few rows it is never collected for a broadcast.
    Compressed columns look small to the planner and can take many times that on the driver.
    """
    if rows <= 100_000:
        return big.join(lookup, key, how)
    return skew_join(big, lookup.hint("merge"), key, heavy_keys(big, key), how)
