"""Positions 1, 2, 3, ... within groups, without sending a whole group to one task.

A window ``row_number()`` over a group runs that group in a single task, so one huge
group (an account with a third of all posts) would stall the job.  Here rows are
range-partitioned on (group, order) — a big group spreads over many partitions — and
numbered inside each partition; a small per-(partition, group) count table then gives
each partition's offset within its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
                name: str = "position") -> DataFrame:
    """Add ``name``: 1-based, gap-free position of each row within ``group`` by ``order``."""
    keys = [F.col(g).asc() for g in group] + list(order)
    ranked = checkpointed(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                          .withColumn("_rid", F.monotonically_increasing_id()))
    ranked = ranked.withColumn("_part", F.shiftright("_rid", 33)).withColumn("_idx", F.col("_rid").bitwiseAND(_LOW_BITS))
    segments = ranked.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if not group:
        segments = F.broadcast(segments)
    out = ranked.join(segments.drop("_n"), ["_part", *group])
    return (out.withColumn(name, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("int"))
            .drop("_rid", "_part", "_idx", "_first", "_offset"))
