"""A uniform shuffle into shards of exact sizes, from a communication matrix.

How many rows of each partition go to each shard follows a multivariate hypergeometric
law when all permutations of the table are equally likely.  Drawing that matrix first
lets every partition permute its own rows and cut them at the drawn counts; one exchange
brings the shards together, where the rows are permuted again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Workspace


def drawn(rng: np.random.Generator, colours: np.ndarray, count: int, largest: int = 10**9) -> np.ndarray:
    """How many of each colour are among ``count`` balls drawn without putting back.

    numpy draws from fewer than ``largest`` balls.  From more, every ball is first taken or left on
    its own, which takes about the right number; then the few too many are drawn back out of
    those taken, or the few missing out of the rest, in the same way.  By symmetry all sets of
    ``count`` balls stay equally likely.
    """
    total = int(colours.sum())
    if total < largest:
        return rng.multivariate_hypergeometric(colours, count, method="marginals")
    if count <= 64:
        taken = np.zeros_like(colours)
        for _ in range(count):
            ball = rng.integers(total - taken.sum())
            taken[np.searchsorted(np.cumsum(colours - taken), ball, side="right")] += 1
        return taken
    taken = rng.binomial(colours, count / total)
    surplus = int(taken.sum()) - count
    if surplus > 0:
        return taken - drawn(rng, taken, surplus, largest)
    return taken + drawn(rng, colours - taken, -surplus, largest)


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Exact counts [partition, shard]: rows sum to ``rows``, shard sizes differ by at most
    one, and the entries follow the law of a uniform permutation."""
    rng, total = np.random.default_rng(seed), sum(rows)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)
    matrix = np.zeros((len(rows), shards), dtype=np.int64)
    for i, n in enumerate(rows):
        matrix[i] = drawn(rng, left, n)
        left -= matrix[i]
    return matrix


def uniform_shards(docs: DataFrame, shards: int, seed: int = 0, rows_per_cell: int = 1_000_000) -> DataFrame:
    """``docs`` with two more columns: shard (0 to ``shards`` - 1) and slot, the place in the
    shard, gapless from 0.  Shard sizes differ by at most one row.

    Only positions count, never values: nulls, repeated rows and hot keys change nothing, and
    an empty table gives an empty result.  Columns of ``docs`` named shard or slot are
    replaced.  The matrix has partitions x shards entries and passes through the driver
    (32 MB for 100,000 partitions and 40 shards).  ``rows_per_cell`` bounds what one task
    sorts when a shard is permuted.
    """
    work = Workspace(docs.sparkSession, "shards")
    # Written once, so that positions and random keys stay as drawn if a task runs again.
    dealt = work.keep(docs.drop("shard", "slot")
                      .withColumns({"_first": F.rand(seed), "_second": F.rand(seed + 1)})
                      .sortWithinPartitions("_first").withColumn("_at", F.monotonically_increasing_id())
                      .drop("_first"))
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    parts = sorted((r.part, r.n) for r in dealt.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect())
    matrix = communication_matrix([n for _, n in parts], shards, seed)
    cuts = docs.sparkSession.createDataFrame(
        [(int(p), [int(x) for x in row]) for (p, _), row in zip(parts, np.cumsum(matrix, axis=1))],
        "_part long, _cuts array<long>")
    total = sum(n for _, n in parts)
    cells = -(-total // (shards * rows_per_cell)) or 1
    sent = (dealt.withColumn("_part", part).join(F.broadcast(cuts), "_part")
            .withColumn("_place", place)
            .withColumn("shard", F.expr("int(size(filter(_cuts, c -> c <= _place)))"))
            .withColumn("_cell", F.floor(F.col("_second") * cells).cast("int"))
            .drop("_part", "_cuts", "_place"))
    return _permuted(sent)


def _permuted(sent: DataFrame) -> DataFrame:
    """Order every shard by its rows' second random keys: cells are ranges of that key."""
    from pyspark.sql import Window

    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sent.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("_n"))
              .select("shard", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("shard", "_cell").orderBy("_second", "_at")
    return (sent.withColumn("_row", F.row_number().over(inside))
            .join(F.broadcast(starts), ["shard", "_cell"])
            .withColumn("slot", F.col("_start") + F.col("_row") - 1)
            .drop("_cell", "_row", "_start", "_second", "_at"))
