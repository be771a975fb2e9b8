"""Packing tokenised documents into few sequences of bounded length.

Large-item matching: pieces above a third of the capacity meet at most twice in a
sequence, so pairing the longest with the longest that fits beside it leaves as few
sequences as any pairing.  Shorter pieces then go, longest first, where they leave the
least room.  Equal lengths are interchangeable, so the plan is made on the number of pieces
of each length: its size depends on the capacity, not on the corpus.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sizing import broadcast_if_small
from ..session import Workspace
from .tasks import map_batches
from .text_chunks import SPLIT_PATTERN

PLACE = "rank_from long, items long, per_sequence long, sequence_from long, offset long"


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Token ids of every text and ``end_id``, cut into pieces of ``capacity`` tokens.

    Returns ``id_col``, piece (from 0), start, length, ids_crc32 and, on request, ids: packed
    little-endian unsigned 32-bit integers.  Only longer documents are cut; then the first
    piece takes what the full ones leave.  Null and empty texts give the end token alone.
    ``ranks_path`` names a rank file of the vocabulary; it is read once on the driver.
    """
    with open(ranks_path, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(
            {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())})
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([T.StructField(id_col, source.schema["id"].dataType), T.StructField("piece", T.IntegerType()),
                           *(T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32")),
                           *[T.StructField("ids", T.BinaryType())] * with_ids])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value,
                                   special_tokens={}).encode_ordinary
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                owner, rows = [], []
                for i, text in enumerate(batch.column("text").slice(at, 1000)):
                    ids = np.array(encode(text.as_py() or "") + [end_id], "<u4")
                    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity) if len(ids) > capacity else [len(ids)]
                    start = 0
                    for piece, end in enumerate(ends):
                        packed = ids[start:end].tobytes()
                        owner.append(i)
                        rows.append((piece, start, end - start, zlib.crc32(packed), *[packed] * with_ids))
                        start = end
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, 1000).take(pa.array(owner, pa.int32())),
                     *(pa.array(values, kind) for values, kind in zip(zip(*rows), kinds))], schema.names)

    return map_batches(source, scan, schema)


def packing_plan(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int, int, int]]]:
    """Where the pieces of each length go: a list of (rank_from, items, per_sequence,
    sequence_from, offset).  Item number i of such an entry goes to sequence
    sequence_from + i // per_sequence, i % per_sequence places of its length after offset.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    used: dict[int, int] = defaultdict(int)
    plan: dict[int, list] = defaultdict(list)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # [room left]: (first sequence, how many)
    sequences = 0

    def put(length: int, per: int, first: int, many: int, room: int) -> None:
        plan[length].append((used[length], per * many, per, first, capacity - room))
        used[length] += per * many
        left[length] -= per * many

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        for other in (n for n in large if n <= min(length, capacity - length)):
            if many := left[length] // 2 if other == length else min(left[length], left[other]):
                put(length, 2 if other == length else 1, sequences, many, capacity)
                if other != length:
                    put(other, 1, sequences, many, capacity - length)
                gaps[capacity - length - other].append((sequences, many))
                sequences += many
        if many := left[length]:
            put(length, 1, sequences, many, capacity)
            gaps[capacity - length].append((sequences, many))
            sequences += many
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        room = length
        while left[length]:
            while room <= capacity and not gaps[room]:
                room += 1
            if room > capacity:  # no gap holds one: open sequences
                many = -(-left[length] // (capacity // length))
                gaps[capacity].append((sequences, many))
                sequences += many
                room = capacity
            first, many = gaps[room].pop()
            per = min(room // length, left[length])
            full = min(many, left[length] // per)
            put(length, per, first, full, room)
            gaps[room - per * length].append((first, full))
            if many > full:
                gaps[room].append((first + full, many - full))
            room = length
    return plan


def packed(pieces: DataFrame, capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset, the place in the sequence, gapless from 0.

    Columns already so named are replaced; lengths must lie between 1 and ``capacity``.  Only
    the number of pieces of each length passes through the driver.  Pieces are numbered per
    length from counts of every partition, so a length that a third of all pieces share is no
    hot key.  An empty table gives an empty result.
    """
    work = Workspace(pieces.sparkSession, "packing")
    dealt = work.keep(pieces.drop("sequence_id", "offset").sortWithinPartitions(length_col)
                      .withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)))
    size = F.col(length_col).alias("_size")
    runs = work.keep(dealt.groupBy("_part", size).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")))
    counts = {r["_size"]: r["n"] for r in runs.groupBy("_size").agg(F.sum("_n").alias("n")).collect()}
    places = pieces.sparkSession.createDataFrame(
        list(packing_plan(counts, capacity).items()), f"_size long, _places array<struct<{PLACE.replace(' long', ':long')}>>")
    earlier = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("_part", "_size", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    ranked = (dealt.withColumn("_size", size).join(broadcast_if_small(starts), ["_part", "_size"])
              .withColumn("_rank", F.col("_at") + F.col("_shift")).join(F.broadcast(places), "_size"))
    place = F.expr("filter(_places, p -> _rank >= p.rank_from and _rank < p.rank_from + p.items)[0]")
    item = F.col("_rank") - F.col("_place.rank_from")
    return (ranked.withColumn("_place", place)
            .withColumn("sequence_id", F.col("_place.sequence_from") + F.floor(item / F.col("_place.per_sequence")))
            .withColumn("offset", F.col("_place.offset") + item % F.col("_place.per_sequence") * F.col("_size"))
            .drop("_at", "_part", "_size", "_shift", "_rank", "_places", "_place"))


def sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence of ``packed`` pieces: sequence_id and its ids, in order."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id").agg(ordered.alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, X'', (all, p) -> all || p.ids)").alias("ids")))
