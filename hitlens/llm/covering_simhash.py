"""SimHash near-duplicates by covering locality-sensitive hashing.

Bit i of a fingerprint gets a non-zero vector m(i) of r + 1 bits.  Table v keeps the bits
with an odd inner product <m(i), v>.  For any r differing bits some non-zero v is
orthogonal to all their vectors, so a pair within r bits surely shares a key in one of
the 2^(r+1) - 1 tables: no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.graph import component_labels
from ..operators.sizing import heavy_keys, skew_join
from ..session import Workspace
from .tasks import map_batches

BITS = 64


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the text's word shingles, repeats included, as an unsigned number.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.  A text of
    fewer words than a shingle counts as one shingle; one without words gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), len(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, size) + 1) - 1
    last = ends[min(shingle, size) - 1:]
    first = np.concatenate(([0], ends[:len(last) - 1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(first.tolist(), last.tolist())),
                         np.uint64, len(last))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """All other columns of ``docs`` and ``fingerprint`` (long) in place of the text."""
    source = docs.drop("fingerprint")
    schema = T.StructType([f for f in source.schema if f.name != text_col] + [T.StructField("fingerprint", T.LongType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col)
            marks = np.fromiter((fingerprint(t.as_py(), shingle, seed) for t in texts), np.uint64, len(texts))
            rest = [(n, batch.column(n)) for n in batch.schema.names if n != text_col]
            yield pa.RecordBatch.from_arrays([c for _, c in rest] + [pa.array(marks.view(np.int64))],
                                             [n for n, _ in rest] + ["fingerprint"])

    return map_batches(source, scan, schema)


def masks(radius: int) -> list[int]:
    """The covering masks, as signed 64-bit numbers."""
    tables = (1 << (radius + 1)) - 1
    vectors = [i % tables + 1 for i in range(BITS)]
    found = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, tables + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in found]


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (u, v) that join all distinct ``fingerprint`` values within ``radius`` bits.

    The tables find the fingerprints that have a neighbour at all.  Two of them lie within
    the radius exactly when some value lies within radius / 2 of both, so each is then put
    under the values that close to it; such a group holds at most as many fingerprints as
    values that close, and is linked through its smallest member.  No group is expanded into
    pairs.  ``radius`` must be even and at most 4.
    """
    if radius not in (0, 2, 4):
        raise ValueError("radius must be 0, 2 or 4")
    prints = prints.select("fingerprint").distinct()
    keyed = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks(radius)])).alias("table", "masked")) \
        .select("fingerprint", F.struct("table", "masked").alias("key"))
    shared = (keyed.groupBy("key").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
              .where("a < b").select("key"))
    close = skew_join(keyed, shared, "key", heavy_keys(keyed, "key")).select("fingerprint").distinct()
    flips = [0] + [1 << i for i in range(BITS)] if radius else [0]
    if radius == 4:
        flips = sorted({a ^ b for a in flips for b in flips})
    signed = [f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]
    centred = close.select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("flip")) \
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"))
    groups = centred.groupBy("centre").agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1)
    return (groups.select(F.array_min("near").alias("u"), F.explode("near").alias("v"))
            .where("u <> v").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 2) -> DataFrame:
    """One row per document: ``id_col``, fingerprint (16 hex digits) and component_id, the
    smallest id reachable over links of at most ``radius`` bits.

    Null, empty and blank texts have fingerprint zero, which links like any other.  Equal
    fingerprints are one node of the graph, so copies cost nothing more.  Repeated ids give
    repeated rows.  An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "simhash")
    marked = work.keep(with_fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                         "text", shingle))
    prints = work.keep(marked.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")))
    labels = component_labels(near_links(prints, radius)).withColumnRenamed("id", "fingerprint")
    linked = prints.join(labels, "fingerprint", "left")
    label = F.coalesce("label", "fingerprint")
    lowest = linked.groupBy(label.alias("label")).agg(F.min("first").alias("component_id"))
    linked = linked.select("fingerprint", "n", label.alias("label"))
    found = work.keep(skew_join(linked, lowest, "label", heavy_keys(linked, "label"))
                      .select("fingerprint", "n", "component_id"))
    hot = found.where(F.col("n") > max(marked.count() // 1000, 1)).select("fingerprint")
    return (skew_join(marked, found.drop("n"), "fingerprint", hot)
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
