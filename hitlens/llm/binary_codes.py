"""Near-duplicate vectors by iterative quantisation.

A rotation learned on a sample makes the signs of the rotated, centred vectors balanced
binary codes.  The codes are cut into parts, each with a hash table; vectors whose codes
differ by at most one bit in some part, and little in all, are candidates.  The original
vectors decide.  Vectors with one code form a cell, and cells are compared in blocks of
bounded size, so a large group of near copies costs arithmetic, not rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.graph import component_labels
from ..operators.sizing import heavy_keys, skew_join
from ..session import Workspace

PARTS, PART_BITS = 4, 16
TILE = 256  # vectors on each side of a block


@dataclass(frozen=True)
class Quantiser:
    mean: np.ndarray
    rotation: np.ndarray  # [dimension, up to 64 bits]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Codes of unit vectors as 64-bit numbers."""
        bits = np.zeros((len(vectors), PARTS * PART_BITS), np.uint8)
        bits[:, :self.rotation.shape[1]] = (vectors - self.mean) @ self.rotation > 0
        return np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel()


def fit_quantiser(sample: np.ndarray, rounds: int = 50, seed: int = 0) -> Quantiser:
    """Principal axes, then a rotation that brings the projections close to their signs."""
    bits = min(sample.shape[1], PARTS * PART_BITS)
    mean = sample.mean(axis=0)
    axes = np.linalg.eigh((sample - mean).T @ (sample - mean))[1][:, ::-1][:, :bits]
    flat = (sample - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return Quantiser(mean, axes @ turn)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _coded(vectors: DataFrame, model: Quantiser) -> DataFrame:
    schema = T.StructType([*vectors.schema, T.StructField("code", T.LongType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.codes(_matrix(batch.column("unit"))))],
                                                 schema.names)

    return vectors.mapInArrow(scan, schema)


def block_links(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest id that each row reaches inside it."""
    label = ids.copy()
    while True:
        low = np.minimum(label, np.where(near, label, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        if (low == label).all():
            return label
        label = low


def _compared(tiles: DataFrame, threshold: float) -> DataFrame:
    """Links inside every block: id, number of vectors linked, smallest id reached."""
    block = ["a", "a_part", "b", "b_part"]

    def links(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        second = np.asarray(rows["second"])
        ids, weight, unit = np.asarray(rows["id"]), np.asarray(rows["weight"]), _matrix(rows["unit"].combine_chunks())
        if second.any():
            across = unit[~second] @ unit[second].T >= threshold
            near = np.zeros((len(ids),) * 2, bool)
            near[np.ix_(~second, second)], near[np.ix_(second, ~second)] = across, across.T
        else:
            near = unit @ unit.T >= threshold
            np.fill_diagonal(near, False)
        found = near.any(axis=1)
        return ids[found], (near @ weight)[found], block_links(near, ids)[found]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            keys = np.stack([np.asarray(rows[c]) for c in block], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
            done = [links(rows.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])]
            held = rows.slice(cuts[-1])
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*done)], ["id", "links", "low"])
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links(held)], ["id", "links", "low"])

    return (tiles.repartition(*block).sortWithinPartitions(*block, "second")
            .mapInArrow(scan, "id long, links long, low long"))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95,
                 max_bits: int = 16, sample_rows: int = 20_000) -> DataFrame:
    """One row per vector: ``id_col``, n_links (other vectors with a cosine of at least
    ``threshold``), component_id (smallest id reachable by links) and kept (it is that one).

    Vectors that are null, zero, hold a null or non-finite component, or have another
    dimension than most link with nothing.  The rotation is fitted on about ``sample_rows``
    vectors; every vector is indexed.  Candidates differ by one bit or none in one of four
    parts of the code and by ``max_bits`` in all.  Equal vectors are compared once.
    """
    work = Workspace(vectors.sparkSession, "binary-codes")
    values = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("values", F.abs))
    scaled = F.transform("values", lambda x: x / largest)  # no overflow in the norm
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    rows = work.keep(
        vectors.select(F.col(id_col).alias("id"), values.alias("values"))
        .withColumn("values", F.when(F.coalesce(usable & (F.size("values") > 0), F.lit(False)), F.col("values")))
        .withColumn("scaled", F.when(largest > 0, scaled))
        .select("id", F.transform("scaled", lambda x: x / norm).alias("unit")))
    sizes = rows.where("unit is not null").groupBy(F.size("unit").alias("size")).count().orderBy(F.desc("count"), "size").first()
    unlinked = [F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                F.lit(True).alias("kept")]
    if sizes is None:
        return rows.select(*unlinked)
    rows = rows.withColumn("unit", F.when(F.size("unit") == sizes["size"], F.col("unit")))
    single = work.keep(rows.where("unit is not null").groupBy("unit")
                       .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")))
    share = min(1.0, sample_rows / max(single.count(), 1))
    picked = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    model = fit_quantiser(np.array([r.unit for r in single.where(picked).select("unit").collect()]
                                   or [single.first().unit]))
    coded = work.keep(_coded(single, model))

    cells = coded.groupBy("code").agg(F.count(F.lit(1)).alias("n")).withColumn("tiles", F.ceil(F.col("n") / TILE).cast("int"))
    cells = work.keep(cells.select("code", "tiles"))
    part = [F.shiftright("code", PART_BITS * i).bitwiseAND((1 << PART_BITS) - 1) for i in range(PARTS)]
    keyed = cells.select("code", "tiles", F.posexplode(F.array(*part)).alias("table", "part"))
    flips = F.explode(F.array(*map(F.lit, [0] + [1 << i for i in range(PART_BITS)]))).alias("flip")
    probes = (keyed.select(F.col("code").alias("b"), F.col("tiles").alias("b_tiles"), "table", "part", flips)
              .withColumn("part", F.col("part").bitwiseXOR(F.col("flip"))).drop("flip"))
    # Tables of codes look small to the planner, being compressed or not yet exploded, but grow with the
    # vectors: merge joins keep them from being collected on the driver for a broadcast.
    pairs = (keyed.withColumnsRenamed({"code": "a", "tiles": "a_tiles"}).join(probes.hint("merge"), ["table", "part"])
             .where((F.col("a") <= F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "a_tiles", "b", "b_tiles").distinct())
    blocks = work.keep(
        pairs.withColumn("a_part", F.explode(F.sequence(F.lit(0), F.col("a_tiles") - 1)))
        .withColumn("b_part", F.explode(F.sequence(F.lit(0), F.col("b_tiles") - 1)))
        .where((F.col("a") < F.col("b")) | (F.col("a_part") <= F.col("b_part"))).drop("a_tiles", "b_tiles"))
    members = work.keep(coded.join(cells.hint("merge"), "code").select(
        "id", "weight", "unit", "code", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int").alias("part")))
    one_cell = (F.col("a") == F.col("b")) & (F.col("a_part") == F.col("b_part"))
    sides = [members.withColumnsRenamed({"code": side, "part": f"{side}_part"})
             .join((blocks.where(~one_cell) if side == "b" else blocks).hint("merge"), [side, f"{side}_part"])
             .select("a", "a_part", "b", "b_part", F.lit(side == "b").alias("second"), "id", "weight", "unit") for side in "ab"]
    links = work.keep(_compared(sides[0].unionByName(sides[1]), threshold))

    labels = component_labels(links.select(F.col("id").alias("u"), F.col("low").alias("v")))
    found = work.keep(single.select("id", "unit", "weight")
                      .join(links.groupBy("id").agg(F.sum("links").alias("links")).hint("merge"), "id", "left")
                      .join(labels.hint("merge"), "id", "left")
                      .select("unit", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                              F.coalesce("label", "id").alias("component_id")))
    usual = rows.where("unit is not null")
    joined = skew_join(usual, found.hint("merge"), "unit", heavy_keys(usual, "unit")).select(
        F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    return joined.unionByName(rows.where("unit is null").select(*unlinked))
