"""Clusters around centroids, the nearest one found by the threshold algorithm.

The centroids' values of each component form a sorted list.  A search walks every list
outward from the vector's own value and measures each centroid when it first appears.  A
centroid not met yet is at least as far away as the places reached in all lists together, so
the search ends once that sum of squares exceeds the best distance found, or when every
centroid has been met.

Vectors are turned into integers first: all distances and means are exact and don't depend on
how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Workspace

FARTHEST = np.iinfo(np.int64).max
LARGEST = 1 << 24  # components are held within this, so that distances fit 64 bits
BLOCK = 1024


class CentroidLists:
    """Sorted lists of the centroids' values, one per component."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; of equally near
        ones the smallest number."""
        found = [self._search(vectors[i:i + BLOCK]) for i in range(0, len(vectors), BLOCK)]
        return (np.concatenate([c for c, _ in found]) if found else np.empty(0, np.int64),
                np.concatenate([d for _, d in found]) if found else np.empty(0, np.int64))

    def _search(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        (count, size), dims = self.centroids.shape, np.arange(x.shape[1])
        cluster, distance = np.zeros(len(x), np.int64), np.full(len(x), FARTHEST)
        above = np.stack([np.searchsorted(self.values[:, d], x[:, d]) for d in range(size)], axis=1)
        below, rows, seen = above - 1, np.arange(len(x)), np.zeros((len(x), count), bool)
        while len(rows):
            up = np.where(above < count, self.values[np.minimum(above, count - 1), dims] - x, FARTHEST)
            down = np.where(below >= 0, x - self.values[np.maximum(below, 0), dims], FARTHEST)
            rising = up <= down
            new = np.zeros_like(seen)
            new[np.arange(len(rows))[:, None], self.order[np.where(rising, above, below), dims]] = True
            new &= ~seen
            seen |= new
            row, met = np.nonzero(new)
            exact = np.full(seen.shape, FARTHEST)
            exact[row, met] = np.square(x[row] - self.centroids[met]).sum(axis=1)
            first = exact.argmin(axis=1)
            least, best = exact[np.arange(len(rows)), first], distance[rows]
            better = (least < best) | ((least == best) & (first < cluster[rows]))
            cluster[rows[better]], distance[rows[better]] = first[better], least[better]
            frontier = np.square(np.minimum(up, down)).sum(axis=1)
            going = (frontier <= distance[rows]) & ~seen.all(axis=1)
            above, below = (above + rising)[going], (below - ~rising)[going]
            x, rows, seen = x[going], rows[going], seen[going]
        return cluster, distance


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, components: int, scale: int) -> DataFrame:
    """``id_col`` and _vector, each component as floor(``scale`` * x), of all vectors that have
    exactly ``components`` finite components."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(vector_col, lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    return (vectors.where((F.size(vector_col) == components) & finite)
            .select(F.col(id_col), scaled.alias("_vector")))


def _matrix(batch: pa.RecordBatch, components: int) -> np.ndarray:
    return batch.column("_vector").flatten().to_numpy().astype(np.int64).reshape(-1, components)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: the mean of its vectors, rounded down.  Tasks add up their
    own vectors, so one row per task, centroid and component is shuffled."""
    count, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, sums = CentroidLists(centroids), np.zeros((count, size + 1), np.int64)
        for batch in batches:
            x = _matrix(batch, size)
            np.add.at(sums, lists.nearest(x)[0], np.column_stack([x, np.ones(len(x), np.int64)]))
        cluster, component = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(component), pa.array(sums[cluster, component])],
                                         ["cluster", "component", "total"])

    sums = np.zeros((count, size + 1), object)
    for r in (vectors.select("_vector").mapInArrow(add, "cluster long, component long, total long")
              .groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect()):
        sums[r.cluster, r.component] = r.total
    return np.array([[t // row[-1] for t in row[:-1]] if row[-1] else old.tolist()
                     for row, old in zip(sums, centroids)], np.int64)


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """cluster and distance in place of each vector."""
    size = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        for batch in batches:
            cluster, distance = lists.nearest(_matrix(batch, size))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             [batch.schema.names[0], "cluster", "distance"])

    id_field = vectors.schema[0]
    return vectors.mapInArrow(assign, f"`{id_field.name}` {id_field.dataType.simpleString()}, cluster int, distance long")


def centroid_clusters(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, components: int = 64,
                      scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: ``id_col``, cluster, distance (squared, between the scaled
    integers), cluster_inertia and inertia (distances summed over the cluster and over all
    vectors) and centroid_sha256, a digest of the final centroid's components.

    The vectors whose id, after ``seed``, has the smallest SHA-256 are the first centroids.  In
    each of ``rounds`` every vector joins its nearest centroid, which then moves to the mean;
    a centroid without vectors stays.  Vectors of another length, and null vectors or ones
    with null or non-finite components, are left out; an empty table gives an empty result.
    Repeated rows count as often as they occur, and a null id reads as an empty one.  Components
    beyond 2^24 after scaling are held at that value.  Only centroids and their sums pass
    through the driver: ``clusters`` x ``components`` numbers a round.
    """
    work = Workspace(vectors.sparkSession, "clusters")
    kept = work.keep(whole_vectors(vectors, id_col, vector_col, components, scale))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    first = [r["_vector"] for r in kept.orderBy(key, "_vector").limit(clusters).collect()]
    centroids = np.array(first, np.int64).reshape(-1, components)
    for _ in range(rounds if first else 0):
        centroids = _moved(kept, centroids)
    found = work.keep(_assigned(kept, centroids))
    inertia = {r.cluster: r.d for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = vectors.sparkSession.createDataFrame(
        [(c, d, sum(inertia.values()), digests[c]) for c, d in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(id_col, "cluster", "distance", *facts.columns[1:])
