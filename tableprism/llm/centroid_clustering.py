"""Exact k-means over integer vectors, with centroids filtered by their n-simplex projection.

The distances of a vector to a few pivots fix its place over the simplex that the pivots span: the
coordinates of its foot point and its height above it. They are computed once and stored with the
vector. For a vector and a centroid, foot points and heights bound their distance from below (both on
one side of the simplex) and above (on opposite sides). A centroid whose lower bound exceeds the least
upper bound, or the distance of the centroid with the least lower bound, can't be nearest. The others are
compared exactly, in integers, so the result is that of comparing all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprism.session import materialize

PIVOTS = 16
CHUNK = 1_024  # vectors compared at once
LARGEST = 1 << 27  # components beyond this have squared distances beyond 64 bits
SLACK = 1e-9  # share of the squared lengths that covers rounding in the bounds


class Simplex:
    """Pivots with the triangular coordinates of the simplex they span; the first lies at the origin."""

    def __init__(self, candidates: np.ndarray, most: int = PIVOTS):
        """Picks up to ``most`` of ``candidates``, each time the one highest above the simplex so far."""
        self.pivots, self.base = candidates[:1], np.zeros((len(candidates[:1]), 0))
        while 0 < len(self.pivots) < min(most + 1, len(candidates)):
            heights = self.project(candidates)[:, -1]
            best = int(heights.argmax())
            if heights[best] < 1e-3:
                break
            place = self.project(candidates[best : best + 1])
            self.pivots = np.concatenate([self.pivots, candidates[best : best + 1]])
            self.base = np.concatenate([np.c_[self.base, np.zeros(len(self.base))], place])

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Foot point coordinates and height of each vector, from its distances to the pivots."""
        squares = np.stack([((vectors - p) ** 2).sum(1) for p in self.pivots], 1).astype(float)
        foot = np.zeros((len(vectors), self.base.shape[1]))
        for i in range(1, len(self.pivots)):
            row = self.base[i]
            known = foot[:, : i - 1] @ row[: i - 1]
            foot[:, i - 1] = ((squares[:, 0] - squares[:, i] + row @ row) / 2 - known) / row[i - 1]
        return np.c_[foot, np.sqrt(np.maximum(squares[:, 0] - (foot**2).sum(1), 0))]


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid (ties: the smaller number), and the comparisons made."""
    clusters, distances, compared = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for at in range(0, len(vectors), CHUNK):
        x, y = vectors[at : at + CHUNK], apexes[at : at + CHUNK]
        size = (y**2).sum(1)[:, None] + (heads**2).sum(1)
        low = size - 2 * (y @ heads.T)
        high = low + 4 * y[:, -1:] * heads[:, -1]
        slack = SLACK * size + 1
        likely = ((x - centroids[low.argmin(1)]) ** 2).sum(1)
        rows, numbers = np.nonzero(low - slack <= np.minimum((high + slack).min(1), likely)[:, None])
        exact = ((x[rows] - centroids[numbers]) ** 2).sum(1)
        best = np.minimum.reduceat(exact, np.flatnonzero(np.diff(rows, prepend=-1)))
        hits = np.flatnonzero(exact == best[rows])
        clusters.append(numbers[hits[np.unique(rows[hits], return_index=True)[1]]])
        distances.append(best)
        compared += len(x) + len(rows)
    return np.concatenate(clusters), np.concatenate(distances), compared


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` per usable vector.

    A component x counts as the integer floor(``scale`` * x). Centroids start as the ``k`` vectors whose
    ids hash least with ``seed``; each round assigns all vectors and moves every centroid to the rounded-down
    mean of its vectors, and a last pass assigns them again. Equal distances go to the smaller number.
    Vectors without exactly ``dims`` finite components are left out, and so are those with a component
    beyond 2**27 / ``scale``, whose distances do not fit 64 bits. Rows with equal or null ids stay apart.
    Other columns are ignored. With fewer than ``k`` vectors there are fewer clusters; without any, no rows.
    """
    parts = F.col(vector_col)
    whole = F.transform(parts, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(parts) == dims) & F.forall(parts, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    kept = vectors.where(usable).select(F.col(id_col).cast("long").alias("vec_id"), whole.cast("array<int>").alias("parts"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "parts").limit(k).collect()
    centroids = np.array([r.parts for r in first], np.int64).reshape(len(first), dims)
    simplex = Simplex(centroids)
    width = simplex.base.shape[1] + 1

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.project(_matrix(batch.column(1), dims).astype(np.int64)) if len(batch) else np.zeros((0, width))
            lists = pa.ListArray.from_arrays(np.arange(len(apexes) + 1, dtype=np.int32) * width, apexes.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=["vec_id", "parts", "apex"])

    placed = materialize(kept.mapInArrow(project, "vec_id long, parts array<int>, apex array<double>"), "apexes")

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = _matrix(batch.column("parts"), dims).astype(np.int64)
        return x, *nearest(x, _matrix(batch.column("apex"), width), centroids, simplex.project(centroids))[:2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), dims + 1), np.int64)
        for batch in batches:
            if len(batch):
                x, clusters, _ = assigned(batch)
                np.add.at(sums, clusters, np.c_[x, np.ones(len(x), np.int64)])
        for number in np.flatnonzero(sums[:, -1]):
            yield pa.RecordBatch.from_arrays([pa.array([number] * (dims + 1), pa.int32()), pa.array(range(dims + 1), pa.int32()), pa.array(sums[number])],
                                             names=["cluster", "place", "total"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters, distances = assigned(batch)[1:] if len(batch) else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(clusters.astype(np.int32)), pa.array(distances)],
                                             names=["vec_id", "cluster", "distance"])

    for _ in range(rounds):
        sums = placed.mapInArrow(add_up, "cluster int, place int, total long").groupBy("cluster", "place").agg(F.sum("total").alias("total"))
        moved = np.zeros((len(centroids), dims + 1), np.int64)
        for r in sums.collect():  # at most k rows of dims + 1 sums
            moved[r.cluster, r.place] = r.total
        centroids = np.where(moved[:, -1:] > 0, moved[:, :-1] // np.maximum(moved[:, -1:], 1), centroids)
    final = materialize(placed.select("vec_id", "parts", "apex").mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.s for r in final.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    about = [(c, s, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, s in inertia.items()]
    clusters = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
