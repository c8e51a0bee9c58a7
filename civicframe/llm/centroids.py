"""Exact k-means clustering of integer vectors that measures few distances.

Each vector keeps its nearest and second-nearest centroid with an upper bound on
the distance to the first and a lower bound on that to all others.  After the
centroids have moved, bounds that still tell them apart settle a vector without any
distance.  For the rest, the search starts from the closer of the two remembered
centroids and visits its neighbours from near to far, inside a ball that shrinks with
the second-best distance found.  Distances are compared as integers, so ties are
exact: the smaller centroid number wins.

Vectors stay where they are: a round writes one table with the vectors, their bounds
and, for every batch, sums by centroid.  Only these sums are read to move the
centroids, and k times (dimensions + 1) numbers reach the driver.

Components are scaled and rounded down to integers.  Vectors that are null, of
another size, or hold null, non-finite or too large components (those whose squared
distances would leave 64 bits) are left out.  Vectors without
an id take part and are the last to become a centroid; repeated rows count as
often as they come.  With fewer vectors than centroids there are fewer clusters.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.session import Workspace

#: Covers rounding in square roots, so that bounds err on the safe side.
SLACK = 1e-9


def _squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """Centroids as rows of integers, each with the others from near to far."""

    def __init__(self, rows: np.ndarray, before: np.ndarray | None = None):
        self.rows = rows
        gaps = np.sqrt(np.stack([_squared(rows, row) for row in rows]).astype(float))
        self.others = [near[near != i] for i, near in enumerate(np.argsort(gaps, axis=1, kind="stable"))]
        self.gaps = [gaps[i, others] * (1 - SLACK) for i, others in enumerate(self.others)]
        self.half_gap = np.array([g[0] / 2 if len(g) else np.inf for g in self.gaps])
        self.moved = np.zeros(len(rows)) if before is None else np.sqrt(_squared(rows, before).astype(float)) * (1 + SLACK)

    def nearest(self, vectors: np.ndarray, start: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per vector its nearest and second-nearest centroid and both squared
        distances, found from two different centroids to begin with."""
        a, b = (np.empty(len(vectors), dtype=np.int64) for _ in range(2))
        for found, numbers in ((a, start), (b, other)):
            for c in np.unique(numbers):
                found[numbers == c] = _squared(vectors[numbers == c], self.rows[c])
        swap = (b < a) | ((b == a) & (other < start))
        start, other = np.where(swap, other, start), np.where(swap, start, other)
        near, second, d1, d2 = start.copy(), other.copy(), np.where(swap, b, a), np.where(swap, a, b)
        for c in np.unique(start):
            open_ = np.flatnonzero(start == c)
            reach = np.sqrt(d1[open_].astype(float))  # from the centroid the search started at
            for i, gap in zip(self.others[c], self.gaps[c], strict=True):
                inside = gap <= (reach + np.sqrt(d2[open_].astype(float))) * (1 + SLACK)
                open_, reach = open_[inside], reach[inside]
                if not len(open_):
                    break
                at = open_[other[open_] != i]
                d = _squared(vectors[at], self.rows[i])
                first = (d < d1[at]) | ((d == d1[at]) & (i < near[at]))
                better = at[first]
                second[better], d2[better], near[better], d1[better] = near[better], d1[better], i, d[first]
                closer = ~first & (d < d2[at])
                second[at[closer]], d2[at[closer]] = i, d[closer]
        return near, second, d1, d2

    def reassign(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """The same four values after the centroids have moved."""
        if len(self.rows) == 1:
            return near, second, upper, lower
        order = np.argsort(self.moved)
        farthest = np.where(near == order[-1], self.moved[order[-2]], self.moved[order[-1]])
        upper, lower = upper + self.moved[near], lower - farthest
        open_ = np.flatnonzero(upper >= np.maximum(lower, self.half_gap[near]) * (1 - SLACK))
        near, second = near.copy(), second.copy()
        near[open_], second[open_], d1, d2 = self.nearest(vectors[open_], near[open_], second[open_])
        upper[open_], lower[open_] = np.sqrt(d1.astype(float)) * (1 + SLACK), np.sqrt(d2.astype(float)) * (1 - SLACK)
        return near, second, upper, lower


STATE = "key long, vector binary, near int, second int, upper double, lower double, sums array<long>"


def _round(centroids: Centroids) -> Callable:
    """Assign vectors; the first row of a batch carries, centroid by centroid, the
    batch's number of vectors and their sum."""
    k, size = centroids.rows.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist()), dtype="<i4").reshape(-1, size).astype(np.int64)
            state = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("near", "second", "upper", "lower")]
            near, second, upper, lower = centroids.reassign(vectors, *state)
            sums = np.zeros((k, size + 1), dtype=np.int64)
            for c in np.unique(near):
                own = vectors[near == c]
                sums[c] = [len(own), *own.sum(axis=0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("vector"), pa.array(near, pa.int32()), pa.array(second, pa.int32()), pa.array(upper), pa.array(lower), pa.array([sums.ravel().tolist()] + [None] * (len(near) - 1), pa.list_(pa.int64()))],
                names=["key", "vector", "near", "second", "upper", "lower", "sums"],
            )

    return run


def _measure(rows: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist()), dtype="<i4").reshape(-1, rows.shape[1]).astype(np.int64)
            apart = vectors - rows[batch.column("near").to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("near"), pa.array(np.einsum("ij,ij->i", apart, apart))], names=["key", "cluster", "distance"])

    return run


def whole_vectors(vectors: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """``key`` and ``parts``, the scaled integers, of the vectors that can be clustered."""
    largest = math.isqrt((1 << 61) // size) - 1
    parts = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < largest, F.lit(False)))
    return vectors.filter(fits).select(F.col(key).cast("long").alias("key"), parts.alias("parts"))


CLUSTERS = "cluster int, centroid array<long>, vectors long, inertia long"


def _batch_sums(state: DataFrame, k: int, size: int) -> np.ndarray:
    """The batches' sums added up: per centroid its number of vectors and their sum."""
    parts = state.select("sums").filter("sums IS NOT NULL").select(F.posexplode("sums").alias("at", "part"))
    sums = np.zeros(k * (size + 1), dtype=np.int64)
    for at, part in parts.groupBy("at").agg(F.sum("part")).collect():
        sums[at] = part
    return sums.reshape(k, size + 1)


def cluster(
    vectors: DataFrame, space: Workspace, *, key: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 1024, k: int = 8, rounds: int = 10, seed: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Cluster all vectors of ``size`` components, scaled by ``scale``.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of
    ``<seed>:<key>``.  Each round moves every centroid that has vectors to their mean,
    rounded down, and ends early if none moves.  Returns the rows (``key``,
    ``cluster``, ``distance`` squared) and the clusters (``cluster``, ``centroid``,
    ``vectors``, ``inertia``: the summed distance)."""
    whole = whole_vectors(vectors, key, vector, size, scale)
    seeds = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256).asc_nulls_last(), "parts").limit(k).collect()
    if not seeds:
        return space.spark.createDataFrame([], f"{key} long, cluster int, distance long"), space.spark.createDataFrame([], CLUSTERS)
    centroids = Centroids(np.array([s["parts"] for s in seeds], dtype=np.int64))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            raw = batch.column("parts").flatten().to_numpy().astype("<i4").tobytes()
            rows = [raw[i : i + 4 * size] for i in range(0, len(raw), 4 * size)]
            # bounds that settle nothing: the first round searches for every vector
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(rows, pa.binary()), pa.array(np.zeros(n, np.int32)), pa.array(np.full(n, min(1, len(seeds) - 1), np.int32)), pa.array(np.full(n, np.inf)), pa.array(np.zeros(n)), pa.nulls(n, pa.list_(pa.int64()))],
                names=["key", "vector", "near", "second", "upper", "lower", "sums"],
            )

    state, used = whole.mapInArrow(packed, STATE), None
    for number in range(rounds + 1):
        step = Workspace(space.spark, space.root)
        state = step.materialize(state.mapInArrow(_round(centroids), STATE), "clusters")
        if used:
            used.discard()
        used = step
        sums = _batch_sums(state, len(seeds), size)
        counts, totals = sums[:, :1], sums[:, 1:]
        moved = np.where(counts > 0, totals // np.maximum(counts, 1), centroids.rows)
        if number == rounds or np.array_equal(moved, centroids.rows):
            break
        centroids = Centroids(moved, centroids.rows)
    found = space.materialize(state.mapInArrow(_measure(centroids.rows), "key long, cluster int, distance long"), "clustered")
    used.discard()
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = [(i, row, int(n), inertia.get(i, 0)) for i, (row, n) in enumerate(zip(centroids.rows.tolist(), counts[:, 0], strict=True))]
    return found.withColumnRenamed("key", key), space.spark.createDataFrame(clusters, CLUSTERS)
