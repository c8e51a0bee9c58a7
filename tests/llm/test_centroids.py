import hashlib
import math

import numpy as np
import pytest

from civicframe.llm.centroids import Centroids, cluster
from civicframe.session import Workspace


def expected(rows, k, rounds, size, scale=1024):
    """Plain k-means in Python integers: {id: (cluster, squared distance)} and centroids."""
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(whole, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for _, v in whole]

    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(whole, near, strict=True) if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return {i: (c, d) for (i, _), (d, c) in zip(whole, assign(), strict=True)}, centroids


@pytest.mark.parametrize(("k", "spread"), [(1, 1.0), (2, 0.01), (8, 1.0), (8, 0.002), (25, 0.3)])
def test_clusters_match_plain_k_means(spark, k, spread):
    rng = np.random.default_rng(k)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(i % 5, spread, 4)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(20)]  # ties
    rows += [(400, None), (401, []), (402, [1.0] * 3), (403, [1.0, None, 1.0, 1.0]), (404, [1.0, float("nan"), 1.0, 1.0]), (405, [1.0, float("inf"), 1.0, 1.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cluster string").repartition(3)
    vectors, clusters = cluster(frame, Workspace(spark), size=4, k=k, rounds=6)
    found, centroids = expected(rows, k, 6, 4)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in vectors.collect()} == found
    table = clusters.orderBy("cluster").collect()
    assert [r["centroid"] for r in table] == centroids
    assert [(r["vectors"], r["inertia"]) for r in table] == [(sum(c == n for c, _ in found.values()), sum(d for c, d in found.values() if c == n)) for n in range(k)]


def test_fewer_vectors_than_centroids_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    vectors, clusters = cluster(spark.createDataFrame([(None, [1.0, 2.0]), (7, [5.0, 2.0]), (7, [5.0, 2.0])], schema), Workspace(spark), size=2)
    assert sorted((r["cluster"], r["distance"]) for r in vectors.collect()) == [(0, 0), (0, 0), (2, 0)]
    assert clusters.count() == 3
    vectors, clusters = cluster(spark.createDataFrame([], schema), Workspace(spark))
    assert (vectors.count(), clusters.count()) == (0, 0)


def test_bounds_never_hide_a_nearer_centroid():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-50, 50, (500, 3))
    rows = rng.integers(-50, 50, (12, 3))
    state = (np.zeros(500, np.int64), np.ones(500, np.int64), np.full(500, np.inf), np.zeros(500))
    before = None
    for _ in range(20):
        state = Centroids(rows, before).reassign(vectors, *state)
        distances = ((vectors[:, None] - rows[None]) ** 2).sum(axis=2)
        assert (state[0] == distances.argmin(axis=1)).all()
        before, rows = rows, rows + rng.integers(-3, 4, rows.shape)
