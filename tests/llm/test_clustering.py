"""Bounded k-means against plain k-means with whole distance tables."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from pegboard.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows: list[tuple], clusters: int, rounds: int, dimensions: int, scale: int = 64) -> Counter:
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[v for _, v in kept if nearest(v)[1] == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = Counter()
    for _, distance, k in found:
        inertia[k] += distance
    return Counter((i, k, d, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, d, k in found)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Groups of vectors, ties on a grid, repeated rows and ids, and vectors that can't be used."""
    rng = np.random.default_rng(5)
    spots = rng.normal(size=(6, 4))
    near = [(i, (spots[i % 6] + rng.normal(scale=0.3, size=4)).astype(np.float32).tolist(), "clash") for i in range(300)]
    grid = [(1000 + i, [i % 3 / 2, i % 2 / 2, 0.0, 0.0], None) for i in range(60)]
    odd = [(1, None, None), (2, [], None), (3, [1.0, 2.0], None), (4, [1.0, None, 0.0, 0.0], None), (5, [1.0, math.nan, 0.0, 0.0], None),
           (6, [math.inf, 0.0, 0.0, 0.0], None), (None, [0.5, 0.5, 0.5, 0.5], None)]
    return near + grid + odd + near[:5] + [(7, near[9][1], None)]


@pytest.mark.parametrize("clusters, rounds", [(6, 3), (1, 2), (16, 5), (500, 1)])
def test_equals_plain_clusters(spark, rows, clusters, rounds):
    found = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters, rounds, dimensions=4)
    assert Counter(map(tuple, found.collect())) == plain_clusters(rows, clusters, rounds, 4)


def test_bounds_save_distances_and_keep_the_nearest():
    rng = np.random.default_rng(3)
    start = rng.integers(-1000, 1000, size=(8, 5))
    vectors = start[rng.integers(0, 8, 4000)] + rng.integers(-60, 60, size=(4000, 5))
    history = start[None]
    state = [np.full(4000, -1), np.zeros(4000, int), np.zeros(4000), np.zeros(4000)]
    measured = []
    for _ in range(6):
        measured.append(clustering.reassign(vectors, *state, history))
        assert (state[1] == clustering.squared_distances(vectors, history[-1]).argmin(axis=1)).all()
        history = np.concatenate([history, history[-1:] + rng.integers(-15, 15, size=(1, 8, 5))])
    assert measured[0] == 4000 and max(measured[1:]) < 2000


def test_huge_components_and_no_vectors(spark):
    far = spark.createDataFrame([(1, [3e38, -3e38], None), (2, [0.0, 0.0], None)], SCHEMA)
    most = clustering.largest_component(2)
    assert {r.vec_id: r.distance for r in clustering.cluster_vectors(far, 1, 0, dimensions=2).collect()} in ({1: 0, 2: 2 * most**2}, {1: 2 * most**2, 2: 0})
    assert clustering.cluster_vectors(far.limit(0)).collect() == []
