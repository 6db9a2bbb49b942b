"""Clusters against a plain loop in whole numbers."""

import hashlib
import math
from collections import defaultdict

import numpy as np

from ticklake.llm.centroids import Centroids, cluster_vectors


def plain_loop(rows, clusters, rounds, dimension):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v)]
    points = [x for _, x in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest()))][:clusters]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, p, strict=True)), c) for c, p in enumerate(points))

    for _ in range(rounds):
        own = defaultdict(list)
        for _, x in kept:
            own[nearest(x)[1]].append(x)
        points = [[sum(column) // len(own[c]) for column in zip(*own[c], strict=True)] if c in own else p for c, p in enumerate(points)]
    found = [(i, *nearest(x)) for i, x in kept]
    inertia = defaultdict(int)
    for _, d, c in found:
        inertia[c] += d
    return sorted((i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, points[c])).encode()).hexdigest()) for i, d, c in found)


def test_equals_a_plain_loop(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.integers(-3, 3, 4) / 64).tolist()) for i in range(900)]
    rows += [(1000, None), (1001, []), (1002, [1.0, 2.0]), (1003, [1.0, None, 0.0, 0.0]), (1004, [math.nan] * 4), (1005, [math.inf] * 4), (1006, [-0.001] * 4)]
    vectors = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, cluster int")
    for clusters in (12, 1):
        assert sorted(map(tuple, cluster_vectors(vectors, clusters, 3, dimension=4).collect())) == plain_loop(rows, clusters, 3, 4)
    few = vectors.where("vec_id < 3")
    assert sorted(map(tuple, cluster_vectors(few, 12, 3, dimension=4).collect())) == plain_loop(rows[:3], 12, 3, 4)
    assert cluster_vectors(vectors.limit(0)).count() == 0


def test_nearest_asks_few_centroids_and_keeps_the_first_of_ties():
    rng = np.random.default_rng(4)
    points, x = rng.integers(-9, 9, (60, 3)), rng.integers(-9, 9, (5000, 3))
    apart = ((x[:, None] - points[None]) ** 2).sum(axis=2)
    best, distance = Centroids.of(points).nearest(x)
    assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
