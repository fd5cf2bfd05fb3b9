"""Clusters equal those of a plain k-means in Python's integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from candlewick.llm.centroids import Rotation, cluster_vectors, nearest


def plain_clusters(rows: list[tuple], clusters: int, rounds: int, size: int) -> list[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in first]
    for turn in range(rounds + 1):
        placed = [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for _, v in kept]
        if turn < rounds:
            for k in range(len(centroids)):
                own = [v for (_, v), (_, at) in zip(kept, placed, strict=True) if at == k]
                if own:
                    centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    inertia = [sum(d for d, at in placed if at == k) for k in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia), digest[k]) for (i, _), (d, k) in zip(kept, placed, strict=True))


def test_clusters_equal_plain_python(spark):
    draw = np.random.default_rng(3)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(draw.normal(size=(300, 6)).round(2) + draw.integers(0, 4, (300, 1)))]
    rows += [(1000 + i, [0.5] * 6, 1) for i in range(80)]  # one vector again and again
    rows += [(2000, None, 1), (2001, [], 1), (2002, [1.0] * 5, 1), (2003, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1)]
    rows += [(2004, [float("nan")] * 6, 1), (2005, [float("-inf")] * 6, 1), (2006, [0.0] * 6, 1), (5, rows[5][1], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").repartition(7)
    found = cluster_vectors(vectors, clusters=9, rounds=3, dimensions=6).collect()
    assert sorted(map(tuple, found)) == plain_clusters(rows, 9, 3, 6)


def test_few_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 4.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, cluster_vectors(vectors, dimensions=2).collect())) == plain_clusters(rows, 40, 5, 2)
    assert cluster_vectors(vectors.limit(0)).count() == 0


def test_ruled_out_centroids_are_never_the_nearest():
    draw = np.random.default_rng(5)
    for scale in (3, 1000, 2**26):
        x = draw.integers(-scale, scale, (500, 12))
        x[:50] = x[50]
        centroids = np.r_[x[40:60], draw.integers(-scale, scale, (10, 12))]
        rotation = Rotation.fit(x[:100].astype(float), 4)
        number, distance = nearest(x, *rotation.project(x.astype(float)), centroids, rotation)
        every = ((x[:, None] - centroids) ** 2).sum(2)
        assert number.tolist() == every.argmin(1).tolist() and distance.tolist() == every.min(1).tolist()
