"""Clusters equal those of measuring every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from pitchline.llm.centroids import SortedCentroids, centroid_digest, cluster

SCHEMA = "vec_id bigint, embedding array<double>, id string, cluster string, point int"


def by_measuring_all(rows, count, rounds, size):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if i is not None and v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:count]
    centroids = [point for _, point in first]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, point in kept:
            groups.setdefault(nearest(point)[1], []).append(point)
        for number, members in groups.items():
            centroids[number] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    found = [(i, *reversed(nearest(point))) for i, point in kept]
    inertia = {}
    for _, number, distance in found:
        inertia[number] = inertia.get(number, 0) + distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, inertia[n], sum(inertia.values()), digest[n]) for i, n, d in found)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: loose groups, many ties and equal rows, and some that take no part."""
    draw = random.Random(3)
    rows = [(i, [draw.gauss(i % 5, 0.7) for _ in range(6)]) for i in range(300)]
    rows += [(1000 + i, [draw.choice([-0.5, 0.0, 0.5]) for _ in range(6)]) for i in range(200)]
    rows += [(7, rows[7][1]), (2000, [0.0] * 6), (2001, [0.0] * 6)]
    return rows + [(3000, None), (3001, []), (3002, [1.0] * 5), (3003, [1.0] * 5 + [None]), (3004, [1.0] * 5 + [math.nan]),
                   (3005, [1.0] * 5 + [math.inf]), (None, [1.0] * 6)]


@pytest.mark.parametrize("count", [1, 16])
def test_clusters(spark, make_docs, vectors, count):
    frame = spark.createDataFrame([(*row, "x", "y", 0) for row in vectors], SCHEMA).repartition(5)
    found = cluster(frame, count=count, dimensions=6)
    found = found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid_digest(found["centroid"]))
    assert sorted(map(tuple, found.collect())) == by_measuring_all(vectors, count, 3, 6)


def test_walk_measures_few_centroids_and_finds_the_nearest():
    draw = np.random.default_rng(8)
    centroids = draw.integers(-1000, 1000, (200, 2))
    points = draw.integers(-1000, 1000, (500, 2))
    number, distance = SortedCentroids(centroids).nearest(points)
    every = ((points[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_fewer_vectors_than_centroids_and_none(spark, make_docs):
    few = spark.createDataFrame([(1, [1.0, 2.0], "", "", 0), (2, [1.0, 2.0], "", "", 0)], SCHEMA)
    assert {(r["cluster"], r["inertia"]) for r in cluster(few, dimensions=2).collect()} == {(0, 0)}
    assert cluster(few.limit(0), dimensions=2).collect() == []
    assert cluster(few.limit(0), dimensions=2).columns == cluster(few, dimensions=2).columns
