"""Clusters against plain k-means over whole numbers."""

import hashlib
import math
import random

import numpy as np

from scoreroute.llm.clusters import Bounds, cluster_report, cluster_vectors, nearest, squared


def plain_clusters(rows, k, rounds, dims):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        placed = assign()
        for j in range(len(centroids)):
            mine = [v for (_, v), (_, c) in zip(kept, placed) if c == j]
            if mine:
                centroids[j] = [sum(x) // len(mine) for x in zip(*mine)]
    placed = assign()
    inertia = [sum(d for d, c in placed if c == j) for j in range(len(centroids))]
    return sorted((-1 if i is None else i, c, d, inertia[c], sum(inertia)) for (i, _), (d, c) in zip(kept, placed)), centroids


def test_equal_to_plain_clusters(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 5, 0.4) for _ in range(6)]) for i in range(700)]
    rows += [rows[3]] * 5 + [(800 + i, [0.5] * 6) for i in range(20)] + [(None, [1.0] * 6), (None, [1.0] * 6)]
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]), (904, [math.nan] * 6), (905, [math.inf] * 6), (906, [1.0] * 7)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(4)
    for k, rounds in ((8, 4), (3, 1), (60, 2)):
        placed, centroids = cluster_vectors(vectors, k, rounds, dims=6)
        want, want_centroids = plain_clusters(rows, k, rounds, 6)
        assert sorted((-1 if r.vec_id is None else r.vec_id, *r[1:]) for r in placed.collect()) == want and centroids.tolist() == want_centroids


def test_empty_and_single(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema))[0].count() == 0
    assert cluster_vectors(spark.createDataFrame([(1, None)], schema))[0].columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia"]
    assert cluster_vectors(spark.createDataFrame([(1, [0.5] * 64)], schema))[0].collect()[0][1:] == (0, 0, 0, 0)


def test_bounds_skip_far_centroids_and_never_a_nearest_one():
    rng = np.random.default_rng(1)
    middles = rng.integers(-3000, 3000, (8, 64))
    x = middles[rng.integers(0, 8, 3000)] + rng.integers(-200, 200, (3000, 64))
    centroids, pivots = middles + rng.integers(-50, 50, (8, 64)), x[:8]
    to_pivots, bounds = np.sqrt(squared(x[:, None], pivots[None]).astype(float)), Bounds(centroids, pivots)
    every = squared(x[:, None], centroids[None])
    assert (bounds(to_pivots) <= np.sqrt(every.astype(float))).all()
    best, distance = nearest(x, to_pivots, centroids, bounds)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert (bounds(to_pivots) > np.sqrt(distance.astype(float))[:, None]).mean() > 0.5


def test_report_digests(spark, data_dir):
    report = cluster_report(spark, f"{data_dir}/sf0.001")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").collect()]
    want, centroids = plain_clusters(rows, 8, 10, 64)
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert sorted(tuple(r) for r in report.collect()) == [(*r, marks[r[1]]) for r in want]
