"""Clusters against plain k-means in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from specflow.llm.clusters import VantageTree, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_k_means(rows, dims, k, rounds):
    kept = [(i, [math.floor(1024 * np.float64(np.float32(x))) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in by_hash[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))[::-1]

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[0], []).append(v)
        for c, held in groups.items():
            centroids[c] = [sum(x) // len(held) for x in zip(*held)]
    found = [(i, *nearest(v)) for i, v in kept]
    return sorted(((i, c, d, sum(e for _, b, e in found if b == c), sum(e for *_, e in found),
                    hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in found), key=str)


@pytest.mark.parametrize("k, spread", [(5, 1.0), (12, 0.002)])
def test_clusters_equal_plain_k_means(spark, k, spread):
    drawn = random.Random(k)
    rows = [(i, [drawn.uniform(-spread, spread) for _ in range(3)], "x") for i in range(150)]
    rows += rows[:20] + [(500 + i, [0.0, 0.5, -0.5], "x") for i in range(40)]
    rows += [(7, [0.25, 0.25, 0.25], None), (None, [0.1, 0.2, 0.3], "x"), (900, None, "x"), (901, [1.0, 2.0], "x"), (902, [1.0, None, 2.0], "x"),
             (903, [float("nan"), 0.0, 0.0], "x"), (904, [float("inf"), 0.0, 0.0], "x"), (905, [], "x")]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), dims=3, k=k, rounds=4)
    assert sorted(map(tuple, got.collect()), key=str) == plain_k_means(rows, 3, k, 4)


def test_tree_search_equals_measuring_all_centroids():
    drawn = np.random.default_rng(1)
    for n, top in ((1, 50), (2, 50), (3, 2), (200, 6), (500, 10_000_000)):
        centroids, vectors = drawn.integers(-top, top, (n, 4)), drawn.integers(-top, top, (800, 4))
        squared = np.square(vectors[:, None] - centroids[None]).sum(2)
        number, distance = VantageTree.over(centroids).nearest(vectors)
        assert (number == squared.argmin(1)).all() and (distance == squared.min(1)).all()


def test_fewer_vectors_than_clusters_and_none(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0], "a"), (2, [1.0, 0.0], "a")], SCHEMA)
    assert sorted(r["distance"] for r in cluster_vectors(two, dims=2).collect()) == [0, 0]
    assert cluster_vectors(two.limit(0), dims=2).collect() == []
    assert cluster_vectors(two, dims=3).collect() == []


def test_components_beyond_the_exact_range_are_an_error(spark):
    with pytest.raises(Exception, match="too large to cluster"):
        cluster_vectors(spark.createDataFrame([(1, [1e30], "a")], SCHEMA), dims=1)
