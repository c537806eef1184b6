"""Clustering against a comparison of every vector with every centroid."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from retail_bi.llm.centroids import CentroidTree, cluster_vectors

RANDOM = random.Random(4)


def nearest(vectors, centroids):
    squares = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    return squares.argmin(1), squares.min(1)


def test_tree_finds_the_nearest_with_ties():
    made = np.random.default_rng(3)
    for _ in range(150):
        size, span = made.integers(1, 5), made.integers(1, 6)  # few values, so that many distances are equal
        centroids = made.integers(-span, span + 1, (made.integers(1, 60), size))
        vectors = made.integers(-span, span + 1, (50, size))
        for found, expected in zip(CentroidTree(centroids).nearest(vectors), nearest(vectors, centroids)):
            assert (found == expected).all()


def test_clusters_equal_brute_force(spark):
    rows = [(i, [RANDOM.choice([-1.0, 0.0, 0.25, 0.3, 2.0]) for _ in range(3)]) for i in range(400)]
    odd = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 2.0]), (903, [1.0, float("nan"), 2.0]), (904, [float("inf")] * 3), (905, [])]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id long, embedding array<double>, cluster int, distance int").repartition(3)
    found, centroids = cluster_vectors(table, size=3, clusters=12, rounds=4)

    vectors = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    first = sorted(range(400), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:12]
    expected = vectors[first]
    for _ in range(4):
        number, _ = nearest(vectors, expected)
        expected = np.array([vectors[number == c].sum(0) // (number == c).sum() if (number == c).any() else expected[c] for c in range(12)])
    number, squares = nearest(vectors, expected)
    assert centroids == expected.tolist()
    assert sorted(map(tuple, found.collect())) == list(zip(range(400), number.tolist(), squares.tolist()))

    few, centroids = cluster_vectors(table.filter("vec_id in (1, 900)"), size=3)
    assert len(centroids) == 1 and [tuple(r) for r in few.collect()] == [(1, 0, 0)]
    none, centroids = cluster_vectors(table.filter("vec_id = 900"), size=3)
    assert centroids == [] and none.count() == 0
