"""Centroid clustering against plain all-pairs rounds."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tractscope.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string, id string"


def plain_clusters(rows, k, rounds):
    """{vec_id: (cluster, distance, cluster_inertia, inertia, centroid)} of rows with distinct ids."""
    v = {i: np.floor(np.array(x, np.float32).astype(float) * 64).astype(int) for i, x in rows}
    ids, every = list(v), np.stack(list(v.values()))
    centroids = [v[i] for i in sorted(ids, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]
    for step in range(rounds + 1):
        far = np.array([[((x - c) ** 2).sum() for c in centroids] for x in every])
        near = far.argmin(1)
        if step < rounds:
            centroids = [every[near == c].sum(0) // (near == c).sum() if (near == c).any() else centroids[c] for c in range(len(centroids))]
    low = far.min(1)
    return {i: (near[n], low[n], low[near == near[n]].sum(), low.sum(), tuple(centroids[near[n]])) for n, i in enumerate(ids)}


@pytest.mark.parametrize("width,spread", [(2, 3), (8, 1), (64, 0.3)])
def test_clusters_equal_plain_rounds(spark, width, spread):
    random = np.random.default_rng(width)
    rows = [(k, [float(x) for x in random.normal(0, spread, width).round(2)]) for k in range(300)]
    rows += [(1000 + k, rows[0][1]) for k in range(200)] + [(2000, [0.0] * width)]
    odd = [(3000, None), (3001, []), (3002, [1.0] * (width + 1)), (3003, [float("nan")] * width), (3004, [None] * width), (3005, [float("-inf")] * width), (3006, [1e30] * width)]
    table = spark.createDataFrame([(*row, "a", "b", "c") for row in rows + odd], SCHEMA)
    found = clusters.cluster(table, k=7, rounds=3, width=width).collect()
    expected = plain_clusters(rows, 7, 3)
    digest = {i: hashlib.sha256(",".join(map(str, e[-1])).encode()).hexdigest() for i, e in expected.items()}
    assert {r[0]: tuple(r)[1:] for r in found} == {i: (*e[:-1], digest[i]) for i, e in expected.items()}


def test_nearest_centroids_break_ties_by_number():
    centroids = np.array([[5, 5], [0, 2], [2, 0], [0, 2], [-9, 9]])
    number, distance = clusters.nearest_centroids(np.array([[0, 0], [1, 1], [5, 5], [-100, 0]]), centroids)
    assert number.tolist() == [1, 1, 0, 4]
    assert distance.tolist() == [4, 2, 0, 91 * 91 + 81]


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.5] * 64, "", "", ""), (2, [0.25] * 64, "", "", ""), (2, [0.25] * 64, "", "", "")], SCHEMA)
    assert sorted(r["distance"] for r in clusters.cluster(two).collect()) == [0, 0, 0]
    assert clusters.cluster(two.limit(0)).count() == 0
