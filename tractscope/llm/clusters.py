"""Centroid clustering of vectors, with exact nearest centroids by the threshold algorithm.

Vectors become integers first, so sums, means and distances are exact and a result does
not depend on how Spark splits the rows. For each dimension the centroids lie in a list
sorted by their value there. A vector walks each list outward from its own value, nearest
centroids first, and takes the exact distance of every centroid that it meets. A centroid
not met yet is at least as far away in every dimension as the last one met there, so the
squared sum of these frontier distances bounds its distance from below. The walk ends
when that bound exceeds the best distance strictly: an equally near centroid with a
smaller number is still found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractscope.session import materialize

#: Vectors that walk the lists together; bounds the memory of a task.
TOGETHER = 2048
#: Components from this size on have squared distances beyond a long.
LARGEST = 1 << 27
FAR = np.iinfo(np.int64).max


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the nearest centroid of each integer vector; ties go to the smaller number."""
    best = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64)
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, 0)
    for at in range(0, len(vectors), TOGETHER):
        some = slice(at, at + TOGETHER)
        distances = _walk(vectors[some], centroids, order, lists)
        best[0][some], best[1][some] = distances.argmin(1), distances.min(1)
    return best


def _walk(vectors: np.ndarray, centroids: np.ndarray, order: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """Squared distances to the centroids that each vector met; ``FAR`` for the others."""
    k, width = centroids.shape
    dims = np.arange(width)
    distances = np.full((len(vectors), k), FAR)
    above = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in dims], axis=1)
    below = above - 1
    active = np.arange(len(vectors))
    while len(active):
        own, high, low = vectors[active], above[active], below[active]
        up = np.where(high < k, lists[np.minimum(high, k - 1), dims] - own, LARGEST * 4)
        down = np.where(low >= 0, own - lists[np.maximum(low, 0), dims], LARGEST * 4)
        upward = up <= down
        met = np.zeros((len(active), k), bool)
        met[np.arange(len(active))[:, None], order[np.where(upward, np.minimum(high, k - 1), np.maximum(low, 0)), dims]] = True
        row, centroid = np.nonzero(met & (distances[active] == FAR))
        distances[active[row], centroid] = ((own[row] - centroids[centroid]) ** 2).sum(1)
        above[active], below[active] = high + upward, low - ~upward
        frontier = (np.minimum(up, down) ** 2).sum(1)
        found = distances[active]
        active = active[(frontier <= found.min(1)) & (found == FAR).any(1)]
    return distances


def whole_vector(vector: str | Column, width: int, scale: int) -> Column:
    """True for a vector of ``width`` finite components whose scaled values keep distances within a long."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return F.coalesce((F.size(vector) == width) & fits, F.lit(False))


def _integers(batch: pa.RecordBatch, width: int, scale: int) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(-1, width)


def cluster(
    vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256), one row per clustered vector.

    Component x counts as floor(``scale`` * x). The centroids start as the k vectors with
    the smallest SHA-256 of ``<seed>:<id>`` and move to the floored mean of their vectors in
    each round; one without vectors stays. ``distance`` is squared, and the inertias are its
    sums over the cluster and over all vectors. The digest is that of the centroid's
    components, joined by commas.

    Vectors that are not ``whole_vector`` take no part. Repeated rows all count. Fewer than k
    vectors give fewer centroids, and an empty table gives no rows. Only the k centroids and
    their sums reach the driver.
    """
    rows = vectors.where(whole_vector(vector_col, width, scale)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where("id is not null").orderBy(digest, "vector").limit(k).collect()
    kind = dict(vectors.dtypes)[id_col]
    result = f"id {kind}, cluster int, distance long"
    if not first:
        empty = f"{result}, cluster_inertia long, inertia long, centroid_sha256 string"
        return vectors.sparkSession.createDataFrame([], empty).withColumnRenamed("id", id_col)
    centroids = np.floor(np.array([r["vector"] for r in first], np.float64) * scale).astype(np.int64)
    for _ in range(rounds):
        centroids = _moved(rows, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest_centroids(_integers(batch, width, scale), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(number.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = materialize(rows.mapInArrow(assign, result))
    sums = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = [(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    named = assigned.join(F.broadcast(about), "cluster")  # at most k rows
    return named.select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _moved(rows: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """The centroids after one round; each task sends one row of sums per centroid and dimension."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            values = _integers(batch, width, scale)
            number, _ = nearest_centroids(values, centroids)
            np.add.at(sums, number, values)
            counts += np.bincount(number, minlength=k)
        c, d = np.nonzero(np.repeat(counts[:, None] > 0, width, 1))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (c, d, sums[c, d], counts[c])], ["cluster", "dim", "total", "n"])

    parts = rows.select("vector").mapInArrow(add, "cluster long, dim long, total long, n long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "dim").agg(*exact).collect():
        moved[r["cluster"], r["dim"]] = int(r["total"]) // int(r["n"])
    return moved
