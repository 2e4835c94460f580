"""Nearest vectors by cosine, from vantage-point trees over shards that lie apart.

A tree node holds a vantage point and the median distance of the node's other points
from it; near points go to one child and far points to the other. By the triangle
inequality a child can be skipped when none of its points can be closer to the query
than the k nearest found so far. ``factor`` relaxes this: below 1, that search radius
is shrunk by the factor, more children are skipped and some neighbours may be missed;
1 is exact. Distances are those of the vectors scaled to length 1, whose order is that
of the cosine.

The same rule works between shards. Every vector belongs to the cell of its nearest pivot,
and a cell is cut into shards of bounded size. A query first searches the shard it lies in;
what it finds there bounds its search radius, and it goes on only to cells that the
radius reaches. Vectors that lie in clusters thus meet few queries from elsewhere; where all
vectors lie equally far apart, exact search has to visit every cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractscope.session import materialize

LEAF = 128
#: Distances are computed with a smaller error than this; cells and children are skipped only beyond it.
SLACK = 1e-7


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of all rows of a with all of b; equal rows get equal values wherever they stand."""
    return np.einsum("qd,pd->qp", a, b, optimize=False)


class VantageTree:
    """A vantage-point tree over unit vectors; ties between equal cosines go to the smaller id."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, seed: int = 0):
        self.points, self.ids = points, ids
        self.root = self._node(np.random.default_rng(seed).permutation(len(ids)))

    def _node(self, own: np.ndarray) -> tuple:
        if len(own) <= LEAF:
            return (own,)
        far = _chord(cosines(self.points[own[:1]], self.points[own[1:]])[0])
        order = np.argsort(far, kind="stable")
        half = len(order) // 2
        rest = own[1:][order]
        return own[:1], far[order[half]], self._node(rest[:half]), self._node(rest[half:])

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0, floor: np.ndarray | float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k best points of each query, best first; position -1 where there are fewer.

        Points whose cosine is below the query's ``floor`` don't count.
        """
        self.queries, self.factor = queries, factor
        self.best = np.repeat(np.broadcast_to(floor, len(queries))[:, None], k, axis=1).astype(float)
        self.at = np.full((len(queries), k), -1)
        self._visit(self.root, np.arange(len(queries)))
        return self.at, self.best

    def _offer(self, active: np.ndarray, points: np.ndarray) -> np.ndarray:
        found = cosines(self.queries[active], self.points[points])
        better = found.max(axis=1) >= self.best[active, -1]
        some, k = active[better], self.best.shape[1]
        score = np.hstack([self.best[some], found[better]])
        at = np.hstack([self.at[some], np.broadcast_to(points, (len(some), len(points)))])
        order = np.lexsort((np.where(at < 0, np.iinfo(np.int64).max, self.ids[at]), -score), axis=-1)[:, :k]
        self.best[some], self.at[some] = np.take_along_axis(score, order, 1), np.take_along_axis(at, order, 1)
        return found

    def _visit(self, node: tuple, active: np.ndarray) -> None:
        if not len(active):
            return
        found = self._offer(active, node[0])
        if len(node) == 1:
            return
        _, border, near, far = node
        gap = _chord(found[:, 0]) - border
        for inside, first, second in ((gap < 0, near, far), (gap >= 0, far, near)):
            own = active[inside]
            self._visit(first, own)
            reach = _chord(self.best[own, -1]) * self.factor + SLACK
            self._visit(second, own[np.abs(gap[inside]) <= reach])


def _chord(cosine: np.ndarray) -> np.ndarray:
    """The distance between unit vectors of this cosine; infinite for cosine minus infinity."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def usable(vector: str | Column) -> Column:
    """True for a vector that is not null, empty or zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1."""
    rows = np.stack(vectors)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def cells_in_reach(away: np.ndarray, near: np.ndarray, far: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Whether each cell (column) may hold a point within ``reach`` of each query (row).

    ``away`` holds the distances of the queries from the pivots; ``near`` and ``far`` those of
    each cell's nearest and farthest point from its pivot. Points of a cell are no closer to any other pivot.
    """
    closest = np.maximum(np.maximum(away - far, near - away), (away - away.min(axis=1, keepdims=True)) / 2)
    return closest <= reach[:, None] + SLACK


def _search_shards(points: DataFrame, visits: DataFrame, k: int, factor: float, block_queries: int) -> DataFrame:
    """(key, vec_id, same, score): the k best points of the shard (cell, part) for each visit of a query.

    ``same`` marks points equal to the query. The points of a shard are sorted before its queries, so a task
    holds one shard and one batch of queries. Only a shard with over ``block_queries`` visits is copied, to
    share them between tasks.
    """
    shard = ["cell", "part"]
    blocks = visits.groupBy(*shard).agg(F.ceil(F.count("*") / block_queries).cast("int").alias("blocks"))
    columns = [*shard, "block", "asks", "id", "key", "vector", "floor"]
    held = points.join(blocks, shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    held = held.withColumns({"asks": F.lit(False), "floor": F.lit(0.0)}).select(*columns)
    asks = visits.join(blocks, shard).withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    asks = asks.withColumns({"asks": F.lit(True), "id": F.lit(None).cast("long")}).select(*columns)

    def answer(batches):
        group = tree = None
        for batch in batches:
            for own, rows in batch.groupby([*shard, "block"], sort=False):
                if own != group:
                    group, tree, parts = own, None, []
                asking = rows["asks"].to_numpy()
                parts.append(rows[~asking])
                if not asking.any():
                    continue
                if tree is None:
                    stored = pd.concat(parts)
                    if stored.empty:
                        continue
                    tree = VantageTree(_units(stored["vector"]), stored["id"].to_numpy().astype(np.int64))
                    vectors, keys = np.stack(stored["vector"]), stored["key"].to_numpy()
                asked = rows[asking]
                at, _ = tree.search(_units(asked["vector"]), k, factor, asked["floor"].to_numpy())
                who, where = np.nonzero(at >= 0)[0], at[at >= 0]
                p, q = vectors[where], np.stack(asked["vector"])[who]
                score = np.einsum("nd,nd->n", p, q) / (np.linalg.norm(p, axis=1) * np.linalg.norm(q, axis=1))
                own_keys = asked["key"].to_numpy()[who]
                yield pd.DataFrame({"key": own_keys, "vec_id": tree.ids[where], "same": keys[where] == own_keys, "score": score})

    together = held.unionByName(asks).repartition(*shard, "block").sortWithinPartitions(*shard, "block", "asks")
    return together.mapInPandas(answer, "key string, vec_id long, same boolean, score double")


def nearest(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    factor: float = 1.0,
    shard_rows: int = 8192,
    block_queries: int = 65536,
    max_pivots: int = 1024,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other rows of each row for which ``is_query`` holds.

    Rows without an id or a ``usable`` vector take no part. Equal scores rank by the smaller id.
    A query is compared with every row but itself; an equal copy of its row is another
    row. Repeated query rows are answered once. All vectors must have one length.

    Equal vectors are searched once, and of equal points only the k + 1 smallest ids are
    held, since no others can be among the nearest. ``max_pivots`` bounds the vectors that pass through the driver.
    """
    rows = vectors.where(usable(vector_col) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked")
    )
    rows = materialize(rows.withColumn("key", F.concat_ws(" ", F.xxhash64("vector").cast("string"), F.xxhash64(F.lit(1), "vector").cast("string"))))
    copy = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    points = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("id", "key", "vector", "copy")
    wanted = min(max_pivots, max(1, -(-rows.count() // shard_rows)))
    chosen = rows.dropDuplicates(["key"]).orderBy("key").limit(wanted).select("vector").toPandas()["vector"]
    pivots = _units(chosen) if len(chosen) else np.empty((0, 0))

    @F.pandas_udf("cell int, away double")
    def locate(vectors: pd.Series) -> pd.DataFrame:
        away = _chord(_units(vectors) @ pivots.T)
        return pd.DataFrame({"cell": away.argmin(axis=1), "away": away.min(axis=1)})

    points = materialize(points.withColumn("place", locate("vector")).select("id", "key", "vector", "copy", "place.*"))
    cells = points.groupBy("cell").agg(F.min("away").alias("near"), F.max("away").alias("far"), F.ceil(F.count("*") / shard_rows).cast("int").alias("parts"))
    cells = materialize(cells)  # one row per pivot
    points = points.join(F.broadcast(cells.select("cell", "parts")), "cell").withColumn("part", F.pmod(F.xxhash64("id", "key"), "parts").cast("int"))

    asked = rows.where("asked").select("id", "key").distinct()
    queries = points.where("copy = 1").join(asked.select("key").distinct(), "key", "left_semi").select("key", "vector", "cell", "part")
    first = materialize(_search_shards(points, queries.withColumn("floor", F.lit(float("-inf"))), k + 1, factor, block_queries))
    floors = first.groupBy("key").agg(F.when(F.count("*") > k, F.min("score") - 1e-12).otherwise(float("-inf")).alias("floor"))

    bounds = cells.toPandas().set_index("cell")
    kept, near, far = bounds.index.to_numpy(), bounds["near"].to_numpy(), bounds["far"].to_numpy()

    @F.pandas_udf("array<int>")
    def reached(vectors: pd.Series, floor: pd.Series) -> pd.Series:
        away = _chord(_units(vectors) @ pivots[kept].T)
        return pd.Series([kept[some] for some in cells_in_reach(away, near, far, _chord(floor.to_numpy()) * factor)])

    onward = queries.withColumnsRenamed({"cell": "own_cell", "part": "own_part"}).join(floors, "key").withColumn("cell", F.explode(reached("vector", "floor")))
    onward = onward.join(F.broadcast(cells.select("cell", "parts")), "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    onward = materialize(onward.where("cell != own_cell OR part != own_part").select("key", "vector", "cell", "part", "floor"))
    found = first.unionByName(_search_shards(points, onward, k + 1, factor, block_queries))

    best = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
    found = found.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "same", "score"))).alias("found"))
    itself = F.array_position(F.transform("found", lambda f: f["same"] & (f["vec_id"] == F.col("id"))), True)
    others = F.filter("found", lambda f: f["rank"] != F.col("itself"))
    answers = asked.join(found, "key").withColumn("itself", itself).select(F.col("id").alias("query_id"), F.posexplode(F.slice(others, 1, k)).alias("rank", "f"))
    return answers.select("query_id", (F.col("rank") + 1).alias("rank"), "f.vec_id", "f.score")
