"""Shards cut from a Hilbert curve over document metadata.

Rows near each other on the curve agree in several dimensions at once, so a shard
covers a small range of each of them and a reader that filters on any can skip
shards by their minimum and maximum. Each dimension is quantised to ``2**bits``
steps, the steps give a curve index, rows are sorted by it, and the sorted order is
cut into runs of equal row count.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractscope.operators.ranking import positions
from tractscope.session import materialize


def hilbert_index(steps: np.ndarray, bits: int) -> np.ndarray:
    """Index on the Hilbert curve of integer points, one row each (Skilling's transform)."""
    x = steps.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for d in range(dims):
            on = (x[d] & bit) != 0
            swap = np.where(on, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(on, x[0] ^ low, x[0] ^ swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = index << 1 | (x[d] >> level & 1)
    return index


def curve_index(dimensions: list[Column], bits: int) -> Column:
    """The curve index of rows whose dimensions are integers from 0 to 2**bits - 1."""

    @F.pandas_udf("long")
    def index(points: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(points.to_numpy(), bits))

    return index(F.struct(*[d.cast("int").alias(f"d{k}") for k, d in enumerate(dimensions)]))


def with_name_steps(rows: DataFrame, names: Mapping[str, str], bits: int) -> DataFrame:
    """``rows`` with a step column for each ``{step: name column}``.

    The distinct names are spread over the steps in their order, so that a shard's smallest and
    largest name enclose few others. Null has step 0.
    """
    for step, name in names.items():
        found = rows.where(F.col(name).isNotNull()).select(F.col(name).alias("_name")).distinct()
        placed = materialize(positions(found, [F.col("_name")], "_place"))
        spread = 1 + F.floor((F.col("_place") - 1) * ((1 << bits) - 1) / F.lit(max(placed.count(), 1)))
        steps = placed.select("_name", spread.cast("int").alias(step))
        rows = rows.join(steps, F.col(name) == F.col("_name"), "left").drop("_name").withColumn(step, F.coalesce(step, F.lit(0)))
    return rows


def size_step(size: Column, bits: int) -> Column:
    """A step for a count on a scale of half powers of two, so long tails stay apart."""
    return F.least(F.floor(2 * F.log2(size + 1)), F.lit((1 << bits) - 1))


def cut_into_shards(rows: DataFrame, dimensions: list[Column], shards: int, bits: int = 5, tie: Column | None = None) -> DataFrame:
    """``rows`` with columns curve, shard (from 0) and slot (gapless from 0 within the shard).

    Shard sizes differ by one row at most. ``tie`` orders rows with equal curve index; it
    should differ between rows, so that an index shared by many rows spreads over tasks.
    The order is found with one range shuffle; the only step on fewer tasks adds up one
    row count per partition. Equal rows take neighbouring slots in either order. Columns of
    ``rows`` named curve, shard or slot give way to the new ones.
    """
    tie = F.xxhash64(*rows.columns) if tie is None else tie
    keyed = rows.select(F.struct("*").alias("row"), curve_index(dimensions, bits).alias("curve"), tie.alias("tie"))
    ordered = materialize(
        keyed.repartitionByRange("curve", "tie").sortWithinPartitions("curve", "tie")
        .select("row", "curve", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    )
    counts = ordered.groupBy("part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"), F.sum("n").over(Window.partitionBy()).alias("total")
    )
    position = F.col("at") - F.col("first") + F.col("offset")
    small, larger = F.expr(f"total div {shards}"), F.col("total") % shards
    in_larger = position < larger * (small + 1)
    placed = ordered.join(F.broadcast(offsets), "part").select(
        "row", "curve",
        F.when(in_larger, F.floor(position / (small + 1))).otherwise(larger + F.floor((position - larger * (small + 1)) / F.greatest(small, F.lit(1)))).cast("int").alias("shard"),
        F.when(in_larger, position % (small + 1)).otherwise((position - larger * (small + 1)) % F.greatest(small, F.lit(1))).cast("long").alias("slot"),
    )
    kept = [c for c in rows.columns if c.lower() not in ("curve", "shard", "slot")]
    return placed.select(*[F.col("row")[c].alias(c) for c in kept], "curve", "shard", "slot")
