"""Decision tree ensembles of Spark ML in forms that score inside an expression or a Python function.

Spark ML scores rows that hold one vector each. The candidates of a text lie in an array
within its row, and scoring them there saves a shuffle to bring them back to their text.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractscope.session import materialize

#: A leaf is a number; a node is (feature, threshold, tree for values up to it, tree for larger ones).
Tree = float | tuple

_LINE = re.compile(r"(If|Else|Predict|Tree)\b:?\s*(?:\(feature (\d+) (?:<=|>) (\S+)\)|(\S+)(?: \(weight (\S+)\))?)")


def weigh_examples(examples: DataFrame, groups: list[str], most: int) -> DataFrame:
    """The distinct rows of (features, *groups) with the number of their copies as ``weight``.

    Every group keeps all its distinct rows up to ``most / 2`` of them. Of a larger group
    about ``most`` rows stay at most, chosen by a hash; rows with many copies are likelier
    to stay, and the weights make up for the rows left out.
    """
    counted = materialize(examples.groupBy("features", *groups).agg(F.count("*").alias("n")))
    sizes = counted.groupBy(*groups).agg(F.sum("n").alias("copies"), F.count("*").alias("vectors"))
    chance = F.least(F.lit(1.0), most / 2 * F.greatest(1 / F.col("vectors"), F.col("n") / F.col("copies")))
    draw = F.shiftrightunsigned(F.xxhash64("features", *groups), 11) / F.lit(2.0**53)
    kept = counted.join(F.broadcast(sizes), groups).withColumn("chance", chance).where(draw < F.col("chance"))
    return materialize(kept.select("features", *groups, (F.col("n") / F.col("chance")).alias("weight")))


def read_trees(model) -> list[tuple[float, Tree]]:
    """(weight, tree) of each tree of a forest or boosted ensemble, from the text form that Spark prints."""
    lines = [m.groups() for line in model.toDebugString.splitlines() if (m := _LINE.match(line.strip()))]
    at = 0

    def node() -> Tree:
        nonlocal at
        kind, feature, threshold, value, _ = lines[at]
        at += 1
        if kind == "Predict":
            return float(value)
        low = node()
        at += 1  # the Else line repeats the test
        return int(feature), float(threshold), low, node()

    trees = []
    while at < len(lines):
        weight = float(lines[at][4])
        at += 1
        trees.append((weight, node()))
    return trees


def as_column(trees: list[tuple[float, Tree]], features: Column) -> Column:
    """The weighted sum of the trees over an array column of features."""

    def value(tree: Tree) -> Column:
        if isinstance(tree, float):
            return F.lit(tree)
        feature, threshold, low, high = tree
        return F.when(features[feature] <= threshold, value(low)).otherwise(value(high))

    total = F.lit(0.0)
    for weight, tree in trees:
        total = total + F.lit(weight) * value(tree)
    return total


def evaluate(trees: list[tuple[float, Tree]], rows: np.ndarray) -> np.ndarray:
    """The weighted sum of the trees for each row of features."""

    def value(tree: Tree, some: np.ndarray) -> np.ndarray:
        if isinstance(tree, float):
            return np.full(len(some), tree)
        feature, threshold, low, high = tree
        left = some[:, feature] <= threshold
        out = np.empty(len(some))
        out[left], out[~left] = value(low, some[left]), value(high, some[~left])
        return out

    return sum((weight * value(tree, rows) for weight, tree in trees), np.zeros(len(rows)))
