"""Mixing of sources to target weights by temperature.

A source with share p of all tokens gets a weight in proportion to ``p ** exponent``:
1 keeps the natural shares, 0 makes all sources equal. The exponent is found by
bisection, as the smallest one that keeps a limit on how often a document repeats, or
as the one that reaches a target entropy. The mix has as many tokens as it takes to
read the source with the least repeats once, so no document is lost; the others repeat.

A source's documents lie in blocks by a hash of their id and text, which spreads copies
of a text over all blocks. A source is read in
passes: each pass takes the blocks in a new permutation, and the last, partial pass takes them
so until the source's token budget is spent, in its last block document by document in hash order.
All sources use the same permutations, so a mix read by pass and block draws on every
source throughout, and repeats stand far from their originals.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractscope.session import materialize

#: Blocks of a source. Only the block in which a budget ends is counted document by document.
BLOCKS = 1024


def bisect_exponent(fits: Callable[[float], bool], steps: int = 50) -> float:
    """The smallest exponent from 0 to 1 that ``fits``; 1 must fit, and so must all above one that does."""
    low, high = 0.0, 1.0
    if fits(0.0):
        return 0.0
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def temperature(totals: list[tuple[float, int]], max_repeats: float | None = None, max_entropy: float | None = None) -> float:
    """The exponent for sources of these token totals, given as (total, sources that have it).

    ``max_repeats``: the most passes over any source while every source is read at least
    once. ``max_entropy``: of the weights, in bits. With both, both limits hold.
    """
    totals = [(t, n) for t, n in totals if t > 0]
    if not totals:
        return 1.0
    largest, smallest = max(totals)[0], min(totals)[0]

    def entropy(exponent: float) -> float:
        parts = [((t / largest) ** exponent, n) for t, n in totals]
        whole = sum(w * n for w, n in parts)
        return -sum(n * w / whole * math.log2(w / whole) for w, n in parts if w)

    return bisect_exponent(
        lambda e: (max_repeats is None or (largest / smallest) ** (1 - e) <= max_repeats)
        and (max_entropy is None or entropy(e) <= max_entropy)
    )


def word_count(text: str | Column) -> Column:
    """Runs of anything but white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def turn(block: Column, number: Column) -> Column:
    """When a block has its turn in a pass: a permutation of all blocks for each pass number."""
    factor = 2 * F.pmod(F.xxhash64(number), F.lit(BLOCKS // 2)) + 1  # odd, so that no two blocks meet
    return F.pmod(block * factor + F.pmod(F.xxhash64(number, F.lit(1)), F.lit(BLOCKS)), F.lit(BLOCKS)).cast("int")


def mix_sources(
    docs: DataFrame,
    source_col: str = "source",
    text_col: str = "text",
    id_col: str = "doc_id",
    max_repeats: float | None = 1.5,
    max_entropy: float | None = None,
) -> DataFrame:
    """The mix as rows (row, tokens, pass, block): ``row`` holds all columns of the document.

    Each document comes once for each pass that takes it. ``block`` is its block's turn in that
    pass: the mix is meant to be read in the order of pass and block.
    Null is a source of its own. A source without tokens is read once. Only rows that are
    equal in source, id and text are taken or left together by the partial pass.
    """
    place = F.xxhash64(F.coalesce(text_col, F.lit("")), id_col, F.lit(7))
    block = F.shiftrightunsigned("place", 54).cast("int")
    counted = materialize(docs.select(F.col(source_col).alias("source"), word_count(text_col).alias("tokens"), place.alias("place")))
    blocks = materialize(counted.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("tokens")))
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("total"))

    # Totals that agree to 1/64 of an octave count as one class, so few rows come here however many sources there are.
    octave = F.round(64 * F.log2("total"))
    classes = totals.where("total > 0").groupBy(octave.alias("octave")).agg(F.avg("total"), F.count("*"), F.min("total"), F.max("total")).collect()
    sizes = [(r[1], r[2]) for r in classes]
    if max_repeats is not None and classes:  # the limit looks at the two ends alone, which must be exact
        sizes += [(min(r[3] for r in classes), 0), (max(r[4] for r in classes), 0)]
    exponent = temperature(sizes, max_repeats, max_entropy)
    largest = max((t for t, _ in sizes), default=1)

    repeats = F.when(F.col("total") > 0, F.pow(F.lit(float(largest)) / F.col("total"), F.lit(1 - exponent))).otherwise(1.0)
    budgets = totals.withColumn("repeats", F.greatest(F.round(repeats, 9), F.lit(1.0))).select(
        "source", F.floor("repeats").alias("whole"), ((F.col("repeats") - F.floor("repeats")) * F.col("total")).alias("rest")
    )
    ends = blocks.join(budgets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    ends = ends.withColumn("turn", turn(F.col("block"), F.col("whole") + 1))
    ends = ends.withColumn("spent", F.sum("tokens").over(Window.partitionBy("source").orderBy("turn")))
    # The block in which the rest of the budget ends: the first that would overspend it.
    last = ends.where("spent > rest").groupBy("source", "whole", "rest").agg(F.min(F.struct("turn", "block", (F.col("spent") - F.col("tokens")).alias("before"))).alias("end"))
    last = last.select(F.col("source").alias("s"), "whole", "rest", "end.turn", "end.block", "end.before")
    inner = F.sum("tokens").over(Window.partitionBy("source").orderBy("place"))
    cuts = (
        counted.withColumn("b", block).join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("b") == F.col("block")))
        .withColumn("spent", inner + F.col("before")).where("spent <= rest")
        .groupBy("s").agg(F.max("place").alias("cut"))
    )
    plan = budgets.join(last.select("s", F.col("turn").alias("end_turn")), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").withColumnRenamed("source", "plan_source")
    plan = materialize(plan)

    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), word_count(text_col).alias("tokens"), place.alias("place"))
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn("own_block", block)
    own_turn = turn(F.col("own_block"), F.col("whole") + 1)
    extra = (own_turn < F.col("end_turn")) | ((own_turn == F.col("end_turn")) & (F.col("place") <= F.col("cut")))
    passes = F.col("whole") + F.when(extra, 1).otherwise(0)
    rows = rows.select("row", "tokens", "own_block", F.explode(F.sequence(F.lit(1).cast("long"), passes)).alias("pass"))
    return rows.select("row", "tokens", "pass", turn(F.col("own_block"), F.col("pass")).alias("block"))
