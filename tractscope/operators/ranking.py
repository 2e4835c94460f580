"""Percentile ranks: exact and distributed, plain window, and approximate.

A percentile rank of value x among n rows is (rows with a smaller value) / (n - 1),
0 when n = 1. NULL is smaller than every number and equal values share a rank.

``method="exact"`` never moves all rows into one task:

1. count rows per distinct value (a partial aggregate, so a value that holds
   a third of all rows collapses to one row before the shuffle);
2. sort the distinct values into ranges, one per task;
3. add up the rows of each range, so that each range knows how many rows come before it;
4. inside each range, a running sum over its distinct values gives the
   number of smaller rows there; with those before the range it is the
   number of smaller rows overall;
5. join the rank of each distinct value back to the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractscope.operators.joins import null_safe_join
from tractscope.session import materialize


def _window_ranks(df: DataFrame, measures: Mapping[str, str], by: Sequence[str]) -> DataFrame:
    for out, c in measures.items():
        w = Window.partitionBy(*by).orderBy(F.col(c).asc_nulls_first())
        df = df.withColumn(out, F.percent_rank().over(w))
    return df


def exact_value_ranks(cells: DataFrame, groups: Sequence[str], value: str, ranges: int | None = None) -> DataFrame:
    """One row per group and distinct value of ``cells`` with its exact rank ``_rank``.

    The values are sorted into ``ranges`` ranges; by default Spark chooses how many.
    """
    order = [*groups, value]
    counts = cells.groupBy(*order).agg(F.count(F.lit(1)).alias("_rows"))
    at = F.monotonically_increasing_id()  # the task's number above 33 bits that count its rows
    counts = materialize(counts.repartitionByRange(*([ranges] if ranges else []), *order).sortWithinPartitions(*order).withColumn("_at", at))
    counts = counts.withColumn("_range", F.shiftright("_at", 33))
    before = lambda name, w: F.coalesce(F.sum(name).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = Window.partitionBy(*groups)  # one row per range
    ranges = counts.groupBy(*groups, "_range").agg(F.sum("_rows").alias("_rows")).select(
        *groups, "_range", before("_rows", whole.orderBy("_range")).alias("_before"), F.sum("_rows").over(whole).alias("_n")
    )
    inside = Window.partitionBy(*groups, "_range").orderBy("_at")
    smaller = counts.select(*order, "_range", before("_rows", inside).alias("_smaller"))
    ranked = null_safe_join(smaller, ranges, [*groups, "_range"])
    rank = F.when(F.col("_n") > 1, (F.col("_smaller") + F.col("_before")).cast("double") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return ranked.select(*order, rank.alias("_rank"))


def percent_ranks(
    df: DataFrame,
    measures: Mapping[str, str],
    by: Sequence[str] = (),
    method: str = "exact",
    ranges: int | None = None,
) -> DataFrame:
    """Adds one percentile-rank column per ``{output: measure}``, within groups ``by``.

    ``method="window"`` uses ``percent_rank()`` over a window; without ``by`` that
    window runs in a single task, so it suits bounded inputs only.
    ``method="exact"`` gives the same values with the distributed plan above. There the
    rows are written once; all measures are ranked together, as narrow rows of (row number,
    measure, value), and their ranks are joined to the rows in one step.
    """
    by = list(by)
    if method == "window":
        return _window_ranks(df, measures, by)
    if method != "exact":
        raise ValueError(f"unknown ranking method {method!r}")
    rows = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    values = F.array(*[F.struct(F.lit(name).alias("_measure"), F.col(c).cast("double").alias("_value")) for name, c in measures.items()])
    cells = rows.select("_row", *by, F.inline(values))
    key = [*by, "_measure", "_value"]
    ranks = null_safe_join(cells, exact_value_ranks(cells, key[:-1], "_value", ranges), key)
    ranks = ranks.groupBy("_row").agg(*[F.max(F.when(F.col("_measure") == name, F.col("_rank"))).alias(name) for name in measures])
    return rows.join(ranks, "_row").select(*df.columns, *measures)


def positions(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Numbers the rows from 1 without gaps in a total order, over any number of tasks.

    The rows are sorted into ranges and written, each with its range and its place there;
    a range then starts where the rows of those before it end.
    """
    at = F.monotonically_increasing_id()  # the task's number above 33 bits that count its rows
    sorted_rows = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at))
    sorted_rows = sorted_rows.withColumn("_range", F.shiftright("_at", 33))
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))  # one row per range
    starts = sorted_rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return sorted_rows.join(starts, "_range").select(*df.columns, place.alias(name))


def approximate_percent_ranks(
    df: DataFrame,
    measures: Mapping[str, str],
    grid: int = 1000,
    accuracy: int = 20_000,
) -> DataFrame:
    """Global percentile ranks from one quantile sketch per measure.

    One aggregate pass builds a grid of ``grid`` quantiles of the non-NULL values
    with ``percentile_approx`` (mergeable across partitions) and counts rows and
    NULLs exactly. The sketch has a fixed size, so it is read to the driver and
    sent back as literals; the rows themselves are neither sorted nor shuffled.

    For a value x, the number of grid quantiles below x is floor(G * share of
    non-NULL values below x), so the midpoint of that grid step is within
    0.5 / G of the true share, plus the sketch's rank error 1 / accuracy. The
    rank error is at most twice that, about 0.001 with the defaults.
    """
    probs = [i / grid for i in range(1, grid)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, c in measures.items():
        aggs += [
            F.count(F.col(c)).alias(f"_nn_{name}"),
            F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"_q_{name}"),
        ]
    sketch = df.agg(*aggs).first()
    rows = int(sketch["_rows"])
    out = df
    for name, c in measures.items():
        quantiles = sketch[f"_q_{name}"] or []
        nn = int(sketch[f"_nn_{name}"])
        q = F.array(*[F.lit(float(b)) for b in quantiles]) if quantiles else F.array().cast("array<double>")
        v = F.col(c).cast("double")
        below = F.size(F.filter(q, lambda b: b < v)).cast("double")
        share = F.least((below + F.lit(0.5)) / F.lit(float(grid)), F.lit(1.0))
        smaller = F.lit(float(rows - nn)) + share * F.lit(float(nn))
        if rows > 1:
            rank = F.when(F.col(c).isNull(), F.lit(0.0)).otherwise(smaller / F.lit(float(rows - 1)))
        else:
            rank = F.lit(0.0)
        out = out.withColumn(name, F.least(F.greatest(rank, F.lit(0.0)), F.lit(1.0)))
    return out
