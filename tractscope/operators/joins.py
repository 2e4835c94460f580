"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join where NULL keys match each other; the key columns appear once."""
    r = right
    for k in on:
        r = r.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in on:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else (cond & c)
    out = left.join(r, cond, how)
    return out.drop(*[f"__r_{k}" for k in on])
