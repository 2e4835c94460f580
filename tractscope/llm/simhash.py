"""Near-duplicate groups by SimHash, with pigeonring filtering of the candidates.

A text's fingerprint has 64 bits: bit b is set if more than half of the text's word
shingles have it set in their hash. Texts whose fingerprints differ in at most
``max_bits`` places are linked, and linked texts form groups.

Candidates come from the pigeonring principle. The bits are cut into
``max_bits + 1`` segments that lie on a ring. If two fingerprints differ in at most
``max_bits`` bits, some segment starts a chain whose first segment is equal, whose
first two segments differ in at most one bit, whose first three in at most two, and
so on round the ring. The first two conditions are an equality join: one side looks
up its two leading segments as they are and with each single bit of the second one
flipped. The longer chains are checked on the joined pairs before the whole distance
is. Only distinct fingerprints are joined, so copies never multiply the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractscope.operators.components import connected_components
from tractscope.session import materialize

BITS = 64
HASH_SEED = 42


def text_fingerprint(text: str | None, width: int = 3) -> int:
    """The unsigned SimHash of one text; 0 for a text without words.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A text of
    fewer than ``width`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - width + 1, 1)
    spans = zip(starts[:last].tolist(), ends[min(width, len(words)) - 1 :].tolist())
    digests = b"".join([xxhash.xxh64_digest(line[a:b], HASH_SEED) for a, b in spans])
    votes = np.zeros(BITS, dtype=np.int64)
    rows = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8)
    for at in range(0, last, 255):  # so many votes fit into a byte
        votes += np.unpackbits(rows[at : at + 255], axis=1).sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(votes * 2 > last).tobytes(), "big")


def fingerprint(text: str | Column, width: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit integer; null counts as empty."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, width) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return hashed(text)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(start, length) of max_bits + 1 segments that cover the 64 bits."""
    cuts = [BITS * k // (max_bits + 1) for k in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _from(bits: Column, start: int) -> Column:
    """The fingerprint turned so that bit ``start`` comes first."""
    return bits if start == 0 else F.shiftleft(bits, start).bitwiseOR(F.shiftrightunsigned(bits, BITS - start))


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) with a < b of the distinct longs in column ``fp`` that differ in at most max_bits bits."""
    if not 1 <= max_bits <= 15:
        raise ValueError("max_bits must be from 1 to 15")
    parts = _segments(max_bits)
    fp = F.col("fp")

    def keys(flips: bool) -> DataFrame:
        chains = []
        for k, (start, length) in enumerate(parts):
            second = parts[(k + 1) % len(parts)][1]
            head = F.shiftrightunsigned(_from(fp, start), BITS - length - second)
            changes = F.lit(0).cast("long")
            if flips:
                changes = F.explode(F.array(*[F.lit(v).cast("long") for v in (0, *(1 << b for b in range(second)))]))
            chains.append(fingerprints.select(fp, F.lit(k).alias("chain"), head.alias("head"), changes.alias("flip")))
        every = chains[0]
        for c in chains[1:]:
            every = every.unionByName(c)
        return every.select("fp", "chain", F.col("head").bitwiseXOR(F.col("flip")).alias("head"))

    def within_budgets(a: Column, b: Column) -> Column:
        """Every chain length l from the pair's first segment on differs in at most l - 1 bits."""
        test = None
        for k, (start, _) in enumerate(parts):
            turned, covered, ok = _from(a.bitwiseXOR(b), start), 0, F.lit(True)
            for used in range(len(parts)):
                covered += parts[(k + used) % len(parts)][1]
                ok = ok & (F.bit_count(F.shiftrightunsigned(turned, BITS - covered)) <= used)
            test = F.when(F.col("x.chain") == k, ok) if test is None else test.when(F.col("x.chain") == k, ok)
        return test

    x, y = keys(flips=True).alias("x"), keys(flips=False).alias("y")
    a, b = F.col("x.fp"), F.col("y.fp")
    same = (F.col("x.chain") == F.col("y.chain")) & (F.col("x.head") == F.col("y.head"))
    return x.join(y, same & (a < b) & within_budgets(a, b)).select(a.alias("a"), b.alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document: id, text_key, fp, component_id and group.

    ``component_id`` is the smallest id of the document's group (null if the group has
    only null ids) and ``group`` names the group by one of its fingerprints. Repeated
    rows stay; null and empty texts share the fingerprint 0. ``text_key`` is a hash of
    the text that tells rows with the same id apart.
    """
    sketch = materialize(docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_key"),
        fingerprint(F.col(text_col), width).alias("fp"),
    ))
    distinct = materialize(sketch.groupBy("fp").agg(F.min("id").alias("first_id")))
    links = materialize(linked_fingerprints(distinct.select("fp"), max_bits))
    ends = links.select(F.col("a").alias("fp")).union(links.select(F.col("b").alias("fp"))).distinct()
    linked = connected_components(ends, links, "fp", "a", "b").withColumnsRenamed({"id": "fp", "component": "group"})
    named = distinct.join(linked, "fp", "left").withColumn("group", F.coalesce("group", "fp"))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return sketch.join(named.select("fp", "group").join(smallest, "group"), "fp")


def keep_one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 3
) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest id stays.

    All columns are kept. Where a group repeats that id, one such row stays; a group
    with null ids alone keeps one row.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, width, max_bits)
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("first")
    kept = groups.groupBy("group").agg(first).select("first.id", "first.text_key")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_key"))
    match = rows["id"].eqNullSafe(kept["id"]) & (rows["text_key"] == kept["text_key"])
    return rows.join(kept, match, "left_semi").dropDuplicates(["id", "text_key"]).select("row.*")
