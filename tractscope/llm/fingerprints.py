"""Document fingerprints as threshold-scaled sketches.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Whether a
hash is kept depends on nothing else, so the sketches of two texts of very unequal
length hold the same choice of their common shingles. That makes estimates of
containment and resemblance unbiased, and the sketch of a union is the union of sketches.

Where a short text has no hash below it, its smallest hash is kept, so that only a
text without words has an empty sketch. Everything here is a Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One hash in so many is kept.
SCALE = 4


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: str | Column, width: int = SHINGLE_WORDS) -> Column:
    """The hashes of all runs of ``width`` words, split at white space and in lower case.

    A shorter text is one shingle; null and empty texts have none.
    """

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        every = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))
        return F.when(F.size(words) > 0, every).otherwise(F.array().cast("array<long>"))

    return with_value(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""), hashes)


def _limit(scale: int) -> int:
    """The hash below which a sketch keeps all."""
    return -(1 << 63) + (1 << 64) // scale


def _scaled(hashes: Column, scale: int) -> Column:
    """The hashes among the lowest 1/scale of all, or else the smallest one."""
    limit = _limit(scale)
    smallest = F.array_compact(F.array(F.array_min(hashes)))
    return with_value(F.filter(hashes, lambda h: h < limit), lambda kept: F.when(F.size(kept) > 0, kept).otherwise(smallest))


def sketch(text: str | Column, width: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    """The sorted distinct shingle hashes among the lowest 1/scale of all, or else the smallest one of the text."""
    return F.array_sort(F.array_distinct(with_value(shingle_hashes(text, width), lambda hashes: _scaled(hashes, scale))))


def as_text(hashes: Column) -> Column:
    """A sketch as text: 16 hex digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def resemblance(a: Column, b: Column) -> Column:
    """The estimated share of common shingles among all of two texts, 0 to 1; 1 for two empty sketches."""
    common = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - common
    return F.when(every == 0, 1.0).otherwise(common / every)


def containment(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The estimated share of a's shingles that b has, 0 to 1; 1 for an empty a.

    A short text may have no hash below the limit, only the smallest one in its place. The sketch of
    a longer text leaves that hash out even where it holds the text, so the answer is null
    (unknown) unless b has that hash.
    """
    common = F.size(F.array_intersect(a, b))
    unknown = (common == 0) & (F.get(a, F.lit(0)) >= _limit(scale))
    return F.when(F.size(a) == 0, 1.0).when(~unknown, common / F.size(a))


def merge(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The sketch of two texts taken together, from their sketches."""
    return F.array_sort(with_value(F.array_union(a, b), lambda hashes: _scaled(hashes, scale)))
