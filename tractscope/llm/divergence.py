"""Source divergence audit: how far the vocabularies of sources lie apart, in exact numbers.

Within each language every source gets a share for every common word, in whole
billionths. Two sources differ by a chi-square sum over all these words. A share depends
only on how often the source uses the word, its count level. So it is enough to know, for each
two sources, how many words have which two levels. A block of words becomes a matrix with one
indicator column for each (source, level); its product with its own transpose holds these
joint tables for all pairs of sources at once. Each entry is priced with the difference of its levels.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractscope.session import materialize

#: Words are runs of ASCII letters and all characters beyond ASCII.
WORD = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UNIT = 1_000_000_000
#: Documents of a language that a word must occur in to be kept.
LEAST_DOCUMENTS = 3
#: Words of a block, sources of a tile and indicator columns multiplied at once; they bound the memory of a task.
BLOCK_WORDS = 4096
TILE_SOURCES = 32
COLUMNS = 1024
#: Word counts that a task holds before it passes them on.
HELD = 300_000


def count_words(docs: DataFrame, text_col: str, group_cols: tuple[str, str]) -> DataFrame:
    """(lang, source, term, n, docs): partial counts of words and of the documents that hold them.

    Each group also has rows with an empty term, so that one without words stays known.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter({b"": 0}), Counter()))
        size = 0

        def counted() -> pa.RecordBatch:
            rows = [(*group, term, n, docs[term]) for group, (terms, docs) in held.items() for term, n in terms.items()]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = WORD.findall(text.lower())
                terms, seen = held[lang, source]
                size -= len(terms)
                terms.update(words)
                seen.update(set(words))
                size += len(terms)
                if size > HELD:
                    yield counted()
                    held.clear()
                    size = 0
        yield counted()

    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in zip(group_cols, ("lang", "source"))],
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(count, "lang string, source string, term binary, n long, docs long")


def share(n: Column, total: Column, kept: Column) -> Column:
    """1 + floor(10^9 (n + 1) / (total + kept)), exact for any counts; 1 where no word is kept."""
    whole = F.greatest(total + kept, F.lit(1).cast("long"))
    return F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)"), whole.cast("decimal(20,0)")) + 1


def _kept_words(docs: DataFrame, text_col: str, group_cols: tuple[str, str]) -> DataFrame:
    """(lang, source, term, n, lang_n, is_first): counts of the kept words; is_first holds for one row of each (lang, term).

    All steps share the one shuffle by language and word.
    """
    own = count_words(docs, text_col, group_cols).repartition("lang", "term")
    own = own.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    word = Window.partitionBy("lang", "term")
    own = own.select("lang", "source", "term", "n", F.sum("n").over(word).alias("lang_n"), F.sum("docs").over(word).alias("lang_docs"), F.min("source").over(word).alias("first"))
    kept = own.where((F.col("lang_docs") >= LEAST_DOCUMENTS) | (F.col("term") == F.lit(b"")))
    return kept.select("lang", "source", "term", "n", "lang_n", ((F.col("source") == F.col("first")) & (F.col("term") != F.lit(b""))).alias("is_first"))


def _priced_products(cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """(lang, source, item, value): what one block of words adds to the divergence of each two sources of its tiles."""
    sources = sources.sort_values("source", ignore_index=True)
    names, absent = sources["source"], sources["absent_share"].to_numpy(np.int64)
    term, terms = pd.factorize(cells["term"])
    shares = np.tile(absent, (len(terms), 1))
    shares[term, pd.Index(names).get_indexer(cells["source"])] = cells["share"]
    # One column for each (source, level), those of a source side by side.
    levels = [np.unique(np.r_[column, a]) for column, a in zip(shares.T, absent)]
    owner, price = np.repeat(np.arange(len(names)), [len(some) for some in levels]), np.concatenate(levels)
    unseen = int(sources["block_words"].iloc[0]) - len(terms)  # words that only sources of other tiles use

    def indicators(some: slice) -> np.ndarray:
        return (shares[:, owner[some]] == price[some]).astype(np.float32)

    values = np.zeros((len(names), len(names)), np.int64)
    parts = [slice(at, min(at + COLUMNS, len(price))) for at in range(0, len(price), COLUMNS)]
    for a in parts:
        left = indicators(a).T
        for b in parts:
            joint = (left @ indicators(b)).astype(np.int64)  # whole numbers below 2^24, so exact
            joint += unseen * np.outer(price[a] == absent[owner[a]], price[b] == absent[owner[b]])
            i, j = np.nonzero(joint)
            p, q = price[a][i], price[b][j]
            np.add.at(values, (owner[a][i], owner[b][j]), joint[i, j] * ((p - q) ** 2 // q))
    # A pair of two tiles is formed here; one within a tile only where the tile meets itself.
    tile, (low, high) = sources["tile"].to_numpy(), sources[["low", "high"]].iloc[0]
    i, j = np.nonzero((tile[:, None] != tile) if low != high else ~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": sources["lang"].iloc[0], "source": names.to_numpy()[i], "item": names.to_numpy()[j], "value": values[i, j]})


def audit_sources(docs: DataFrame, top: int = 200, text_col: str = "text", group_cols: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others of its language.

    Part ``pair`` has the divergence from every other source. Part ``term`` has the ``top`` words that
    the source uses more than its language does, by what they add to its divergence from
    the whole language. Only words in at least 3 documents of the language count. Null
    texts, languages and sources count as empty. A source without words is compared all the
    same; in a language without kept words all divergences are 0.
    """
    cells = materialize(_kept_words(docs, text_col, group_cols))
    langs = cells.groupBy("lang").agg(F.count_if("is_first").alias("kept"), F.sum("n").alias("lang_total"), F.countDistinct("source").alias("groups"))
    groups = cells.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
    groups = materialize(groups.withColumn("absent_share", share(F.lit(0).cast("long"), F.col("total"), F.col("kept"))))
    used = cells.where(F.col("n") > 0).join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total"), F.col("kept")))
    used = used.withColumn("item", F.col("term").cast("string"))

    whole = share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    terms = used.select("lang", "source", "item", "share", whole.alias("whole")).where(F.col("share") > F.col("whole"))
    gap = F.col("share") - F.col("whole")
    terms = _ranked(terms.select("lang", "source", F.lit("term").alias("part"), "item", F.call_function("div", gap * gap, F.col("whole")).alias("value")))
    return terms.where(F.col("rank") <= top).unionByName(_ranked(_pairs(used, groups, cells)))


def _ranked(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def _pairs(used: DataFrame, groups: DataFrame, cells: DataFrame) -> DataFrame:
    """The divergence of each source from every other one of its language.

    Words of like frequency share blocks, as rare words have few levels and so few columns.
    Sources are dealt to tiles, and a block is multiplied for each two tiles.
    """
    band = F.length(F.bin("lang_n")).alias("band")
    words = cells.where("is_first").select("lang", band, "term")
    sizes = words.groupBy("lang", "band").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("blocks"))
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block")
    tiles = F.ceil(F.col("groups") / TILE_SOURCES)
    tile = F.pmod(F.xxhash64("source"), tiles).alias("tile")
    other = F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)).alias("other")
    key = ["lang", "band", "block", "low", "high"]
    meet = [F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")]

    parts = used.select("lang", "source", "term", "share", "groups", band).join(sizes, ["lang", "band"])
    parts = parts.select("lang", "band", block, "source", "term", "share", tile, other).select(*key[:3], *meet, "source", "term", "share")
    blocks = words.join(sizes, ["lang", "band"]).groupBy("lang", "band", block).agg(F.count("*").alias("block_words"))
    # An empty block for each language keeps its sources in the result where it has no words.
    blocks = blocks.unionByName(groups.select("lang").distinct().select("lang", F.lit(0).alias("band"), F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("block_words")))
    sources = groups.select("lang", "source", "absent_share", tile, other).join(blocks, "lang")
    sources = sources.select(*key[:3], *meet, "source", "absent_share", "tile", "block_words")
    found = parts.groupBy(*key).cogroup(sources.groupBy(*key)).applyInPandas(_priced_products, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")


#: What the audit returns for the table ``documents``.
SOURCE_AUDIT_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM (SELECT row_number() OVER () AS doc_id, lang, source, text FROM documents)
), words AS (SELECT doc_id, lang, source, unnest(words) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3),
used AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (
  SELECT lang, source, coalesce(total, 0) AS total, coalesce(v, 0) AS v, coalesce(lang_total, 0) AS lang_total
  FROM (SELECT DISTINCT lang, source FROM docs)
  LEFT JOIN (SELECT lang, source, sum(n) AS total FROM used GROUP BY ALL) USING (lang, source)
  LEFT JOIN (SELECT lang, count(*) AS v, sum(lang_n) AS lang_total FROM kept GROUP BY ALL) USING (lang)
), shares AS (
  SELECT lang, source, term, coalesce(n, 0) AS n,
         (1 + 1000000000::HUGEINT * (coalesce(n, 0) + 1) // (total + v))::HUGEINT AS p,
         (1 + 1000000000::HUGEINT * (lang_n + 1) // (lang_total + v))::HUGEINT AS q
  FROM groups JOIN kept USING (lang) LEFT JOIN used USING (lang, source, term)
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (
    SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // y.p) AS value
    FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL
  ) s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""
