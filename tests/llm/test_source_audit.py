"""The source audit against its SQL, over rows that the tests make up."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import folder
from tractscope.llm import divergence, queries

SCHEMA = "doc_id long, text string, lang string, source string, term string, n string, share string, tile string"


def rows_of(docs):
    """The audit of ``docs`` by Spark and by SQL."""
    documents = docs.select("doc_id", "text", "lang", "source").toPandas()
    con = duckdb.connect()
    con.register("documents", documents)
    found = divergence.audit_sources(docs).select("lang", "source", "part", "item", "value", "rank")
    return sorted(map(tuple, found.collect())), sorted(con.execute(divergence.SOURCE_AUDIT_SQL).fetchall())


def test_audit_equals_sql_for_many_sources_and_odd_rows(spark):
    r = random.Random(3)
    vocabulary = ["Ähre", "the", "THE", "日本", "x", *("w" + "abcdefghij"[k % 10] * (k // 10 + 1) for k in range(60))]
    rows = []
    for k in range(400):
        words = r.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=r.randint(0, 60))
        # More sources than one tile holds.
        rows.append((k, r.choice(" 1,\n") .join(words), r.choice(["en", "de", None]), f"s{min(r.randrange(90), 45)}", "a", "b", "c", "d"))
    rows += [(k, None, "en", None, None, None, None, None) for k in range(3)]
    rows += [(900, "alone", "fr", "only", "", "", "", ""), (901, "other words", "fr", "second", "", "", "", ""), (903, "no other source", "it", "lone", "", "", "", ""), (902, "word " * 20000, "en", "s1", "", "", "", "")]
    docs = spark.createDataFrame(rows + rows[:20], SCHEMA)
    got, want = rows_of(docs)
    assert got == want
    assert {row[4] for row in got if row[0] == "fr"} == {0}  # no word there is kept


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_audit_of_given_documents_equals_sql(spark, part):
    docs = spark.read.parquet(f"{folder(part)}/documents.parquet")
    got, want = rows_of(docs)
    assert got == want
    assert len(got) == queries.source_audit(spark, folder(part)).count()


def test_audit_of_no_documents_is_empty(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_of_any_size_give_the_same_values(spark, monkeypatch):
    docs = spark.read.parquet(f"{folder('sf0.001')}/documents.parquet").where(F.col("lang") == "fr")
    whole = sorted(map(tuple, divergence.audit_sources(docs).collect()))
    monkeypatch.setattr(divergence, "BLOCK_WORDS", 50)
    monkeypatch.setattr(divergence, "TILE_SOURCES", 3)
    assert sorted(map(tuple, divergence.audit_sources(docs).collect())) == whole
