"""All stages of the corpus pipeline over documents that the test makes up."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from test_corpus_operators import ODD_TEXTS, prose

#: The columns of a documents table and some whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, shard int, row string, block int, pass string, score double"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents and labels; the access tokens in the texts are made up."""
    place = str(tmp_path_factory.mktemp("corpus"))
    r = random.Random(9)
    token = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))
    texts = [f'{prose(k, 80)}\napi_token = "{token()}"\n{prose(k + 999, 30)}' if k % 4 == 0 else prose(k, 110) for k in range(240)]
    texts += texts[:60] + [" ".join(w.upper() + "!!" for w in prose(k, 60).split()) for k in range(120)] + ODD_TEXTS
    rows = [(k, t, "en", f"src{min(k % 7, 2)}", len(t or ""), "a", 1, "b", 2, "c", 0.5) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(k, int(k < 300), 0) for k in range(420)], "doc_id long, quality int, toxic int").write.parquet(f"{place}/labels.parquet")
    return place


def test_every_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, corpus)
        docs.write.parquet(f"{corpus}/{name}")
        docs = spark.read.parquet(f"{corpus}/{name}")
        seen[name] = docs
        if name != "encoding":
            assert docs.columns == before.columns
    ids = {name: [r["doc_id"] for r in rows.select("doc_id").collect()] for name, rows in seen.items()}
    assert set(range(300)) <= set(ids["quality classifier"]) and not set(range(300, 420)) & set(ids["quality classifier"])
    assert set(range(240)) <= set(ids["near duplicates"]) and not set(range(240, 300)) & set(ids["near duplicates"])
    assert sorted(ids["secrets"]) == sorted(ids["near duplicates"])
    secrets = seen["secrets"].where(F.col("doc_id") < 240)
    assert secrets.where(F.col("text").contains("[SECRET]")).count() == 60
    assert secrets.where(F.regexp_like("text", F.lit("[0-9a-f]{40}"))).count() == 0
    assert set(ids["source mix"]) == set(ids["secrets"]) and len(ids["source mix"]) > len(ids["secrets"])
    assert sorted(ids["encoding"]) == sorted(ids["source mix"])
    order = ids["source mix"]
    assert sum(a == b for a, b in zip(order, order[1:])) == 0


def test_pipeline_accepts_no_documents(spark, corpus, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
