"""Toxicity scores: held-out labels, odd rows, and the corrected risk on made-up points."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import folder
from tractscope.llm import queries, toxicity

SCHEMA = "doc_id long, text string, toxic string, label string, score string, id string"


def test_held_out_labels(spark):
    place = folder("sf0.1")
    found = queries.document_toxicity(spark, place).join(spark.read.parquet(f"{place}/labels.parquet"), "doc_id")
    rows = found.where("held_out").select("toxic", "score", "predicted").toPandas()
    toxic, clean = rows[rows["toxic"] == 1], rows[rows["toxic"] == 0]
    assert toxic["predicted"].mean() > 0.9
    assert clean["predicted"].mean() < 0.01
    assert np.mean(toxic["score"].to_numpy()[:, None] > clean["score"].to_numpy()[None]) > 0.95


def test_unlabelled_texts_may_be_toxic():
    """Half of the unlabelled texts are toxic; a plain classifier would give them a chance of a third."""
    random = np.random.default_rng(0)
    confirmed, hidden, clean = 20_000, 20_000, 20_000
    has = np.r_[random.random(confirmed + hidden) < 0.95, random.random(clean) < 0.05]
    marks = np.arange(len(has)) < confirmed
    w = toxicity.fit_risk(np.nonzero(has)[0], np.zeros(has.sum(), int), np.ones(has.sum()), marks, 1, prior=0.5)
    with_word, without = 1 / (1 + np.exp(-w.sum())), 1 / (1 + np.exp(-w[1]))
    assert with_word == pytest.approx(0.95, abs=0.03)
    assert without == pytest.approx(0.05, abs=0.03)


def test_odd_documents_and_labels(spark):
    texts = [None, "", " \n", "word " * 30000, "a", *(f"you horrid{c} thing" for c in "abcdef"), *(f"a fine day {c}" for c in "abcdef" * 3)]
    docs = spark.createDataFrame([(k, t, "x", "y", "z", None) for k, t in enumerate(texts)], SCHEMA)
    docs = docs.union(docs.limit(3))
    labels = spark.createDataFrame([(k, int(5 <= k < 11)) for k in range(len(texts))] + [(3, None), (999, 1), (None, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model).select("row.*", F.col("score").alias("chance"))
    assert scored.count() == len(texts) + 3
    assert {r["doc_id"] for r in scored.where("chance >= 0.5").collect()} == set(range(5, 11))
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    for given, score in ((labels.limit(0), 0), (labels.where("toxic = 0"), 0), (labels.where("toxic = 1"), 1)):
        same = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, given)).select("score").distinct().collect()
        assert [round(r[0], 6) for r in same] == [score]
