"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Few texts are confirmed as toxic, and a text without that mark may be toxic too. The
classifiers therefore never see a text as clean. With p the share of toxic texts among
all, the loss of clean texts is that of the unlabelled texts less p times that of the toxic ones,
were they called clean. A flexible model can push this difference below zero, which only
means that it has learnt its examples by heart; then a step backs away from that
(non-negative positive-unlabelled learning).

Features are the distinct words of a text and their first letters, since insults are
often varied at the end. Several classifiers are trained side by side, each without
another part of the unlabelled texts, and their weights are averaged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope.session import materialize

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are features of their own, marked by a star.
BEGINNINGS = (4, 5, 6, 7)
#: Most labelled texts that the classifiers learn from, and most features they weigh.
MAX_LABELLED = 10_000
MAX_FEATURES = 4_000
#: Toxic texts that a feature must occur in.
LEAST_TEXTS = 3
CLASSIFIERS = 4


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


def text_features(text: str | None) -> Counter[str]:
    """For each feature, the number of distinct words that have it; none for null and empty texts."""
    return Counter(f for word in set(WORD.findall((text or "").lower())) for f in word_features(word))


class _Weights(dict):
    """The summed weight of a word's features, remembered for words seen before."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        self[word] = total = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return total


@dataclass
class ToxicityModel:
    """Weights of features and the log-odds of a text that has none of them."""

    weights: dict[str, float]
    bias: float

    def score(self, texts: pd.Series) -> pd.Series:
        """The probability that each text is toxic."""
        known = _Weights(self.weights)
        odds = [self.bias + sum(map(known.__getitem__, set(WORD.findall((t or "").lower())))) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))), dtype="float64")


def fit_risk(row: np.ndarray, feature: np.ndarray, value: np.ndarray, toxic: np.ndarray, width: int, prior: float, steps: int = 400) -> np.ndarray:
    """Weights of ``width`` features and last the bias, by descent on the corrected risk.

    The texts are a sparse matrix of (row, feature, value); ``toxic`` marks the rows of
    confirmed toxic texts, and all others are unlabelled.
    """
    size, unlabelled = len(toxic), ~toxic
    share = np.where(toxic, 1 / max(toxic.sum(), 1), 1 / max(unlabelled.sum(), 1))
    w = np.zeros(width + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        odds = np.bincount(row, weights=value * w[feature], minlength=size) + w[-1]
        chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        as_clean = share * np.logaddexp(0, odds)  # the loss of a text that is called clean
        clean = as_clean[unlabelled].sum() - prior * as_clean[toxic].sum()
        pull = np.where(toxic, -prior, 1.0) * share * chance  # slope of the loss of clean texts
        if clean >= 0:
            pull = pull + np.where(toxic, prior, 0.0) * share * (chance - 1)
        else:
            pull = -pull
        slope = np.r_[np.bincount(feature, weights=value * pull[row], minlength=width), pull.sum()]
        slope[:-1] += 1e-4 * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """A model learnt from the labelled documents: those with label 1 are confirmed, all of them count as unlabelled text.

    Their share of label 1 is the class prior. Of more than ``max_labelled`` labels those with
    the smallest hash of their id are taken; null labels and labels of unknown documents
    are left out. Without a toxic text every score is 0, and without any other it is 1.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("id"), "id", "toxic").limit(max_labelled)
    # At most max_labelled rows of two values, so each task can hold them.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    texts = materialize(texts.select("toxic", "text", F.xxhash64("id", "text").alias("part")))
    n, toxic = texts.agg(F.count("*"), F.count_if("toxic")).first()
    if toxic in (0, n):
        return ToxicityModel({}, 500.0 if toxic else -500.0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every, some = Counter(), Counter()
            for is_toxic, text in zip(batch["toxic"], batch["text"]):
                found = text_features(text).keys()
                every.update(found)
                if is_toxic:
                    some.update(found)
            yield pd.DataFrame([(f, n, some[f]) for f, n in every.items()], columns=["feature", "n", "toxic"], dtype=object)

    counts = texts.select("toxic", "text").mapInPandas(count, "feature string, n long, toxic long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    expected = F.col("n") * toxic / n
    telling = counts.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") > 2 * expected)).orderBy(F.desc((F.col("toxic") - expected) / F.sqrt(expected)), "feature")
    names = [r[0] for r in telling.limit(MAX_FEATURES).select("feature").collect()]
    numbers = {f: k for k, f in enumerate(names)}

    @F.pandas_udf("features array<int>, counts array<int>")
    def numbered(some: pd.Series) -> pd.DataFrame:
        found = [[(numbers[f], c) for f, c in text_features(t).items() if f in numbers] for t in some]
        return pd.DataFrame({"features": [[f for f, _ in one] for one in found], "counts": [[c for _, c in one] for one in found]})

    rows = texts.select("toxic", F.pmod("part", F.lit(CLASSIFIERS)).alias("part"), numbered("text").alias("x"))
    rows = rows.select("toxic", "part", "x.*", F.explode(F.sequence(F.lit(0), F.lit(CLASSIFIERS - 1))).alias("classifier"))

    def train(some: pd.DataFrame) -> pd.DataFrame:
        # A confirmed text is an example of both kinds.
        own = some[some["part"] != some["classifier"]]
        both = pd.concat([some[some["toxic"]], own])
        marks = np.arange(len(both)) < some["toxic"].sum()
        sizes = both["features"].map(len).to_numpy(np.int64)
        flat = [np.concatenate([*both[c], np.zeros(0, np.int64)]).astype(np.int64) for c in ("features", "counts")]
        weights = fit_risk(np.repeat(np.arange(len(both)), sizes), *flat, marks, len(names), toxic / n)
        return pd.DataFrame({"feature": np.arange(len(weights)), "weight": weights})

    learnt = rows.groupBy("classifier").applyInPandas(train, "feature long, weight double")
    weights = dict(learnt.groupBy("feature").agg(F.avg("weight")).collect())
    return ToxicityModel({f: weights[k] for f, k in numbers.items()}, weights[len(names)])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """(row, score): ``row`` holds all columns of the document, ``score`` is the probability that it is toxic."""
    return docs.select(F.struct("*").alias("row"), F.pandas_udf(model.score, "double")(F.col(text_col)).alias("score"))
