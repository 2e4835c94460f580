"""Personal data found by candidate generators and selected by boosted trees.

Generators propose spans of each kind, and may propose overlapping ones. Spans of the
base kinds that pass their kind's check (digit counts, the Luhn sum of card numbers, the
range of address parts) are always reported. Boosted trees judge the others by format
and context: failed checks, and the looser kinds that have none, such as phone numbers
without a country code, and card numbers that stand beside other digits. They learn from the spans of the corpus which look the checked
ones have. A span is added if its score reaches its threshold, the lowest score at which
the spans of a held-out half passed their check often enough.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractscope.llm.trees import Tree, as_column, evaluate, read_trees
from tractscope.session import materialize

LOCAL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
EMAIL_AT_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + LOCAL)
EMAIL_ANYWHERE = re.compile(LOCAL)
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![0-9+.])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9])")
SPELT_EMAIL = re.compile(r"\b[A-Za-z0-9_%+-]{1,64} ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]{1,63} ?[(\[](?:dot|DOT)[)\]] ?[A-Za-z]{2,10}\b")

#: In the order in which spans are reported; the first four have a check.
KINDS = ("email", "ip", "card", "phone", "local_phone", "spelt_email", "joined_card")
CHECKED = 4
#: The checked kind that a looser kind is judged as.
STANDS_FOR = {4: 3, 5: 0, 6: 2}
#: Fewest digits of a group within a card number.
CARD_GROUP = 3
#: Score from which on a card number within a longer run is added. It has passed the check sum, as a tenth of all
#: numbers do by chance; where twice as many pass, it is more likely a card number than not.
JOINED_SCORE = 0.2
#: Words near a span that announce personal data.
ANNOUNCING = re.compile(r"(?i)\b(?:tel|telephone|phone|mobile|call|fax|e-?mail|contact|card|visa|account|address|ip|host|client)\b")
ANY_SIGN = re.compile(r"[0-9@\[(]")
CONTEXT = 30
#: The share of accepted spans that must have passed their check.
PRECISION = 0.99


def luhn(digits: str) -> bool:
    """Whether the digits pass the check sum of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def joined_cards(run: str) -> Iterator[tuple[int, int]]:
    """Card numbers that pass their check within a longer run of digits, from separator to separator."""
    groups = [m.span() for m in re.finditer("[0-9]+", run)]
    for k, (start, _) in enumerate(groups):
        digits = ""
        for a, b in groups[k:]:
            if not CARD_GROUP <= b - a <= 19 - len(digits):
                break
            digits += run[a:b]
            if len(digits) >= 13 and (k > 0 or b < len(run)) and luhn(digits):
                yield start, b


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses that don't overlap, in time linear in the text."""
    at = 0
    # Behind an address the next one may begin within the same run of characters.
    while found := EMAIL_ANYWHERE.match(text, at) or EMAIL_AT_START.search(text, at):
        yield found.span()
        at = found.end()


def propose(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """Candidates (kind number, start, end, passed its check), by kind and start."""
    if not ANY_SIGN.search(text):
        return
    if "@" in text:
        yield from ((0, a, b, True) for a, b in emails(text))
    for m in IP.finditer(text):
        yield 1, *m.span(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))
    joined = []
    for m in CARD.finditer(text):
        size = m.end() - m.start()
        if size >= 12:  # shorter runs are plain numbers
            digits = m[0].replace(" ", "").replace("-", "")
            passed = 13 <= len(digits) <= 19 and luhn(digits)
            yield 2, *m.span(), passed
            if not passed and len(digits) > 13:
                joined += [(6, m.start() + a, m.start() + b, False) for a, b in joined_cards(m[0])]
    if "+" in text:
        for m in PHONE.finditer(text):
            yield 3, *m.span(), 9 <= sum(c.isdigit() for c in m[0]) <= 15
    yield from ((4, *m.span(), False) for m in LOCAL_PHONE.finditer(text))
    if "(at)" in text.lower() or "[at]" in text.lower():
        yield from ((5, *m.span(), False) for m in SPELT_EMAIL.finditer(text))
    yield from joined


def describe(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format and context features of a candidate."""
    value, left, right = text[start : min(end, start + 200)], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    digits = sum(c.isdigit() for c in value)
    return [
        # The looser kinds are judged as the checked kind that they stand for.
        *[float(k == STANDS_FOR.get(kind, kind)) for k in range(CHECKED)],
        float(end - start), float(digits), float(len(set(value))), float(sum(c in " -.()" for c in value)),
        float(left[-1:].isalnum()), float(right[:1].isalnum()), float(left[-1:] in "=#/_$.,+-" and left != ""),
        float(sum(c.isdigit() for c in left + right)), float(ANNOUNCING.search(left + " " + right) is not None),
    ]


def likelihood(sums: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1 for sums of the trees."""
    return 1 / (1 + np.exp(-2 * sums))


@dataclass
class SpanModel:
    """Boosted trees and, for each kind that has a check, the score from which on spans are added."""

    trees: list[tuple[float, Tree]]
    thresholds: tuple[float, ...] = (np.inf,) * CHECKED

    def scores(self, features: list[list[float]]) -> np.ndarray:
        return likelihood(evaluate(self.trees, np.array(features, dtype=float)))

    def select(self, text: str | None) -> list[dict]:
        """The reported spans of a text, by kind and start."""
        found = list(propose(text)) if text else []
        if not found:
            return []
        sure = sorted((a, b) for _, a, b, passed in found if passed)
        covers = [a for a, _ in sure], np.maximum.accumulate([b for _, b in sure] or [0]).tolist()
        # What overlaps a span that passed its check is a part or another reading of it.
        found = [f for f in found if f[3] or not (k := bisect_left(covers[0], f[2])) or covers[1][k - 1] <= f[1]]
        if not found:
            return []
        scores = self.scores([describe(text, *f[:3]) for f in found])
        return [
            {"kind": KINDS[kind], "start": a, "end": b, "checked": passed, "score": float(score)}
            for (kind, a, b, passed), score in zip(found, scores)
            if passed or score >= (JOINED_SCORE if kind == 6 else self.thresholds[STANDS_FOR.get(kind, kind)])
        ]


def threshold(scores: np.ndarray, passed: np.ndarray, precision: float = PRECISION, weights: np.ndarray | float = 1.0) -> float:
    """The lowest score from which on at least ``precision`` of the spans passed; infinite if there is none."""
    order = np.argsort(-scores, kind="stable")
    last = np.append(np.diff(scores[order]) != 0, True)[: len(order)]  # equal scores stand or fall together
    weights = np.broadcast_to(weights, scores.shape)[order]
    good = np.cumsum(weights * passed[order]) >= precision * np.cumsum(weights)
    return float(scores[order][good & last].min(initial=np.inf))


def halve(examples: DataFrame) -> DataFrame:
    """Adds ``held``, drawn by a hash; the rows of a kind and label that would all fall into one half come in both."""
    examples = examples.withColumn("drawn", F.xxhash64("features") % 2 == 0)
    groups = examples.groupBy("kind", "label").agg((F.min("drawn") == F.max("drawn")).alias("alone"))  # two rows a kind at most
    halves = F.when(F.col("alone"), F.array(F.lit(False), F.lit(True))).otherwise(F.array("drawn"))
    return examples.join(F.broadcast(groups), ["kind", "label"]).withColumn("held", F.explode(halves)).drop("drawn", "alone")


def fit_spans(docs: DataFrame, text_col: str = "text", seed: int = 1) -> SpanModel:
    """Fits the trees on spans of the corpus whose kind has a check, and the thresholds on the other half.

    Every span counts; those of equal features are one row with their number as weight. Without
    both passed and failed spans there is nothing to learn, and only spans that passed a check are reported.
    """

    @F.pandas_udf("array<struct<features array<double>, kind int, label double>>")
    def examples(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [
            {"features": describe(t, k, a, b), "kind": k, "label": float(ok)} for k, a, b, ok in (propose(t) if t else ()) if k < CHECKED
        ])

    found = docs.select(F.explode(examples(F.col(text_col))).alias("s")).select("s.*")
    found = halve(materialize(found.groupBy("features", "kind", "label").agg(F.count("*").cast("double").alias("weight"))))
    held = found.where("held")
    if held.select("label").distinct().count() < 2:  # then the other half lacks it too
        return SpanModel([(1.0, 0.0)])
    trees = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=seed, weightCol="weight").fit(
        found.where("not held").select(array_to_vector("features").alias("features"), "label", "weight")
    )
    model = SpanModel(read_trees(trees))
    # The few trees tell few sums apart, however many spans there are.
    sums = held.groupBy("kind", as_column(model.trees, F.col("features")).alias("sum")).agg(
        F.sum("weight").alias("weight"), (F.sum(F.col("weight") * F.col("label")) / F.sum("weight")).alias("passed")
    ).toPandas()
    of_kind = [sums[sums["kind"] == k] for k in range(CHECKED)]
    model.thresholds = tuple(threshold(likelihood(s["sum"].to_numpy()), s["passed"].to_numpy(), weights=s["weight"].to_numpy()) for s in of_kind)
    return model


def find_spans(text: str | Column, model: SpanModel) -> Column:
    """An array of spans (kind, start, end, checked, score) by kind and start; code points, end exclusive.

    Null and empty texts have none.
    """

    @F.pandas_udf("array<struct<kind string, start int, end int, checked boolean, score double>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(model.select)

    return spans(text)


def redact(text: str | None, spans: list[dict], mark: str = "[{}]") -> str | None:
    """The text with its spans replaced by the name of their kind; of overlapping spans the first gives the name."""
    if not text:
        return text
    parts, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            parts += [text[at : s["start"]], mark.format(s["kind"].upper())]
        at = max(at, s["end"])
    return "".join(parts) + text[at:]
