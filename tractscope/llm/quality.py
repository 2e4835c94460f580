"""Quality classifier: a factorisation machine over words, structure and metadata.

A document is one sparse vector: hashed words scaled to length 1, statistics of its
structure, and its recorded length. The machine adds to a linear model a weight for
each pair of features, the product of two short factor vectors. The sum over all pairs
is half the square of the summed factors less the sum of their squares, so a score
takes time in proportion to the number of features that a document has.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractscope.session import materialize

#: Most labelled documents that the machine is fitted on.
MAX_LABELLED = 8_000
WORD_BUCKETS = 1 << 10


def _statistics(words: Column, text: Column, n_chars: Column) -> Column:
    """Structure of a text: shares of character classes, repeated words and lines, lengths."""
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    lines = F.split(text, "\n")

    def share(characters: str) -> Column:
        return F.regexp_count(text, F.lit(characters)) / size

    def repeated(items: Column) -> Column:
        return 1 - F.size(F.array_distinct(items)) / F.greatest(F.size(items), F.lit(1))

    return F.array(
        share("[A-Z]"), share("[0-9]"), share("[!-/:-@\\[-`{-~]"), share("[|#$%&*]"),
        repeated(words), repeated(lines),
        F.log1p(F.size(words)), F.size(words) / size,
        F.log1p(F.greatest(F.coalesce(n_chars, F.length(text)), F.lit(0)).cast("double")),
    )


def features(docs: DataFrame, text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """(row, words, stats): ``row`` holds all columns of the document; a null text counts as empty."""
    length = F.col(length_col) if length_col else F.lit(None).cast("long")
    texts = docs.select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("text"), length.alias("length"))
    split = texts.withColumn("words", F.array_remove(F.split(F.lower("text"), r"\s+"), ""))
    return split.select("row", "words", array_to_vector(_statistics(F.col("words"), F.col("text"), F.col("length"))).alias("stats"))


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
    max_labelled: int = MAX_LABELLED, seed: int = 1, **columns: str | None,
) -> PipelineModel | None:
    """A model fitted on labelled documents (label 1 good, 0 bad); null if they lack one of the labels.

    Of more than ``max_labelled`` labels those with the smallest hash of their id are
    taken. Labels that are null or of unknown documents are left out.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("__label"))
    chosen = usable.orderBy(F.xxhash64("id"), "id", "__label").limit(max_labelled)
    # At most max_labelled rows of two numbers, so each task can hold them.
    some = docs.join(F.broadcast(chosen.withColumnRenamed("id", "__id")), F.col(id_col) == F.col("__id"))
    some = some.select(*[c for c in (id_col, columns.get("text_col", "text"), columns.get("length_col", "n_chars")) if c], "__label")
    some = materialize(features(some, **columns).select("words", "stats", F.col("row.__label").alias("label")))
    if some.agg(F.countDistinct("label")).first()[0] < 2:
        return None
    stages = [
        HashingTF(numFeatures=WORD_BUCKETS, inputCol="words", outputCol="counts"),
        Normalizer(inputCol="counts", outputCol="terms"),
        StandardScaler(withMean=True, inputCol="stats", outputCol="scaled"),
        VectorAssembler(inputCols=["terms", "scaled"], outputCol="features"),
        FMClassifier(factorSize=4, stepSize=0.1, maxIter=80, regParam=1e-4, initStd=0.01, seed=seed),
    ]
    return Pipeline(stages=stages).fit(some.repartition(4, "stats"))


def score_quality(docs: DataFrame, model: PipelineModel | None, **columns: str | None) -> DataFrame:
    """(row, score): the probability that a document is good; without a model, 0.5 for all."""
    rows = features(docs, **columns)
    if model is None:
        return rows.select("row", F.lit(0.5).alias("score"))
    return model.transform(rows).select("row", vector_to_array("probability")[1].alias("score"))
