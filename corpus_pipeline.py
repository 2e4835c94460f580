"""Corpus pipeline: from raw documents to token ids for training.

Five stages run one after another over all documents that the stage before kept:
documents of poor quality go, near duplicates leave one document each, secrets are
redacted, sources are mixed to target weights, and the texts are encoded. Each stage is
a function of (spark, docs, folder); its result is written as Parquet and read again as
the documents of the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope.llm import credentials, mixing, pieces, quality, queries, simhash, tables
from tractscope.session import checkpoint_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the folder's labels, doesn't reject."""
    model = quality.fit_quality(docs, tables.labels(spark, folder))
    return quality.score_quality(docs, model).where(F.col("score") >= queries.GOOD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id."""
    return simhash.keep_one_of_each_group(docs, width=queries.SIMHASH_WORDS, max_bits=queries.SIMHASH_BITS)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets replaced by a mark and n_chars brought up to date."""
    found = credentials.scan_secrets(docs, credentials.fit_on_corpus(docs))
    clean = found.select("row", credentials.redact(F.col("row.text"), F.col("secrets")).alias("text"), (F.size("secrets") > 0).alias("changed"))
    length = F.when(F.col("changed"), F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    return clean.select(F.col("row").withField("text", F.col("text")).withField("n_chars", length).alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents at least once, those of small sources again as their weights ask, in the order to train in."""
    mix = mixing.mix_sources(docs, max_repeats=queries.MAX_REPEATS)
    return mix.orderBy("pass", "block", F.xxhash64("row.doc_id", "pass")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode(docs, pieces.PieceModel.load(queries.tokenizer_path()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder, each over the written result of the one before."""
    place = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = tables.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        written = f"{place}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
