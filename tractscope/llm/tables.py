"""Readers of the corpus tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, quality (1 good, 0 bad), toxic."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """vec_id, embedding, label."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")
