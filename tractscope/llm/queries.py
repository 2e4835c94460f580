"""The corpus operators applied to the tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope.llm import clusters, credentials, curve_shards, divergence, licences, mixing, neighbours, personal_data, pieces, quality, simhash, tables, toxicity

SHARDS = 16
#: Shingle length and largest bit distance of near-duplicate fingerprints.
SIMHASH_WORDS, SIMHASH_BITS = 3, 3
#: Probability from which on a document counts as good.
GOOD = 0.3
#: Probability from which on a document counts as toxic.
TOXIC = 0.5
#: Most passes over any source in a mix.
MAX_REPEATS = 1.5


def tokenizer_path(name: str = "piece_bpe_32k.model") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them restores the text."""
    return pieces.encode(tables.documents(spark, folder), pieces.PieceModel.load(tokenizer_path()))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document.

    The base phrases are the first three templates; ``base_labels`` and the places count
    them alone, ``labels`` and ``score`` (the best match) cover all templates.
    """
    found = licences.scan_licences(tables.documents(spark, folder))
    base = found.withColumn("base", F.filter("matches", lambda m: m["template"] < 3))
    return base.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        licences.joined_labels(F.col("base")).alias("base_labels"), licences.joined_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document; a fifth of the ids is held out from fitting."""
    docs = tables.documents(spark, folder).select("doc_id", "text", "n_chars")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality.fit_quality(docs, tables.labels(spark, folder).where(~held_out))
    scored = quality.score_quality(docs, model).select(F.col("row.doc_id").alias("doc_id"), "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row count along a curve over source, language and size."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    rows = tables.documents(spark, folder).select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "source", "lang")
    bits = 5
    rows = curve_shards.with_name_steps(rows, {"source_step": "source", "lang_step": "lang"}, bits)
    dimensions = [F.col("source_step"), F.col("lang_step"), curve_shards.size_step(F.col("size"), bits)]
    cut = curve_shards.cut_into_shards(rows, dimensions, SHARDS, bits)
    return cut.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve", "source", "lang")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(tables.documents(spark, folder), width=SIMHASH_WORDS, max_bits=SIMHASH_BITS)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix in which no source is read more than 1.5 times, with their pass and block."""
    docs = tables.documents(spark, folder).select("doc_id", "source", "text")
    return mixing.mix_sources(docs, max_repeats=MAX_REPEATS).select("row.doc_id", "row.source", "tokens", "pass", "block")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document as spans with scores, and how many candidates were judged."""
    docs = tables.documents(spark, folder).select("doc_id", "text", "source")
    found = credentials.scan_secrets(docs, credentials.fit_on_corpus(docs))
    return found.select("row.doc_id", "n_candidates", F.size("secrets").alias("n_secrets"), "secrets")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the checked spans, and all reported spans."""
    docs = tables.documents(spark, folder).select("doc_id", "text")
    found = docs.select("doc_id", personal_data.find_spans("text", personal_data.fit_spans(docs)).alias("found"))
    found = found.withColumn("base", F.filter("found", lambda s: s["checked"]))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS[: personal_data.CHECKED]), F.sha2(joined("base"), 256).alias("base_sha256"), joined("found").alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest rows of every fiftieth vector, by cosine."""
    return neighbours.nearest(tables.embeddings(spark, folder), F.col("vec_id") % 50 == 0, k=5)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source lie from those of the other sources and of its whole language."""
    return divergence.audit_sources(tables.documents(spark, folder))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors in 16 clusters after three rounds, with their distances and the clusters' inertia."""
    return clusters.cluster(tables.embeddings(spark, folder), k=16, rounds=3, width=64, scale=64, seed=1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of every document; a fifth of the ids is held out from fitting."""
    docs = tables.documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, tables.labels(spark, folder).where(~held_out))
    scored = toxicity.score_toxicity(docs, model).select(F.col("row.doc_id").alias("doc_id"), "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
