"""Structured Streaming jobs over landed application rows.

Landed rows arrive as Parquet files in a folder and are read as a stream in
whatever order they are stored. Each job keeps its progress and state in a
checkpoint folder, so a stop and restart resumes where it left off:

- ``ingest_stream`` loads current-file rows into the raw table, each line once;
- ``tract_denial_stream`` keeps the tract mart's counters up to date;
- ``landing_stream`` counts rows, files and repeated lines per landing hour.

Repeated lines are removed with streaming de-duplication on
(source_file, line_no), whose keys live in the state store (a RocksDB store
suits large key sets). Nothing is dropped for lateness: there is no watermark,
so a reload landing weeks later still updates its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractscope import schemas as S
from tractscope.plans import ingest as I
from tractscope.plans import marts as M
from tractscope.plans import staging as ST
from tractscope.sources import tables

BATCH_COLUMN = "batch_id"


def read_application_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "lar_applications*.parquet",
    schema: T.StructType | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Landed application rows in ``folder`` (files matching ``pattern``) as a stream.

    A streaming source needs a fixed schema; by default it is read once from the
    files already there.
    """
    landed = f"{folder.rstrip('/')}/{pattern}"  # a match may be a file or a folder of files
    if schema is None:
        schema = spark.read.parquet(landed).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landed)


def current_stream_rows(stream: DataFrame, files: DataFrame) -> DataFrame:
    """Stream rows of current files, markers as NULL, each line once, with ``load_year``.

    The current-file list is a static side of a
    stream-static join.
    """
    current = I.current_files(files)
    rows = I.normalize_column_names(stream)
    for c in S.RAW_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    rows = rows.select(*S.RAW_COLUMNS).join(current, "source_file")
    rows = I.normalize_null_markers(rows, S.RAW_DATA_COLUMNS)
    return rows.dropDuplicates(["source_file", "line_no"])


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_stream(spark: SparkSession, stream: DataFrame, files: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Loads the stream's current-file rows into the raw table at ``target``, exactly once.

    Each micro-batch is written into its own partition (load_year, activity_year,
    batch_id) with dynamic partition overwrite, so a batch replayed after a
    failure replaces its own earlier output instead of adding to it. Rows that were
    loaded before a reload replaced their file are left out of the result.
    """
    rows = current_stream_rows(stream, files)

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_year", "activity_year", BATCH_COLUMN)
            .parquet(target)
        )

    _run(rows.writeStream.foreachBatch(write), checkpoint)
    return read_streamed_raw(spark, target).join(I.current_files(files), "source_file", "left_semi").select(*S.RAW_COLUMNS)


def read_streamed_raw(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType(tables.RAW_TABLE_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(schema).parquet(target).select(*S.RAW_COLUMNS)


def tract_denial_stream(spark: SparkSession, stream: DataFrame, files: DataFrame, lookup: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keeps threshold-free tract counters current as rows stream in; returns the mart.

    Rows are de-duplicated, staged and counted per file, tract and code in the state
    store. Every trigger writes the groups it changed into a folder of its own, which
    a replay overwrites. Counters only grow, so the latest state of a group is the largest
    of each of its counters. The mart adds up the files that are current now, so a file that a
    reload has replaced no longer counts, and applies the volume threshold and the rates.
    """
    staged = ST.stage_applications(current_stream_rows(stream, files), lookup, [*M.MART_INPUTS, "source_file"])
    group = ["source_file", "census_tract", "msa_md"]
    counters = staged.groupBy(*group).agg(*M.denial_counters())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")

    _run(counters.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    current = spark.read.parquet(target).join(I.current_files(files), "source_file", "left_semi")
    latest = current.groupBy(*group).agg(*[F.max(c).alias(c) for c in counters.columns if c not in group])
    return M.finish_tract_denials(M.add_counters(latest))


def landing_stream(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Rows, files, distinct and repeated lines per UTC hour of landing.

    Two streaming aggregations run over the same source: all rows per hour, and
    distinct lines per (hour, file) after streaming de-duplication. Both keep one
    row per group, so each trigger rewrites their small result tables whole.
    """
    hour = F.window("landed_at", "1 hour").start.alias("window_start")
    rows = stream.groupBy(hour).agg(F.count(F.lit(1)).alias("rows"))
    lines = stream.dropDuplicates(["source_file", "line_no"]).groupBy(
        F.window("landed_at", "1 hour").start.alias("window_start"), "source_file"
    ).agg(F.count(F.lit(1)).alias("lines"))

    def overwrite(path: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(path)
        return write

    _run(rows.writeStream.outputMode("complete").foreachBatch(overwrite(f"{target}/rows")), f"{checkpoint}/rows")
    _run(lines.writeStream.outputMode("complete").foreachBatch(overwrite(f"{target}/lines")), f"{checkpoint}/lines")
    per_hour = spark.read.parquet(f"{target}/lines").groupBy("window_start").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").cast("long").alias("distinct_lines")
    )
    out = spark.read.parquet(f"{target}/rows").join(per_hour, "window_start", "left")
    return out.select(
        "window_start",
        F.col("rows").cast("long").alias("rows"),
        F.coalesce(F.col("files"), F.lit(0)).cast("long").alias("files"),
        F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long").alias("distinct_lines"),
        (F.col("rows") - F.coalesce(F.col("distinct_lines"), F.lit(0))).cast("long").alias("repeated_rows"),
    )


# DuckDB SQL stating what the landing monitor returns over the whole table.
LANDING_MONITOR_SQL = """
SELECT date_trunc('hour', landed_at) AS window_start, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(DISTINCT (source_file, line_no)) AS distinct_lines,
       count(*) - count(DISTINCT (source_file, line_no)) AS repeated_rows
FROM lar_applications GROUP BY 1
"""
