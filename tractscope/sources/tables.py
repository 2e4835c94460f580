"""Readers and writers for the stored tables: inputs, the raw table, marts."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractscope import schemas as S

log = logging.getLogger("tractscope.tables")

# Input tables, one Parquet dataset each below the input folder.
APPLICATIONS = "lar_applications"
EXTRACT_FILES = "extract_files"
CENSUS_PAYLOADS = "acs_payloads"
CENTROIDS = "tract_centroids"
METRO_LOOKUP = "metro_lookup"

METRO_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("msa_md", T.LongType()),
        T.StructField("msa_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("state_fips", T.StringType()),
        T.StructField("state_abbr", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


EXTRACT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("activity_year", T.LongType()),
        T.StructField("msa_md", T.LongType()),
        T.StructField("extract_part", T.LongType()),
        T.StructField("attempt", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("first_line", T.StringType()),
    ]
)
CENSUS_PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("state_fips", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)
CENTROIDS_SCHEMA = T.StructType(
    [
        T.StructField("usps", T.StringType()),
        T.StructField("geoid", T.StringType()),
        T.StructField("aland", T.LongType()),
        T.StructField("awater", T.LongType()),
        T.StructField("aland_sqmi", T.DoubleType()),
        T.StructField("awater_sqmi", T.DoubleType()),
        T.StructField("intptlat", T.DoubleType()),
        T.StructField("intptlong", T.DoubleType()),
    ]
)
# Declared schemas of the input tables. Reading with them skips schema discovery,
# and a column missing from some file comes back as NULL instead of failing.
INPUT_SCHEMAS = {
    APPLICATIONS: S.RAW_SCHEMA,
    EXTRACT_FILES: EXTRACT_FILES_SCHEMA,
    CENSUS_PAYLOADS: CENSUS_PAYLOADS_SCHEMA,
    CENTROIDS: CENTROIDS_SCHEMA,
    METRO_LOOKUP: METRO_LOOKUP_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scans one stored table in place; filters and column choices reach the Parquet reader."""
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_applications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, APPLICATIONS)


def read_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXTRACT_FILES)


def read_census_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CENSUS_PAYLOADS)


def read_centroid_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CENTROIDS)


def read_metro_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The metro lookup with a long code and the state id as text, leading zeros kept."""
    df = read_table(spark, folder, METRO_LOOKUP)
    return df.select(
        F.col("msa_md").cast("long").alias("msa_md"),
        F.col("msa_name").cast("string").alias("msa_name"),
        F.col("short_name").cast("string").alias("short_name"),
        F.col("state_fips").cast("string").alias("state_fips"),
        F.col("state_abbr").cast("string").alias("state_abbr"),
    )


def centroids(table: DataFrame) -> DataFrame:
    """Tract centroids as (census_tract text, lat, lon), one row per input row.

    The id stays text, so ids of states whose code starts with 0 keep their zero.
    """
    return table.select(
        F.col("geoid").cast("string").alias("census_tract"),
        F.col("intptlat").cast("double").alias("lat"),
        F.col("intptlong").cast("double").alias("lon"),
    )


def read_centroids_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a tab-separated gazetteer file: header names are trimmed, the id stays text."""
    raw = spark.read.csv(path, sep="\t", header=True, inferSchema=False)
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    return raw.select(
        F.col("GEOID").alias("census_tract"),
        F.col("INTPTLAT").cast("double").alias("lat"),
        F.col("INTPTLONG").cast("double").alias("lon"),
    )


def stored_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in a folder of any store that Spark reads; none if there is no such folder."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(root)) if fs.exists(root) else []


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """The versions of a stored table, and whether each was written to its end (Spark leaves _SUCCESS last)."""
    names = [n for n in stored_names(spark, path) if re.fullmatch("v[0-9]+", n)]
    return {int(n[1:]): "_SUCCESS" in stored_names(spark, f"{path}/{n}") for n in names}


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replaces a whole stored table with the rows of ``df`` and returns it as ``read_stored`` does.

    Every write gets a folder of its own below ``path``, and counts once it is complete. So a
    write that stops midway leaves the old rows in place, and ``df`` may read the table that it
    replaces. Folders of older versions stay until someone removes them.
    """
    spark = df.sparkSession
    target = f"{path}/v{max(_versions(spark, path), default=0) + 1}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    log.info("stored %s", target)
    return spark.read.parquet(target)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a table that ``replace_table`` stored."""
    complete = [n for n, done in _versions(spark, path).items() if done]
    if not complete:
        raise FileNotFoundError(f"no complete table in {path}")
    return spark.read.parquet(f"{path}/v{max(complete)}")


def read_external_parquet(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Queries Parquet in place with its embedded schema.

    With ``name`` the files are also registered as an external table of that
    name; dropping the table later leaves the files where they are.
    """
    if name:
        spark.catalog.createTable(name, path=path, source="parquet")
        return spark.table(name)
    return spark.read.parquet(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Exposes a step by name for SQL users without storing it."""
    df.createOrReplaceTempView(name)
    return df


RAW_TABLE_SCHEMA = T.StructType(S.RAW_SCHEMA.fields + [T.StructField("load_year", T.StringType())])


def read_raw_applications(spark: SparkSession, path: str, with_load_year: bool = False) -> DataFrame:
    """Reads the raw application table with its explicit schema, so the year stays text."""
    df = spark.read.schema(RAW_TABLE_SCHEMA).parquet(path)
    return df.select(*S.RAW_COLUMNS, *(["load_year"] if with_load_year else []))


def write_string_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Writes Parquet with every data column forced to string.

    A column that is NULL in every row of one year then still has the same type
    as in the other years, instead of coming back as an untyped column.
    """
    cols = [
        F.col(c).cast("string").alias(c) if c not in ("line_no", "landed_at") else F.col(c)
        for c in df.columns
    ]
    w = df.select(*cols).write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


# DuckDB SQL stating what ``centroids`` returns for the centroid table.
READ_CENTROIDS_SQL = """
SELECT CAST(geoid AS VARCHAR) AS census_tract, CAST(intptlat AS DOUBLE) AS lat, CAST(intptlong AS DOUBLE) AS lon
FROM tract_centroids
"""
