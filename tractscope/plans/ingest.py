"""Application ingestion: validate landed extract files and load their rows.

An extract is one (activity_year, msa_md, extract_part) request. Each download
attempt lands one file; failed attempts hold an error page or nothing, and a
later reload can land the same lines again under a new name. The *current* file
of an extract is its valid file with the highest attempt, and only current
files are loaded, each line once.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractscope import schemas as S
from tractscope.session import compiled_methods, materialize, partitions_unsorted
from tractscope.sources import tables

log = logging.getLogger("tractscope.ingest")


class ExtractValidationError(RuntimeError):
    """Raised when some extract has no valid file; nothing is written then."""


def file_problem(token: str = S.HEADER_TOKEN) -> Column:
    """Why a file cannot be loaded: 'absent', 'empty' or 'bad header'; NULL for a valid one."""
    return (
        F.when(F.col("landed_at").isNull() | F.col("size_bytes").isNull(), F.lit("absent"))
        .when(F.col("size_bytes") <= 0, F.lit("empty"))
        .when(F.col("first_line").isNull() | ~F.col("first_line").contains(token), F.lit("bad header"))
    )


def validate_extracts(files: DataFrame, token: str = S.HEADER_TOKEN) -> DataFrame:
    """One row per extract file with its verdict and whether it is its extract's current file.

    problem: 'absent' (never landed or no size), 'empty' (zero bytes), 'bad header'
    (first line missing or without the header token, as for a saved error page),
    else NULL. The file list is small, so the per-extract window is cheap.
    """
    checked = files.withColumn("problem", file_problem(token)).withColumn("is_valid", F.col("problem").isNull())
    per_extract = Window.partitionBy(*S.EXTRACT_KEY)
    best = F.max(F.when(F.col("is_valid"), F.col("attempt"))).over(per_extract)
    checked = checked.withColumn("_best", best)
    return checked.select(
        "file_name",
        F.col("activity_year").cast("long").alias("activity_year"),
        F.col("msa_md").cast("long").alias("msa_md"),
        F.col("extract_part").cast("long").alias("extract_part"),
        F.col("attempt").cast("long").alias("attempt"),
        "is_valid",
        "problem",
        F.coalesce(F.col("is_valid") & (F.col("attempt") == F.col("_best")), F.lit(False)).alias("is_current"),
        F.col("_best").isNotNull().alias("extract_ok"),
    )


def current_files(files: DataFrame) -> DataFrame:
    """Current files as ``source_file``, with ``load_year``, the year their extract requested."""
    return validate_extracts(files).where(F.col("is_current")).select(
        F.col("file_name").alias("source_file"), F.col("activity_year").cast("string").alias("load_year")
    )


def normalize_null_markers(df: DataFrame, columns: list[str] | None = None, markers: tuple[str, ...] = S.NULL_MARKERS) -> DataFrame:
    """Cells exactly equal to a marker become NULL; every other value is untouched.

    ``columns`` defaults to every string column. No trimming or case change, so
    'Exempt', ' NA' or 'N/A' stay as text. Applying it twice equals applying it once.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = set(columns)
    marker_list = ", ".join("'" + m.replace("'", "''") + "'" for m in markers)
    exprs = [
        f"CASE WHEN `{c}` IN ({marker_list}) THEN CAST(NULL AS STRING) ELSE `{c}` END AS `{c}`" if c in targets else f"`{c}`"
        for c in df.columns
    ]
    return df.selectExpr(*exprs)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trims header names and writes '-' as '_'; two names that collide are an error."""
    names = [c.strip().replace("-", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalizing: {names}")
    return df.toDF(*names)


def current_rows(raw: DataFrame, files: DataFrame, with_load_year: bool = False) -> DataFrame:
    """Landed rows of current files, markers as NULL, repeated lines still present.

    The current-file list has one row per extract, so it is broadcast after a
    size check; the rows never shuffle on the file name, which could put a file
    holding a third of all rows into one task. ``with_load_year`` adds the year
    the row's extract was requested for, which a year reload replaces.
    """
    raw = normalize_column_names(raw)
    for c in S.RAW_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    current = current_files(files)
    if with_load_year:
        rows = raw.select(*S.RAW_COLUMNS).join(current, "source_file")
        rows = rows.select(*S.RAW_COLUMNS, "load_year")
    else:
        rows = raw.select(*S.RAW_COLUMNS).join(current.select("source_file"), "source_file", "left_semi")
    return normalize_null_markers(rows, S.RAW_DATA_COLUMNS)


def repeated_files(rows: DataFrame) -> DataFrame:
    """``source_file`` of every file in which some line comes more than once.

    Sixty-four neighbouring line numbers are the bits of one number, and a group with more rows
    than bits repeats a line. So hardly more than a row for each 64 lines is kept and shuffled.
    """
    groups = rows.groupBy("source_file", F.shiftright("line_no", 6).alias("block")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_count(F.expr("bit_or(shiftleft(1L, CAST(line_no & 63 AS INT)))")).alias("lines")
    )
    return groups.where(F.col("rows") > F.coalesce("lines", F.lit(0))).select("source_file").distinct()


def deduplicate_lines(rows: DataFrame) -> DataFrame:
    """Keeps each (source_file, line_no) once.

    Landed rows with equal (source_file, line_no) are exact copies of one line,
    so removing equal rows removes the repeats. Only files that repeat a line need
    that. The rows of all others pass as they are, neither shuffled nor held in memory.
    ``distinct`` groups on the projected columns with a hash aggregate and combines copies
    inside each task before the shuffle; ``dropDuplicates`` on the two keys would have to
    pick a value per text column, which Spark can only do with a sort.
    """
    repeated = materialize(repeated_files(rows))  # written, so that its size tells Spark to broadcast it
    once = rows.join(repeated, "source_file", "left_anti").select(*rows.columns)
    return once.union(rows.join(repeated, "source_file", "left_semi").select(*rows.columns).distinct())


def ingested_rows(raw: DataFrame, files: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The rows the raw application table holds after ingestion, in table column order.

    ``columns`` limits the result to those columns; the line key is kept through
    the de-duplication, so only the named columns are read from the files.
    """
    rows = current_rows(raw, files)
    if columns is None:
        return deduplicate_lines(rows).select(*S.RAW_COLUMNS)
    keep = list(dict.fromkeys([*columns, "source_file", "line_no"]))
    return deduplicate_lines(rows.select(*keep)).select(*columns)


def extract_row_counts(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Data rows per extract file (0 when none) plus a '*TOTAL*' row over current files.

    Counts distinct line numbers, so a file loaded twice counts each line once;
    header-only, empty, error and absent files give 0.
    """
    per_file = raw.groupBy("source_file").agg(F.countDistinct("line_no").alias("data_rows"))
    checked = validate_extracts(files).select("file_name", "is_current")
    counted = checked.join(per_file.withColumnRenamed("source_file", "file_name"), "file_name", "left").select(
        "file_name", F.coalesce(F.col("data_rows"), F.lit(0)).cast("long").alias("data_rows"), "is_current"
    )
    total = counted.where(F.col("is_current")).agg(F.coalesce(F.sum("data_rows"), F.lit(0)).cast("long").alias("data_rows"))
    total = total.select(F.lit("*TOTAL*").alias("file_name"), "data_rows", F.lit(None).cast("boolean").alias("is_current"))
    return counted.unionByName(total)


@dataclass
class IngestReport:
    """What one ingestion run wrote: the raw table, and a table with each file's verdict and rows."""

    path: str
    files_path: str
    total_rows: int
    invalid_files: int


def report_files(spark, target: str, files: DataFrame) -> IngestReport:
    """Writes a row per extract file beside the raw table: its verdict and the rows loaded from it.

    Reads only the file-name column of the table just written, which holds each line
    once. Every report gets a folder of its own, so those of earlier loads stay.
    """
    written = tables.read_raw_applications(spark, target).groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    verdicts = validate_extracts(files).join(written.withColumnRenamed("source_file", "file_name"), "file_name", "left")
    path = f"{target.rstrip('/')}_files/{uuid.uuid4().hex}"
    verdicts.withColumn("data_rows", F.coalesce("n", F.lit(0)).cast("long")).drop("n").write.parquet(path)
    total = spark.read.parquet(path).agg(F.sum(F.when(F.col("is_current"), F.col("data_rows"))).alias("n"), F.count_if(~F.col("is_valid")).alias("bad")).first()
    return IngestReport(target, path, total.n or 0, total.bad)


def check_extracts(files: DataFrame, shown: int = 20) -> None:
    """Fails when an extract has no valid file; the message names up to ``shown`` of them."""
    missing = validate_extracts(files).where(~F.col("extract_ok")).select(*S.EXTRACT_KEY).distinct().limit(shown).collect()
    if missing:
        raise ExtractValidationError(f"extracts without a valid file (at most {shown} are named): {[tuple(r) for r in missing]}")


def ingest_applications(raw: DataFrame, files: DataFrame, target: str, years: list[str] | None = None) -> IngestReport:
    """Validates the extracts and loads current-file rows into the raw table at ``target``.

    The table is Parquet laid out as ``load_year=<requested year>/activity_year=<cell>``:
    partitioned by activity_year, and grouped by the year the extract was
    requested for, which is what a reload replaces (a row's own year cell may be
    missing). The whole table is replaced; with ``years``, only the partitions
    written are. Every data column is stored as text. Fails, writing nothing, when
    an extract has no valid file.
    """
    check_extracts(files)
    rows = current_rows(raw, files, with_load_year=True)
    if years is not None:
        rows = rows.where(F.col("load_year").isin(*[str(y) for y in years]))
    return store_applications(deduplicate_lines(rows), files, target, replace_all=years is None)


def store_applications(rows: DataFrame, files: DataFrame, target: str, replace_all: bool = True) -> IngestReport:
    """Writes rows with their ``load_year`` as the raw table and reports every file; lineage they lack is NULL."""
    lineage = {"line_no": "long", "landed_at": "timestamp"}
    rows = rows.withColumns({c: F.lit(None).cast(t) for c, t in lineage.items() if c not in rows.columns})
    with partitions_unsorted(rows.sparkSession), compiled_methods(rows.sparkSession):
        (
            rows.select(*[F.col(c).cast("string").alias(c) if c in S.RAW_DATA_COLUMNS else F.col(c) for c in S.RAW_COLUMNS], "load_year")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
            .partitionBy("load_year", "activity_year")
            .parquet(target)
        )
    report = report_files(rows.sparkSession, target, files)
    log.info("loaded %d rows into %s; %d invalid files, listed in %s", report.total_rows, target, report.invalid_files, report.files_path)
    return report


def reload_application_year(raw: DataFrame, files: DataFrame, target: str, year: str) -> DataFrame:
    """Replaces the rows of one requested year in the raw table; other years stay untouched.

    The year's folder ``load_year=<year>`` is overwritten as a whole, even when
    the year now has no rows, and columns are written by name. Reloading twice
    equals reloading once. Returns the whole table read back with its explicit
    schema, so the year stays text.
    """
    check_extracts(files)
    year = str(year)
    rows = deduplicate_lines(current_rows(raw, files, with_load_year=True).where(F.col("load_year") == F.lit(year)))
    with partitions_unsorted(rows.sparkSession), compiled_methods(rows.sparkSession):
        (
            rows.select(*[F.col(c).cast("string").alias(c) if c in S.RAW_DATA_COLUMNS else F.col(c) for c in S.RAW_COLUMNS])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("activity_year")
            .parquet(f"{target.rstrip('/')}/load_year={year}")
        )
    return tables.read_raw_applications(raw.sparkSession, target)


def header_signatures(files: DataFrame) -> DataFrame:
    """One row per distinct header line among valid files, with its column names and spread."""
    valid = validate_extracts(files).where(F.col("is_valid")).select("file_name", "activity_year")
    lines = files.select("file_name", "first_line").join(valid, "file_name")
    names = F.transform(F.split(F.col("first_line"), ","), lambda x: F.regexp_replace(x, '^"|"$', ""))
    grouped = lines.groupBy("first_line").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sort_array(F.collect_set("activity_year")).alias("years"),
    )
    return grouped.select(
        "first_line",
        names.alias("columns"),
        F.sort_array(F.transform(names, lambda x: F.regexp_replace(x, "-", "_"))).alias("normalized_columns"),
        F.size(names).alias("column_count"),
        F.col("file_count").cast("long"),
        "years",
    )


def duplicate_extract_loads(raw: DataFrame) -> DataFrame:
    """Files in which some line was loaded more than once, with the size of the surplus."""
    per_line = raw.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    per_file = per_line.groupBy("source_file").agg(
        F.sum("_copies").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.max("_copies").cast("long").alias("max_copies"),
    )
    return per_file.where(F.col("max_copies") > 1).select(
        "source_file", "total_rows", "distinct_lines",
        (F.col("total_rows") - F.col("distinct_lines")).alias("extra_rows"), "max_copies",
    )


def extract_reconciliation(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per requested extract: attempts, valid attempts, the current file and surplus raw rows."""
    checked = validate_extracts(files)
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_raw"), F.countDistinct("line_no").alias("_lines")
    ).withColumnRenamed("source_file", "file_name")
    joined = checked.join(per_file, "file_name", "left")
    out = joined.groupBy(*S.EXTRACT_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("is_valid")).alias("valid_attempts"),
        F.max(F.when(F.col("is_current"), F.col("file_name"))).alias("current_file"),
        F.coalesce(F.sum(F.when(F.col("is_current"), F.col("_lines"))), F.lit(0)).cast("long").alias("current_rows"),
        F.coalesce(F.sum("_raw"), F.lit(0)).cast("long").alias("raw_rows"),
    )
    return out.withColumn("surplus_rows", F.col("raw_rows") - F.col("current_rows")).select(
        *S.EXTRACT_KEY, "attempts", "valid_attempts", "current_file", "current_rows", "raw_rows", "surplus_rows"
    )


def column_null_profile(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Missing and 'Exempt' markers per raw data column, over the rows ingestion would load.

    One pass computes every count for every column; the result is reshaped to
    one row per column with ``stack``.
    """
    raw = normalize_column_names(raw)
    string_cols = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType) and f.name != "source_file"]
    rows = deduplicate_lines(raw.join(current_files(files), "source_file", "left_semi"))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(string_cols):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"_n{i}"),
            F.count_if(F.col(c) == "NA").alias(f"_a{i}"),
            F.count_if(F.col(c) == "").alias(f"_e{i}"),
            F.count_if(F.col(c) == "Exempt").alias(f"_x{i}"),
        ]
    wide = rows.agg(*aggs)
    parts = ", ".join(f"'{c}', _n{i}, _a{i}, _e{i}, _x{i}" for i, c in enumerate(string_cols))
    long = wide.selectExpr(
        "_rows", f"stack({len(string_cols)}, {parts}) as (column_name, null_cells, na_cells, empty_cells, exempt_cells)"
    )
    return long.select(
        "column_name",
        F.col("_rows").alias("rows"),
        "null_cells", "na_cells", "empty_cells", "exempt_cells",
        F.try_divide((F.col("null_cells") + F.col("na_cells") + F.col("empty_cells")).cast("double"), F.col("_rows").cast("double")).alias("missing_share"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables (registered as views under their names) that
# states what the jobs above return; the tests compare the jobs with it.

_MARKED = ",\n    ".join(f"CASE WHEN {c} IN ('NA', '') THEN NULL ELSE {c} END AS {c}" for c in S.RAW_DATA_COLUMNS)

FILE_CHECKS_CTE = """
checked_files AS (
  SELECT *,
    CASE WHEN landed_at IS NULL OR size_bytes IS NULL THEN 'absent'
         WHEN size_bytes <= 0 THEN 'empty'
         WHEN first_line IS NULL OR NOT contains(first_line, 'activity_year') THEN 'bad header' END AS problem
  FROM extract_files),
best_attempts AS (
  SELECT activity_year, msa_md, extract_part, max(attempt) FILTER (WHERE problem IS NULL) AS best
  FROM checked_files GROUP BY activity_year, msa_md, extract_part),
file_verdicts AS (
  SELECT c.*, c.problem IS NULL AS is_valid,
         coalesce(c.problem IS NULL AND c.attempt = b.best, false) AS is_current,
         b.best IS NOT NULL AS extract_ok
  FROM checked_files c JOIN best_attempts b USING (activity_year, msa_md, extract_part))
"""

INGESTED_ROWS_CTE = FILE_CHECKS_CTE + f""",
ingested AS (
  SELECT DISTINCT
    {_MARKED},
    source_file, line_no, landed_at
  FROM lar_applications
  WHERE source_file IN (SELECT file_name FROM file_verdicts WHERE is_current))
"""

VALIDATE_EXTRACTS_SQL = "WITH " + FILE_CHECKS_CTE + """
SELECT file_name, activity_year, msa_md, extract_part, attempt, is_valid, problem, is_current, extract_ok
FROM file_verdicts
"""

INGESTED_ROWS_SQL = "WITH " + INGESTED_ROWS_CTE + "SELECT * FROM ingested"

# The default extract: originated or denied home purchases of 2023 in the metros of the lookup.
EXPORTED_ROWS_SQL = "WITH " + INGESTED_ROWS_CTE + """
SELECT * FROM ingested
WHERE activity_year = '2023' AND derived_msa_md IN (SELECT msa_md::VARCHAR FROM metro_lookup) AND action_taken IN ('1', '3') AND loan_purpose = '1'
"""

EXTRACT_ROW_COUNTS_SQL = "WITH " + FILE_CHECKS_CTE + """,
per_file AS (SELECT source_file, count(DISTINCT line_no) AS n FROM lar_applications GROUP BY source_file),
counted AS (
  SELECT f.file_name, coalesce(p.n, 0)::BIGINT AS data_rows, f.is_current
  FROM file_verdicts f LEFT JOIN per_file p ON p.source_file = f.file_name)
SELECT * FROM counted
UNION ALL
SELECT '*TOTAL*', coalesce(sum(data_rows) FILTER (WHERE is_current), 0)::BIGINT, NULL::BOOLEAN FROM counted
"""

NORMALIZE_NULL_MARKERS_SQL = f"""
SELECT {_MARKED},
  CASE WHEN source_file IN ('NA', '') THEN NULL ELSE source_file END AS source_file, line_no, landed_at
FROM lar_applications
"""

DUPLICATE_EXTRACT_LOADS_SQL = """
WITH per_line AS (SELECT source_file, line_no, count(*) AS copies FROM lar_applications GROUP BY ALL)
SELECT source_file, sum(copies)::BIGINT AS total_rows, count(*) AS distinct_lines,
       (sum(copies) - count(*))::BIGINT AS extra_rows, max(copies)::BIGINT AS max_copies
FROM per_line GROUP BY source_file HAVING max(copies) > 1
"""

EXTRACT_RECONCILIATION_SQL = "WITH " + FILE_CHECKS_CTE + """,
per_file AS (SELECT source_file, count(*) AS raw_n, count(DISTINCT line_no) AS lines FROM lar_applications GROUP BY source_file)
SELECT f.activity_year, f.msa_md, f.extract_part, count(*) AS attempts,
       count(*) FILTER (WHERE f.is_valid) AS valid_attempts,
       max(CASE WHEN f.is_current THEN f.file_name END) AS current_file,
       coalesce(sum(CASE WHEN f.is_current THEN p.lines END), 0)::BIGINT AS current_rows,
       coalesce(sum(p.raw_n), 0)::BIGINT AS raw_rows,
       (coalesce(sum(p.raw_n), 0) - coalesce(sum(CASE WHEN f.is_current THEN p.lines END), 0))::BIGINT AS surplus_rows
FROM file_verdicts f LEFT JOIN per_file p ON p.source_file = f.file_name
GROUP BY f.activity_year, f.msa_md, f.extract_part
"""

HEADER_SIGNATURES_SQL = "WITH " + FILE_CHECKS_CTE + """,
names AS (
  SELECT first_line, list_transform(string_split(first_line, ','), lambda x: regexp_replace(x, '^"|"$', '', 'g')) AS cols
  FROM (SELECT DISTINCT first_line FROM file_verdicts WHERE is_valid))
SELECT n.first_line, n.cols AS columns,
       list_sort(list_transform(n.cols, lambda x: replace(x, '-', '_'))) AS normalized_columns,
       len(n.cols)::INTEGER AS column_count,
       count(*) AS file_count,
       list_sort(list_distinct(list(f.activity_year))) AS years
FROM names n JOIN file_verdicts f ON f.first_line = n.first_line AND f.is_valid
GROUP BY n.first_line, n.cols
"""

COLUMN_NULL_PROFILE_SQL = "WITH " + FILE_CHECKS_CTE + """,
rows AS (SELECT DISTINCT * FROM lar_applications WHERE source_file IN (SELECT file_name FROM file_verdicts WHERE is_current))
""" + "UNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_cells,
  count(*) FILTER (WHERE {c} = 'NA') AS na_cells, count(*) FILTER (WHERE {c} = '') AS empty_cells,
  count(*) FILTER (WHERE {c} = 'Exempt') AS exempt_cells,
  (count(*) FILTER (WHERE {c} IS NULL OR {c} = 'NA' OR {c} = ''))::DOUBLE / NULLIF(count(*), 0) AS missing_share
FROM rows
"""
    for c in S.RAW_DATA_COLUMNS
)
