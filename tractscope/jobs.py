"""Jobs that store tables: ingestion, the marts, upserts and full refreshes.

Stored tables live in a warehouse folder below the shared checkpoint folder
(see ``session.warehouse_for``). Each job writes, then returns a DataFrame that
reads what it wrote, so later steps start from stored data instead of the
whole lineage, and a lost executor never forces a recomputation from the
landed files.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractscope import schemas as S
from tractscope.pipeline import Inputs
from tractscope.plans import demographics as D
from tractscope.plans import files as FL
from tractscope.plans import ingest as I
from tractscope.plans import marts as M
from tractscope.plans import reports as R
from tractscope.plans import staging as ST
from tractscope.session import materialize, warehouse_for
from tractscope.sources import csv_files, tables

log = logging.getLogger("tractscope.jobs")

RAW_APPLICATIONS = "raw_applications"
RAW_DEMOGRAPHICS = "raw_demographics"
TRACT_DENIALS = "mrt_tract_denials"
OPPORTUNITY_SCORES = "mrt_opportunity_scores"
METRO_LOOKUP = "metro_lookup"
REPORT_PARTS = ["tracts", "summary", "map_points", "top_tracts", "denial_reason_mix"]


def _path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


# ---------------------------------------------------------------- ingestion

def ingest_applications_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Validates extracts, loads the raw application table, returns it read back."""
    warehouse = warehouse or warehouse_for(spark, folder)
    t = Inputs(spark, folder)
    target = _path(warehouse, RAW_APPLICATIONS)
    I.ingest_applications(t.applications, t.extract_files, target)
    return tables.read_raw_applications(spark, target)


def ingest_application_files_job(spark: SparkSession, landed: str, extracts: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Loads a folder of landed application extracts into the raw table and returns it.

    ``extracts`` says which extract and attempt each expected file is. The files themselves
    show whether they are valid; nothing is written if an extract has no valid file.
    """
    warehouse = warehouse or warehouse_for(spark, landed)
    files = materialize(FL.landed_extracts(spark, landed, extracts))
    I.check_extracts(files)
    target = _path(warehouse, RAW_APPLICATIONS)
    I.store_applications(FL.current_file_rows(spark, landed, files), files, target)
    return tables.read_raw_applications(spark, target).select(*S.RAW_DATA_COLUMNS, "source_file")


def ingest_census_files_job(spark: SparkSession, landed: str, lookup: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Replaces the raw demographics table by each state's current response in a folder of landed ones."""
    warehouse = warehouse or warehouse_for(spark, landed)
    responses = csv_files.read_census_responses(spark, landed)
    D.report_unusable_payloads(responses)
    return tables.replace_table(D.ingest_demographics(responses, lookup), _path(warehouse, RAW_DEMOGRAPHICS)).select(*S.DEMOGRAPHICS_COLUMNS)


def reload_years_job(spark: SparkSession, folder: str, years: list[str], warehouse: str | None = None) -> DataFrame:
    """Reloads the given years one after another into a fresh raw table and returns it."""
    warehouse = warehouse or warehouse_for(spark, folder, "reload")
    t = Inputs(spark, folder)
    target = _path(warehouse, RAW_APPLICATIONS)
    out = None
    for y in years:
        out = I.reload_application_year(t.applications, t.extract_files, target, y)
    return out


def application_csv_roundtrip_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Writes loaded rows as headed CSV extracts, one per source file, and reads them back."""
    warehouse = warehouse or warehouse_for(spark, folder, "csv")
    rows = Inputs(spark, folder).loaded()
    target = _path(warehouse, "application_extracts")
    csv_files.write_application_extracts(rows, target)
    return csv_files.read_application_extracts(spark, target)


def ingest_demographics_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Parses each state's current payload and replaces the raw demographics table."""
    warehouse = warehouse or warehouse_for(spark, folder)
    t = Inputs(spark, folder)
    D.report_unusable_payloads(t.payloads)
    return tables.replace_table(D.ingest_demographics(t.payloads, t.lookup), _path(warehouse, RAW_DEMOGRAPHICS)).select(*S.DEMOGRAPHICS_COLUMNS)


def demographics_csv_roundtrip_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Writes raw tract rows as one ordered CSV, reloads it with inferred types, restores ids."""
    warehouse = warehouse or warehouse_for(spark, folder, "csv")
    raw = Inputs(spark, folder).demographics_raw()
    target = _path(warehouse, "demographics_csv")
    csv_files.write_ordered_csv(raw.withColumnRenamed("tract_name", "NAME"), target, csv_files.DEMOGRAPHICS_CSV_ORDER)
    return csv_files.read_demographics_csv(spark, target)


def upsert_demographics_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Merges the payloads into an empty store, then merges them again (a no-op), and returns it.

    The store keeps the request each state's rows came from; the applied table
    keeps one row per state with that request, so an older payload is skipped.
    """
    warehouse = warehouse or warehouse_for(spark, folder, "upsert")
    t = Inputs(spark, folder)
    store_path = _path(warehouse, "demographics_store")
    applied_path = _path(warehouse, "demographics_applied")
    store = applied = None
    for _ in range(2):
        new_store, new_applied = D.upsert_demographics(store, applied, t.payloads, t.lookup)
        store, applied = tables.replace_table(new_store, store_path), tables.replace_table(new_applied, applied_path)
    return store.select(*S.DEMOGRAPHICS_COLUMNS)


# ---------------------------------------------------------------- marts

def tract_denials_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Builds the tract mart from the landed rows and stores it."""
    warehouse = warehouse or warehouse_for(spark, folder)
    return tables.replace_table(Inputs(spark, folder).tract_denials(), _path(warehouse, TRACT_DENIALS)).select(*S.TRACT_DENIAL_COLUMNS)


def opportunity_scores_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Builds the score mart from the landed rows and payloads and stores it."""
    warehouse = warehouse or warehouse_for(spark, folder)
    return tables.replace_table(Inputs(spark, folder).scores(), _path(warehouse, OPPORTUNITY_SCORES)).select(*S.SCORE_COLUMNS)


def store_score_version(scores: DataFrame, warehouse: str, version: str) -> DataFrame:
    """Stores a refresh of the score mart under a name of its own and returns it; a name is used once."""
    target = _path(warehouse, f"{OPPORTUNITY_SCORES}_versions/{version}")
    scores.write.mode("errorifexists").parquet(target)
    return scores.sparkSession.read.parquet(target).select(*S.SCORE_COLUMNS)


def mart_drift_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Stores the score mart over the first year's extracts and over all, and compares the two.

    The applications are counted once, per requested year; each version adds up its years.
    """
    warehouse = warehouse or warehouse_for(spark, folder)
    t = Inputs(spark, folder)
    keys = ["load_year", "census_tract", "msa_md"]
    counters = materialize(t.staged([*M.MART_INPUTS, "load_year"]).groupBy(*keys).agg(*M.denial_counters()))
    demographics = materialize(t.demographics())

    def store(counted: DataFrame, version: str) -> DataFrame:
        denials = M.finish_tract_denials(M.add_counters(counted))
        return store_score_version(M.opportunity_scores(denials, demographics), warehouse, version)

    old = store(counters.where(F.col("load_year") == F.lit("2022")), "through-2022")
    return M.mart_drift(old, store(counters, "all-years"))


def metro_report_job(spark: SparkSession, folder: str, metro: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Everything about one metro, by default the first by name; returns its scored tracts.

    Its summary, map points, top tracts and denial-reason mix are stored beside them,
    below ``metro_report`` in the warehouse; ``read_metro_report`` reads them all.
    """
    warehouse = warehouse or warehouse_for(spark, folder)
    t = Inputs(spark, folder)
    metro = metro if metro is not None else t.lookup.agg(F.min("short_name")).first()[0]
    lookup = t.lookup.where(F.col("short_name") == F.lit(metro))
    scores = R.filter_metro(opportunity_scores_job(spark, folder, warehouse), lookup, metro)
    parts = {
        "tracts": R.metro_tracts(scores, t.centroids(), lookup),
        "summary": R.metro_summary(scores, lookup),
        "map_points": R.map_points(scores, t.centroids(), lookup),
        "top_tracts": R.top_tracts_by_metro(scores, lookup),
        "denial_reason_mix": R.denial_reason_mix(scores, lookup),
    }
    for name, rows in parts.items():
        tables.replace_table(rows, _path(warehouse, f"metro_report/{name}"))
    log.info("the report on %s is in %s", metro, _path(warehouse, "metro_report"))
    return tables.read_stored(spark, _path(warehouse, "metro_report/tracts"))


def read_metro_report(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """All parts of the latest metro report in a warehouse, by name."""
    return {name: tables.read_stored(spark, _path(warehouse, f"metro_report/{name}")) for name in REPORT_PARTS}


def export_application_extract_job(
    spark: SparkSession, folder: str, years: Sequence[str | int] = (2023,), metros: Sequence[str | int] | None = None,
    actions: Sequence[str | int] = (S.ACTION_ORIGINATED, S.ACTION_DENIED), purposes: Sequence[str | int] = (S.PURPOSE_HOME_PURCHASE,), warehouse: str | None = None,
) -> DataFrame:
    """Hands over chosen raw applications as Parquet files and returns them, read through a table name.

    The rows come from the stored raw table, of which only the chosen years are read.
    ``metros`` are all codes of the lookup by default. The name lasts only as long as it takes to
    read the files in place; the files below ``application_exports`` stay.
    """
    warehouse = warehouse or warehouse_for(spark, folder)
    raw = ingest_applications_job(spark, folder, warehouse)
    if metros is None:  # one row per metro code
        metros = [r.msa_md for r in Inputs(spark, folder).lookup.select("msa_md").distinct().collect()]
    run = uuid.uuid4().hex
    path = _path(warehouse, f"application_exports/{run}")
    chosen = ST.select_extract(raw, activity_year=years, derived_msa_md=metros, action_taken=actions, loan_purpose=purposes)
    tables.write_string_parquet(chosen, path, mode="errorifexists")
    log.info("the extract is in %s", path)
    name = f"application_extract_{run}"
    rows = tables.read_external_parquet(spark, path, name)
    spark.sql(f"DROP TABLE {name}")
    return rows


def transform_from_raw(
    spark: SparkSession, raw: DataFrame, demographics_raw: DataFrame, lookup: DataFrame, warehouse: str, fail_on_missing: bool = False
) -> DataFrame:
    """Staging views, both marts stored, then the coverage check; returns the stored tract mart."""
    lookup = tables.replace_table(lookup, _path(warehouse, METRO_LOOKUP))
    staged = tables.register_view(ST.stage_applications(raw, lookup), "stg_applications")
    demographics = tables.register_view(ST.stage_demographics(demographics_raw), "stg_demographics")
    denials = tables.replace_table(M.tract_denials(staged), _path(warehouse, TRACT_DENIALS)).select(*S.TRACT_DENIAL_COLUMNS)
    tables.replace_table(M.opportunity_scores(denials, demographics), _path(warehouse, OPPORTUNITY_SCORES))
    run_coverage_check(spark, lookup, denials, warehouse, fail=fail_on_missing)
    return denials


class CoverageError(RuntimeError):
    """Raised when lookup metro codes have no tract in the tract mart."""


def run_coverage_check(spark: SparkSession, lookup: DataFrame, denials: DataFrame, warehouse: str, fail: bool = False) -> list[tuple[int, str]]:
    """Runs the metro coverage check, records the run as passed or failed, and reports missing codes.

    The status table ``_runs/coverage`` holds the verdict and the missing codes.
    With ``fail`` a failed check also raises ``CoverageError``.
    """
    # The coverage result has at most one row per lookup code.
    missing = [(r.msa_md, r.short_name) for r in M.check_metro_coverage(lookup, denials).collect()]
    status = "failed" if missing else "passed"
    spark.createDataFrame(
        [(status, json.dumps(missing))], "status string, missing_codes string"
    ).coalesce(1).write.mode("overwrite").json(_path(warehouse, "_runs/coverage"))
    log.info("coverage check %s; its status is in %s", status, _path(warehouse, "_runs/coverage"))
    if missing:
        log.error("coverage check failed; codes without tracts: %s", missing)
        if fail:
            raise CoverageError(f"metro codes without tracts: {missing}")
    return missing


def transform_marts_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Stages and builds both marts from the raw tables, then checks metro coverage.

    The raw tables are loaded from the inputs first.
    """
    warehouse = warehouse or warehouse_for(spark, folder)
    t = Inputs(spark, folder)
    raw_path = _path(warehouse, RAW_APPLICATIONS)
    demo_path = _path(warehouse, RAW_DEMOGRAPHICS)
    I.ingest_applications(t.applications, t.extract_files, raw_path)
    demo = tables.replace_table(D.ingest_demographics(t.payloads, t.lookup), demo_path).select(*S.DEMOGRAPHICS_COLUMNS)
    raw = tables.read_raw_applications(spark, raw_path)
    return transform_from_raw(spark, raw, demo, t.lookup, warehouse)


def _complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully written (Spark leaves _SUCCESS last)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS"))


def _fingerprint(spark: SparkSession, folder: str) -> str:
    """Names, sizes and modification times of the input files; a changed input changes it."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        st = it.next()
        parts.append((str(st.getPath().getName()), int(st.getLen()), int(st.getModificationTime())))
    return json.dumps(sorted(parts))


def _marker(spark: SparkSession, warehouse: str, step: str) -> str:
    return _path(warehouse, f"_steps/{step}")


def _step_done(spark: SparkSession, warehouse: str, step: str, fingerprint: str) -> bool:
    path = _marker(spark, warehouse, step)
    if not _complete(spark, path):
        return False
    return spark.read.text(path).first()[0] == fingerprint


def _mark_done(spark: SparkSession, warehouse: str, step: str, fingerprint: str) -> None:
    spark.createDataFrame([(fingerprint,)], "value string").coalesce(1).write.mode("overwrite").text(_marker(spark, warehouse, step))


def full_refresh_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Ingests 2022 then 2023, the demographics, and transforms to marts; resumable.

    Each step records a marker holding a fingerprint of the inputs once it has
    finished. A run stopped anywhere and started again skips finished steps on
    unchanged inputs and redoes the rest; every step replaces what it writes
    (a year's partition, a whole table), so nothing is loaded twice and no
    year is erased.
    """
    warehouse = warehouse or warehouse_for(spark, folder, "refresh", lasting=True)
    t = Inputs(spark, folder)
    fp = _fingerprint(spark, folder)
    raw_path = _path(warehouse, RAW_APPLICATIONS)
    demo_path = _path(warehouse, RAW_DEMOGRAPHICS)
    for year in ("2022", "2023"):
        step = f"applications_{year}"
        if not _step_done(spark, warehouse, step, fp):
            I.reload_application_year(t.applications, t.extract_files, raw_path, year)
            _mark_done(spark, warehouse, step, fp)
    if not _step_done(spark, warehouse, "demographics", fp):
        D.report_unusable_payloads(t.payloads)
        tables.replace_table(D.ingest_demographics(t.payloads, t.lookup), demo_path)
        _mark_done(spark, warehouse, "demographics", fp)
    if not _step_done(spark, warehouse, "marts", fp):
        raw = tables.read_raw_applications(spark, raw_path)
        demo = tables.read_stored(spark, demo_path).select(*S.DEMOGRAPHICS_COLUMNS)
        transform_from_raw(spark, raw, demo, t.lookup, warehouse)
        _mark_done(spark, warehouse, "marts", fp)
    return tables.read_stored(spark, _path(warehouse, OPPORTUNITY_SCORES)).select(*S.SCORE_COLUMNS)


def upsert_tract_denials_job(spark: SparkSession, folder: str, warehouse: str | None = None, years: Sequence[str] | None = None) -> DataFrame:
    """Keeps threshold-free counters per year, tract and code, and merges one year at a time.

    A year is the year its extract was requested for, so rows whose own year cell is
    missing are merged with their file. Each merged year has a folder of its own in the
    store; merging it again replaces what it had added. Without ``years``, all requested
    years are merged.
    """
    warehouse = warehouse or warehouse_for(spark, folder, "counters")
    t = Inputs(spark, folder)
    staged = t.staged([*M.MART_INPUTS, "load_year"])
    if years is None:  # one row per year
        years = [str(r.activity_year) for r in t.extract_files.select("activity_year").distinct().orderBy("activity_year").collect()]
    store = _path(warehouse, "tract_counters")
    for year in years:
        tables.replace_table(M.tract_counters(staged.where(F.col("load_year") == F.lit(year))), f"{store}/{year}")
    merged = [tables.read_stored(spark, f"{store}/{year}") for year in tables.stored_names(spark, store)]
    return M.finish_tract_denials(M.add_counters(reduce(DataFrame.unionByName, merged)))
