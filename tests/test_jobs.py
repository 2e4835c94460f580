"""Job behaviour that SQL cannot state: failures, laws, round trips, restarts, plans."""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import folder
from tractscope import jobs
from tractscope import queries as Q
from tractscope import schemas as S
from tractscope.jobs import full_refresh_job
from tractscope.pipeline import Inputs
from tractscope.plans import demographics as D
from tractscope.plans import ingest as I
from tractscope.plans import marts as M
from tractscope.plans import staging as ST
from tractscope.sources import payloads as P, tables
from tractscope.streaming import applications as STR

RAW_DDL = ", ".join(f"{c} string" for c in S.RAW_DATA_COLUMNS) + ", source_file string, line_no long, landed_at timestamp"
LOOKUP_DDL = "msa_md long, msa_name string, short_name string, state_fips string, state_abbr string"


def _raw_row(**cells):
    base = {c: None for c in S.RAW_DATA_COLUMNS}
    base.update(activity_year="2022", derived_msa_md="100", action_taken="1", loan_purpose="1", loan_amount="1000")
    base.update(cells)
    return tuple(base[c] for c in S.RAW_DATA_COLUMNS) + (cells.get("source_file", "f.csv"), cells.get("line_no", 2), None)


def _lookup(spark):
    return spark.createDataFrame([(100, "Metro A", "A", "01", "AA")], LOOKUP_DDL)


def _scratch():
    return tempfile.mkdtemp(prefix="tractscope-test-")


# ---------------------------------------------------------------- staging rules

def test_bad_amount_fails_only_on_kept_rows(spark):
    lookup = _lookup(spark)
    rejected = spark.createDataFrame([_raw_row(loan_amount="abc", loan_purpose="2")], RAW_DDL)
    assert ST.stage_applications(rejected, lookup).count() == 0
    kept = spark.createDataFrame([_raw_row(loan_amount="abc")], RAW_DDL)
    with pytest.raises(Exception, match="loan_amount"):
        ST.stage_applications(kept, lookup).collect()


def test_staging_classifies_exactly(spark):
    lookup = _lookup(spark)
    rows = [
        _raw_row(derived_race="White", derived_ethnicity="Not Hispanic or Latino", line_no=2),
        _raw_row(derived_race="White ", derived_ethnicity="Not Hispanic or Latino", line_no=3),
        _raw_row(derived_race=None, derived_ethnicity=None, line_no=4),
        _raw_row(action_taken="3", denial_reason_1="4", line_no=5),
        _raw_row(action_taken="3", denial_reason_1="4 ", line_no=6),
        _raw_row(action_taken="2", line_no=7),
        _raw_row(derived_msa_md="999", line_no=8),
        _raw_row(derived_msa_md="x", line_no=9),
    ]
    out = {r.line_no: r for r in ST.stage_applications(spark.createDataFrame(rows, RAW_DDL), lookup, [*ST.STAGED_COLUMNS, "line_no"]).collect()}
    assert sorted(out) == [2, 3, 4, 5, 6]
    assert out[2].race_group == S.GROUP_WHITE and out[3].race_group == S.GROUP_MINORITY and out[4].race_group == S.GROUP_MINORITY
    assert out[5].is_collateral_denial is True and out[6].is_collateral_denial is False and out[2].is_collateral_denial is False


def test_null_markers_are_exact_and_idempotent(spark):
    rows = [_raw_row(lei="NA", census_tract="", income=" NA", property_value="Exempt", interest_rate="N/A")]
    df = spark.createDataFrame(rows, RAW_DDL)
    once = I.normalize_null_markers(df)
    r = once.first()
    assert r.lei is None and r.census_tract is None
    assert r.income == " NA" and r.property_value == "Exempt" and r.interest_rate == "N/A"
    assert I.normalize_null_markers(once).collect() == once.collect()


# ---------------------------------------------------------------- sources


def test_payload_checks_and_ragged_rows(spark):
    header = ["NAME"] + S.ESTIMATE_CODES + ["state", "county", "tract"]
    good = json.dumps([header, ["T1"] + ["1"] * 8 + ["01", "001", "000100"]])
    # Made-up failed responses: an error page, a plain-text error, a truncated body.
    rows = [
        (1, "01", 200, good),
        (2, "01", 503, "<html>down</html>"),
        (3, "01", 200, "error: unknown variable"),
        (4, "01", 200, good[:40]),
        (5, "01", 200, None),
        (6, "01", 200, "[]"),
    ]
    df = spark.createDataFrame(rows, "request_id long, state_fips string, http_status long, body string").withColumn(
        "requested_at", F.current_timestamp()
    )
    got = {r.request_id: r.problem for r in P.payload_checks(df).collect()}
    assert got == {1: None, 2: "http status", 3: "not json", 4: "not json", 5: "not json", 6: "not json"}
    nearly = [good + " x", good + "]", good + ", []", good[:-1] + ", null]", good[:-1] + ", [1]]", good[:-1] + ', "T2"]']
    df = spark.createDataFrame([(body,) for body in nearly], "body string")
    assert [r[0] for r in df.select(P.parse_body()).collect()] == [None] * len(nearly)
    ragged = json.dumps([header, ["T1", "1"]])
    bad = spark.createDataFrame([(7, "01", 200, ragged)], "request_id long, state_fips string, http_status long, body string")
    with pytest.raises(Exception):
        D.parse_census_payloads(bad).collect()


# ---------------------------------------------------------------- laws on the test tables

def test_mart_invariants_and_partitioning(spark):
    t = Inputs(spark, folder("odd"))
    denials = t.tract_denials()
    bad = denials.where(
        (F.col("total_denials") + F.col("total_originated") != F.col("total_applications"))
        | (F.col("minority_denials") + F.col("white_denials") != F.col("total_denials"))
        | (F.col("minority_collateral_denials") + F.col("white_collateral_denials") != F.col("collateral_denials"))
    )
    assert bad.count() == 0
    scores = t.scores()
    for c in [*S.RANKED_MEASURES, "opportunity_score"]:
        assert scores.where((F.col(c) < 0) | (F.col(c) > 1) | F.col(c).isNull()).count() == 0
    spread = M.tract_denials(ST.stage_applications(
        I.current_rows(t.applications.repartition(7), t.extract_files), t.lookup, deduplicate=True
    ))
    assert sorted(map(tuple, spread.collect()), key=str) == sorted(map(tuple, denials.collect()), key=str)


def test_exact_and_window_scores_agree(spark):
    t = Inputs(spark, folder("sf0.001"))
    exact = {(r.census_tract, r.msa_md): r.opportunity_score for r in t.scores(method="exact").collect()}
    window = {(r.census_tract, r.msa_md): r.opportunity_score for r in t.scores(method="window").collect()}
    assert exact == window


def test_reason_shares_sum_to_100_or_0(spark):
    out = Q.denial_reason_mix(spark, folder("odd"))
    sums = out.groupBy("short_name", "tract_type").agg(F.sum("percentage").alias("s")).collect()
    assert all(abs(r.s - 100) < 1e-9 or r.s == 0 for r in sums)


def test_reload_laws(spark):
    t = Inputs(spark, folder("odd"))
    target = os.path.join(_scratch(), "raw")
    I.reload_application_year(t.applications, t.extract_files, target, "2022")
    first_2022 = sorted(map(tuple, I.reload_application_year(t.applications, t.extract_files, target, "2023").where(
        F.col("source_file").startswith("lar_2022")).collect()), key=str)
    again = I.reload_application_year(t.applications, t.extract_files, target, "2023")
    assert sorted(map(tuple, again.where(F.col("source_file").startswith("lar_2022")).collect()), key=str) == first_2022
    assert again.groupBy("source_file", "line_no").count().where("count > 1").count() == 0
    assert again.count() == t.loaded().count()


def test_ingest_stops_without_writing_when_an_extract_has_no_valid_file(spark):
    t = Inputs(spark, folder("sf0.001"))
    broken = t.extract_files.withColumn("size_bytes", F.when(F.col("attempt") >= 1, F.lit(0)).otherwise(F.col("size_bytes")))
    target = os.path.join(_scratch(), "raw")
    with pytest.raises(I.ExtractValidationError):
        I.ingest_applications(t.applications, broken, target)
    assert not os.path.exists(target)


def test_full_refresh_resumes_after_a_stop(spark):
    src = folder("sf0.001")
    warehouse = os.path.join(_scratch(), "wh")
    t = Inputs(spark, src)
    # A stop after the first year: only 2022 was loaded.
    I.reload_application_year(t.applications, t.extract_files, f"{warehouse}/raw_applications", "2022")
    resumed = sorted(map(tuple, full_refresh_job(spark, src, warehouse).collect()), key=str)
    again = sorted(map(tuple, full_refresh_job(spark, src, warehouse).collect()), key=str)
    fresh = sorted(map(tuple, full_refresh_job(spark, src, os.path.join(_scratch(), "wh2")).collect()), key=str)
    assert resumed == again == fresh


def test_upsert_demographics_skips_old_and_repeated_payloads(spark):
    t = Inputs(spark, folder("sf0.001"))
    store, applied = D.upsert_demographics(None, None, t.payloads, t.lookup)
    store2, applied2 = D.upsert_demographics(store, applied, t.payloads, t.lookup)
    def rows(df):
        return sorted(map(tuple, df.select(*S.DEMOGRAPHICS_COLUMNS).collect()), key=str)

    assert rows(store2) == rows(store) == rows(D.ingest_demographics(t.payloads, t.lookup))


def test_streaming_ingest_restarts_exactly_once(spark):
    src = folder("sf0.001")
    scratch = _scratch()
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    rows = spark.read.parquet(f"{src}/lar_applications.parquet")
    files = spark.read.parquet(f"{src}/extract_files.parquet")
    out, ck = os.path.join(scratch, "raw"), os.path.join(scratch, "ck")
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=1)
    # Land the rows in three files, one at a time, restarting the stream after each.
    for i, part in enumerate(parts):
        staged = os.path.join(scratch, f"part{i}")
        part.coalesce(1).write.parquet(staged)
        name = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        shutil.copy(os.path.join(staged, name), os.path.join(landing, f"lar_applications_{i}.parquet"))
        result = STR.ingest_stream(spark, STR.read_application_stream(spark, landing, schema=rows.schema), files, out, ck)
    # A restart with nothing new changes nothing.
    result = STR.ingest_stream(spark, STR.read_application_stream(spark, landing, schema=rows.schema), files, out, ck)
    want = I.ingested_rows(rows, files)
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


# ---------------------------------------------------------------- plans

@pytest.mark.parametrize("query", [Q.lender_tract_reach, Q.lender_coverage_gaps, Q.mart_drift])
def test_applications_are_staged_once(spark, monkeypatch, query):
    stage, calls = Inputs.staged, []
    monkeypatch.setattr(Inputs, "staged", lambda self, *columns: calls.append(1) or stage(self, *columns))
    result = query(spark, folder("sf0.001"))
    assert calls == [1] and "lar_applications" not in _plan(result)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_on_the_jvm_and_shuffle_once_for_the_mart(spark):
    t = Inputs(spark, folder("sf0.001"))
    staged = t.staged()
    plan = _plan(M.tract_denials(staged))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in _plan(staged)
    # The mart groups once on its key; the line de-duplication is the only other shuffle.
    assert plan.count("Exchange hashpartitioning(census_tract") == 1
    scan = spark.read.parquet(f"{folder('sf0.001')}/lar_applications.parquet")
    pushed = _plan(ST.decided_purchase_filter(scan).select("loan_purpose"))
    assert "PushedFilters: [IsNotNull(loan_purpose), EqualTo(loan_purpose,1)" in pushed


# ---------------------------------------------------------------- landed files

def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


# ---------------------------------------------------------------- extracts and reports handed over

def test_extracts_of_two_years_make_up_that_of_both(spark, tmp_path):
    place = folder("sf0.001")

    def extract(name, *years):
        rows = jobs.export_application_extract_job(spark, place, years, warehouse=str(tmp_path / name))
        return sorted((r["source_file"], r["line_no"]) for r in rows.collect())

    first, second, both = extract("a", 2022), extract("b", 2023), extract("c", 2022, 2023)
    assert first and second and not set(first) & set(second)
    assert sorted(first + second) == both == extract("c", 2022, 2023)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("application_extract")]
    assert len(list((tmp_path / "c" / "application_exports").iterdir())) == 2
    raw = tables.read_raw_applications(spark, str(tmp_path / "a" / jobs.RAW_APPLICATIONS))
    plan = ST.select_extract(raw, activity_year=[2022])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(activity_year" in plan


def test_all_parts_of_a_metro_report_can_be_read(spark, tmp_path):
    rows = jobs.metro_report_job(spark, folder("sf0.001"), warehouse=str(tmp_path))
    parts = jobs.read_metro_report(spark, str(tmp_path))
    assert list(parts) == jobs.REPORT_PARTS
    assert parts["tracts"].count() == rows.count() == parts["summary"].first()[1]
