"""Jobs over inputs that change, are spread over files, or are broken."""

from __future__ import annotations

import pytest
from conftest import folder
from pyspark.sql import Window
from pyspark.sql import functions as F

from tractscope import jobs
from tractscope import queries as Q
from tractscope.functions import columns as C
from tractscope.pipeline import Inputs
from tractscope.plans import ingest as I
from tractscope.streaming import applications as STR


def test_an_earlier_result_stays_readable(spark):
    first = Q.tract_denials(spark, folder("sf0.001"))
    rows = first.count()
    Q.tract_denials(spark, folder("sf0.001"))
    assert first.count() == rows


def test_a_load_replaces_rows_whose_year_cell_changed(spark, tmp_path):
    t = Inputs(spark, folder("sf0.001"))
    I.ingest_applications(t.applications, t.extract_files, str(tmp_path / "raw"))
    before = spark.read.parquet(str(tmp_path / "raw")).count()
    changed = t.applications.withColumn("activity_year", F.when(F.col("line_no") % 5 == 0, "2021").otherwise(F.col("activity_year")))
    I.ingest_applications(changed, t.extract_files, str(tmp_path / "raw"))
    assert spark.read.parquet(str(tmp_path / "raw")).count() == before


def test_an_extract_without_a_valid_file_fails_every_load(spark):
    t = Inputs(spark, folder("sf0.001"))
    broken = t.extract_files.withColumn("size_bytes", F.when(F.col("extract_part") == 0, 0).otherwise(F.col("size_bytes")))
    t.__dict__["extract_files"] = broken
    for load in (t.staged, t.loaded, t.scores):
        with pytest.raises(I.ExtractValidationError):
            load()


def test_a_table_of_several_files_streams(spark, tmp_path):
    t = Inputs(spark, folder("sf0.001"))
    t.applications.repartition(3).write.parquet(str(tmp_path / "lar_applications.parquet"))
    stream = STR.read_application_stream(spark, str(tmp_path))
    got = STR.ingest_stream(spark, stream, t.extract_files, str(tmp_path / "raw"), str(tmp_path / "progress"))
    assert got.count() == t.loaded().count()


@pytest.mark.parametrize("text", ["1000d", "1000f", "NaN", "Infinity", "12\n", ""])
def test_amounts_must_be_written_as_numbers(spark, text):
    df = spark.createDataFrame([(text,)], "amount string")
    with pytest.raises(Exception, match="cannot read"):
        df.select(C.strict_cast("amount", "double", "amount")).collect()


def test_tract_ids_end_with_their_last_digit(spark):
    df = spark.createDataFrame([("12345678901",), ("12345678901\n",)], "id string")
    assert [r[0] for r in df.select(C.is_tract_code("id")).collect()] == [True, False]


@pytest.mark.parametrize("query", [Q.lender_denial_rates, Q.county_denials])
def test_an_analysis_reads_only_the_columns_it_needs(spark, query):
    plan = query(spark, folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    keys = [line.split("keys=")[-1] for line in plan.splitlines() if "Aggregate [" in line and "line_no" in line]
    assert keys
    assert all(name not in keys[-1] for name in ("loan_amount", "income", "property_value", "derived_race", "interest_rate"))


def test_a_load_reports_every_file(spark, tmp_path):
    t = Inputs(spark, folder("sf0.001"))
    report = I.ingest_applications(t.applications, t.extract_files, str(tmp_path / "raw"))
    files = spark.read.parquet(report.files_path)
    assert files.count() == t.extract_files.count()
    assert files.where("not is_valid and problem is not null").count() == report.invalid_files > 0
    assert report.total_rows == t.loaded().count()


def test_a_report_can_be_limited_to_one_metro(spark):
    where = folder("sf0.001")
    every = {r.short_name: r for r in Q.metro_summary(spark, where).collect()}
    name = max(every, key=lambda n: every[n].tract_count)
    (one,) = Q.metro_summary(spark, where, name).collect()
    assert (one.short_name, one.tract_count) == (name, every[name].tract_count)


def test_merging_a_year_again_replaces_what_it_had_added(spark, tmp_path):
    where, store = folder("sf0.001"), str(tmp_path)
    want = sorted(map(tuple, Q.tract_denials(spark, where).collect()), key=str)
    jobs.upsert_tract_denials_job(spark, where, store, years=["2023", "2022"])
    assert sorted(map(tuple, jobs.upsert_tract_denials_job(spark, where, store, years=["2023"]).collect()), key=str) == want


def test_streams_follow_a_reload_after_a_restart(spark, tmp_path):
    t = Inputs(spark, folder("sf0.001"))
    first = F.min("attempt").over(Window.partitionBy("activity_year", "msa_md", "extract_part"))
    valid = t.extract_files.where(F.col("first_line").contains("activity_year") & (F.col("size_bytes") > 0))
    early = valid.withColumn("first", first).where("attempt = first").drop("first")
    names = early.select(F.col("file_name").alias("source_file"))
    landed = str(tmp_path / "lar_applications.parquet")
    for files, rows in ((early, t.applications.join(names, "source_file", "left_semi")), (t.extract_files, t.applications.join(names, "source_file", "left_anti"))):
        rows.write.mode("append").parquet(landed)
        stream = STR.read_application_stream(spark, str(tmp_path))
        loaded = STR.ingest_stream(spark, stream, files, str(tmp_path / "raw"), str(tmp_path / "raw-progress"))
        mart = STR.tract_denial_stream(spark, stream, files, t.lookup, str(tmp_path / "mart"), str(tmp_path / "mart-progress"))
    assert t.loaded().join(names, "source_file", "left_anti").count() > 0
    for got, want in ((loaded, t.loaded()), (mart, t.tract_denials())):
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
