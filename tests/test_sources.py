"""Readers and writers on small files the tests write."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractscope.plans import reports as R
from tractscope.plans import staging as ST
from tractscope.sources import tables


def test_centroid_tsv_keeps_text_ids_and_trims_headers(spark):
    d = tempfile.mkdtemp(prefix="tractscope-test-")
    path = os.path.join(d, "gaz.txt")
    # A made-up gazetteer extract whose last header is padded with spaces.
    with open(path, "w") as fh:
        fh.write("USPS\tGEOID\tALAND\tINTPTLAT\tINTPTLONG          \n")
        fh.write("AL\t01073000100\t100\t33.5\t-86.8\n")
    row = tables.read_centroids_tsv(spark, path).first()
    assert (row.census_tract, row.lat, row.lon) == ("01073000100", 33.5, -86.8)


def test_string_parquet_keeps_all_null_columns_as_text(spark):
    d = tempfile.mkdtemp(prefix="tractscope-test-")
    df = spark.createDataFrame([(1, None)], "line_no long, applicant_ethnicity_5 void")
    tables.write_string_parquet(df, os.path.join(d, "t"))
    back = spark.read.parquet(os.path.join(d, "t"))
    assert back.schema["applicant_ethnicity_5"].dataType == T.StringType()
    assert back.schema["line_no"].dataType == T.LongType()


def test_external_parquet_is_queried_in_place(spark):
    d = tempfile.mkdtemp(prefix="tractscope-test-")
    spark.range(5).write.parquet(os.path.join(d, "p"))
    assert tables.read_external_parquet(spark, os.path.join(d, "p")).count() == 5
    named = tables.read_external_parquet(spark, os.path.join(d, "p"), name="ext_range_test")
    assert named.count() == 5 and spark.table("ext_range_test").count() == 5
    spark.sql("DROP TABLE ext_range_test")
    assert os.path.exists(os.path.join(d, "p"))


def test_select_extract_pushes_raw_filters(spark):
    d = tempfile.mkdtemp(prefix="tractscope-test-")
    spark.createDataFrame([("2022", "1"), ("2023", "1"), ("2023", "2")], "activity_year string, loan_purpose string").write.parquet(
        os.path.join(d, "raw")
    )
    raw = spark.read.parquet(os.path.join(d, "raw"))
    picked = ST.select_extract(raw, activity_year=[2023], loan_purpose=["1"])
    assert picked.count() == 1
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "In(activity_year" in plan or "EqualTo(activity_year" in plan


def test_filter_metro_keeps_every_code_of_the_metro(spark):
    lookup = spark.createDataFrame(
        [(1, "A one", "A", "01", "AA"), (2, "A two", "A", "02", "AB"), (3, "B", "B", "03", "BB")],
        "msa_md long, msa_name string, short_name string, state_fips string, state_abbr string",
    )
    rows = spark.createDataFrame([(1,), (2,), (3,), (None,)], "msa_md long")
    assert sorted(r.msa_md for r in R.filter_metro(rows, lookup, "A").collect()) == [1, 2]


def test_a_stopped_write_leaves_the_stored_table_readable(spark, tmp_path):
    place = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        tables.read_stored(spark, place)
    tables.replace_table(spark.range(3), place)
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.replace_table(broken, place)
    assert tables.read_stored(spark, place).count() == 3
    # The new rows may come from the table that they replace.
    assert tables.replace_table(tables.read_stored(spark, place).where("id > 0"), place).count() == 2
    assert tables.read_stored(spark, place).count() == 2
