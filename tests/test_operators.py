"""Operators checked against brute force on small rows the tests build."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tractscope import schemas as S
from tractscope.operators.components import connected_components
from tractscope.operators.joins import null_safe_join
from tractscope.operators.ranking import approximate_percent_ranks, percent_ranks
from tractscope.operators.spatial import pairs_within
from tractscope.plans import ingest as I
from tractscope.sources import tables as T


def _values(n, seed, with_nulls=True, ties=True):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        if with_nulls and rnd.random() < 0.1:
            v = None
        elif ties:
            v = float(rnd.randint(0, 20)) / 4
        else:
            v = rnd.random()
        out.append((i, "g%d" % (i % 3), v, rnd.randint(1, 50)))
    return out


def _brute_rank(values):
    """(smaller values) / (n - 1), NULL lowest, ties shared."""
    n = len(values)
    key = [(-math.inf if v is None else v) for v in values]
    return [0.0 if n == 1 else sum(1 for w in key if w < k) / (n - 1) for k in key]


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_exact_ranks_equal_brute_force(spark, ranges):
    rows = _values(300, 7)
    df = spark.createDataFrame(rows, "id long, g string, v double, n long")
    got = percent_ranks(df, {"rv": "v", "rn": "n"}, method="exact", ranges=ranges)
    got = {r.id: (r.rv, r.rn) for r in got.collect()}
    want_v = _brute_rank([r[2] for r in rows])
    want_n = _brute_rank([float(r[3]) for r in rows])
    for i, r in enumerate(rows):
        assert got[r[0]][0] == pytest.approx(want_v[i], abs=1e-12)
        assert got[r[0]][1] == pytest.approx(want_n[i], abs=1e-12)


def test_exact_ranks_by_group_equal_window(spark):
    df = spark.createDataFrame(_values(400, 11), "id long, g string, v double, n long")
    exact = percent_ranks(df, {"rv": "v"}, by=["g"], method="exact", ranges=4).select("id", "rv")
    window = percent_ranks(df, {"rv": "v"}, by=["g"], method="window").select("id", F.col("rv").alias("w"))
    joined = exact.join(window, "id").collect()
    assert len(joined) == 400
    assert all(abs(r.rv - r.w) < 1e-12 for r in joined)


def test_ranks_of_one_row_and_hot_value(spark):
    one = spark.createDataFrame([(1, "a", None, 3)], "id long, g string, v double, n long")
    assert percent_ranks(one, {"rv": "v"}, method="exact").first().rv == 0.0
    # A third of the rows share one value: it must rank as a single tie.
    rows = [(i, "a", 5.0 if i % 3 == 0 else float(i), 1) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g string, v double, n long")
    got = {r.id: r.rv for r in percent_ranks(df, {"rv": "v"}, method="exact", ranges=5).collect()}
    want = _brute_rank([r[2] for r in rows])
    assert all(abs(got[r[0]] - want[i]) < 1e-12 for i, r in enumerate(rows))


def test_approximate_ranks_within_stated_error(spark):
    rows = _values(5000, 3) + _values(2000, 4, ties=False)
    rows = [(i, g, v, n) for i, (_, g, v, n) in enumerate(rows)]
    df = spark.createDataFrame(rows, "id long, g string, v double, n long")
    got = {r.id: r.rv for r in approximate_percent_ranks(df, {"rv": "v"}).collect()}
    want = _brute_rank([r[2] for r in rows])
    worst = max(abs(got[r[0]] - want[i]) for i, r in enumerate(rows))
    assert worst <= 0.01
    assert all(0.0 <= v <= 1.0 for v in got.values())


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x long")
    right = spark.createDataFrame([(None, 10), ("a", 20), ("b", 30)], "k string, y long")
    got = {(r.k, r.x, r.y) for r in null_safe_join(left, right, ["k"]).collect()}
    assert got == {(None, 1, 10), ("a", 2, 20)}


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def test_pairs_within_equals_brute_force(spark):
    rnd = random.Random(5)
    pts = []
    for i in range(250):
        # Clusters near the equator, mid latitudes, the date line and a pole.
        base = rnd.choice([(0.0, 10.0), (45.0, -93.0), (10.0, 179.99), (89.95, 0.0)])
        pts.append((f"p{i:03d}", base[0] + rnd.uniform(-0.05, 0.05), ((base[1] + rnd.uniform(-0.05, 0.05) + 180) % 360) - 180))
    pts.append(("nolat", None, 1.0))
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = {(r.a_id, r.b_id) for r in pairs_within(df, df, 3.0).collect()}
    want = {
        (a[0], b[0])
        for a in pts if a[1] is not None
        for b in pts if b[1] is not None
        if _haversine(a[1:], b[1:]) <= 3.0
    }
    assert got == want


def _components_brute(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(9)
    nodes = [f"n{i:03d}" for i in range(200)]
    # A long chain, a few random links and isolated nodes.
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 60)]
    edges += [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(60)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(ndf, edf).collect()}
    assert got == _components_brute(nodes, edges)


def test_only_files_that_repeat_a_line_are_deduplicated(spark):
    lines = [("once", n) for n in (-1, 0, 63, 64, 128)] + [("twice", n) for n in (1, 64, 65, 64)] + [("unnumbered", None)] * 2
    rows = spark.createDataFrame([(f, n, f"{f} {n}") for f, n in lines], "source_file string, line_no long, cell string")
    assert sorted(r.source_file for r in I.repeated_files(rows).collect()) == ["twice", "unnumbered"]
    assert sorted(map(tuple, I.deduplicate_lines(rows).collect()), key=str) == sorted(map(tuple, rows.distinct().collect()), key=str)
    # Rows of other files are not regrouped.
    once = I.deduplicate_lines(rows.where("source_file = 'once'"))
    assert once.count() == 5
    once.collect()
    assert "Exchange hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_applications_are_written_by_methods_that_the_jvm_compiles(spark, tmp_path, monkeypatch):
    limits, parquet = [], DataFrameWriter.parquet

    def write(writer, *args, **options):
        limits.append(int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")))
        return parquet(writer, *args, **options)

    before = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    rows = spark.createDataFrame([("2022", "a.csv")], "activity_year string, source_file string")
    rows = rows.withColumns({c: F.lit("1") for c in S.RAW_DATA_COLUMNS if c != "activity_year"}).withColumn("load_year", F.lit("2022"))
    files = spark.createDataFrame([("a.csv", 2022, 1, 0, 1, None, 9, "activity_year")], T.EXTRACT_FILES_SCHEMA)
    assert I.store_applications(rows, files, str(tmp_path / "raw")).path == str(tmp_path / "raw")
    assert limits[0] <= 8000  # bytes; the JVM only interprets larger methods
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == before
