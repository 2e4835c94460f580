"""Approximate queries, clusters and the model, checked against exact answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from compare import duck
from conftest import folder
from tractscope import queries as Q
from tractscope.pipeline import Inputs
from tractscope.plans import geo as G
from tractscope.plans import reports as R
from tractscope.plans.marts import OPPORTUNITY_SCORES_SQL
from tractscope.plans.reports import MAP_POINTS_SQL
from tractscope.plans.staging import STAGED_CTE


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_amount_quantiles_within_rank_error(spark, data):
    where = folder(data)
    amounts = {}
    for code, amount in duck(where).execute("WITH " + STAGED_CTE + " SELECT msa_md, loan_amount FROM staged").fetchall():
        amounts.setdefault(code, []).append(amount)
    got = Q.approx_loan_amount_quantiles(spark, where).collect()
    assert {r.msa_md for r in got} == set(amounts)
    for r in got:
        values = amounts[r.msa_md]
        assert r.n == len(values)
        present = [v for v in values if v is not None]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in present if x < v)
            at_or_below = sum(1 for x in present if x <= v)
            assert below <= (q + 0.01) * len(present) and at_or_below >= (q - 0.01) * len(present)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_distinct_lenders_within_error(spark, data):
    where = folder(data)
    sql = "WITH " + STAGED_CTE + """
        SELECT census_tract, msa_md, count(*) AS n, count(DISTINCT lei) AS lenders FROM staged
        GROUP BY ALL HAVING count(*) >= 10"""
    exact = {(t, m): (n, k) for t, m, n, k in duck(where).execute(sql).fetchall()}
    got = {(r.census_tract, r.msa_md): (r.total_applications, r.approx_lenders) for r in Q.approx_distinct_lenders(spark, where).collect()}
    assert set(got) == set(exact)
    for key, (n, approx) in got.items():
        assert n == exact[key][0]
        assert abs(approx - exact[key][1]) <= 0.1 * exact[key][1] + 1


def test_approximate_scores_within_error(spark):
    where = folder("sf0.01")
    con = duck(where)
    rel = con.execute(OPPORTUNITY_SCORES_SQL)
    names = [d[0] for d in rel.description]
    exact = {(r[0], r[1]): dict(zip(names, r)) for r in rel.fetchall()}
    got = Q.approx_percentile_ranks(spark, where).collect()
    assert {(r.census_tract, r.msa_md) for r in got} == set(exact)
    for r in got:
        e = exact[(r.census_tract, r.msa_md)]
        for c in ("denial_rate_rank", "collateral_rank", "volume_rank", "minority_rank"):
            assert abs(r[c] - e[c]) <= 0.01 and 0 <= r[c] <= 1
        assert abs(r.opportunity_score - e["opportunity_score"]) <= 0.011


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def _clusters_brute(points, threshold, link_km):
    best, apps, loc = {}, {}, {}
    for tract, lat, lon, score, volume in points:
        best[tract] = max(best.get(tract, score), score)
        apps[tract] = max(apps.get(tract, volume), volume)
        loc[tract] = (lat, lon)
    nodes = sorted(t for t in best if best[t] >= threshold)
    comp = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if a < b and _haversine(loc[a], loc[b]) <= link_km:
                    m = min(comp[a], comp[b])
                    if comp[a] != m or comp[b] != m:
                        comp[a] = comp[b] = m
                        changed = True
    size, total = {}, {}
    for n in nodes:
        size[comp[n]] = size.get(comp[n], 0) + 1
        total[comp[n]] = total.get(comp[n], 0) + int(apps[n])
    return {n: (comp[n], size[comp[n]], total[comp[n]]) for n in nodes}


@pytest.mark.parametrize("threshold", [0.7, 0.35])
def test_clusters_equal_brute_force(spark, threshold):
    where = folder("sf0.01")
    rows = duck(where).execute(
        "WITH q AS (" + MAP_POINTS_SQL + ") SELECT census_tract, lat, lon, opportunity_score, total_applications FROM q"
    ).fetchall()
    want = _clusters_brute(rows, threshold, 3.0)
    t = Inputs(spark, where)
    got = G.opportunity_clusters(R.map_points(t.scores(), t.centroids(), t.lookup), threshold=threshold).collect()
    assert {r.census_tract: (r.cluster_id, r.cluster_size, r.cluster_applications) for r in got} == want


def test_denial_model_holds_out_2023_and_ranks_well(spark):
    where = folder("sf0.01")
    t = Inputs(spark, where)
    from tractscope.plans import model as MD

    kept = t.staged(MD.MODEL_INPUTS)
    fitted = MD.train_and_score(kept)
    assert fitted.auc >= 0.65
    scored = fitted.scored
    n_2023 = kept.where("activity_year = 2023").count()
    assert scored.count() == n_2023
    assert scored.where("denial_probability < 0 or denial_probability > 1 or denial_probability is null").count() == 0
    assert not set(MD.EXCLUDED_COLUMNS) & set(MD.CATEGORICAL_FEATURES + MD.NUMERIC_FEATURES)


# ---------------------------------------------------------------- score uncertainty

def test_redrawn_scores_match_a_plain_simulation(spark):
    """Every application is drawn anew, one by one, and all tracts are ranked again."""
    place = folder("sf0.001")
    scores = Q.opportunity_scores(spark, place).toPandas()
    found = Q.score_uncertainty(spark, place).toPandas().set_index(["census_tract", "msa_md"])
    assert len(found) == len(scores)
    assert (found["low_score"] <= found["high_score"]).all()
    assert found["top_share"].sum() == pytest.approx(min(50, len(scores)))

    random, redraws = np.random.default_rng(5), 1000
    n = scores["total_applications"].to_numpy()
    denied = np.rint(scores["denial_rate"] * n).astype(int)
    flagged = np.rint(scores["collateral_denial_pct"].fillna(0) * denied).astype(int)
    kinds = [np.r_[np.full(f, 2), np.full(d - f, 1), np.zeros(a - d, int)] for a, d, f in zip(n, denied, flagged)]
    again = np.empty((redraws, len(n)))
    for k in range(redraws):
        drawn = [random.choice(one, len(one)) for one in kinds]
        some = np.array([(one > 0).sum() for one in drawn])
        share = np.array([(one == 2).sum() / max((one > 0).sum(), 1) if (one > 0).any() else -1 for one in drawn])
        ranks = [np.searchsorted(np.sort(v), v) / max(len(v) - 1, 1) for v in (some / n, share)]
        again[k] = np.floor((0.3 * ranks[0] + 0.3 * ranks[1] + 0.2 * scores["volume_rank"] + 0.2 * scores["minority_rank"]) * 1000 + 0.5) / 1000
    keys = list(zip(scores["census_tract"], scores["msa_md"]))
    for q, column in ((0.1, "low_score"), (0.9, "high_score")):
        value = found.loc[keys, column].to_numpy()
        right = ((again < value - 1e-9).mean(0) <= q + 0.06) & ((again <= value + 1e-9).mean(0) >= q - 0.06)
        assert right.mean() >= 0.95
