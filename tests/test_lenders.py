"""Site plans compared with a plain search over all places, and how loans are counted per lender."""

from __future__ import annotations

import math

from conftest import folder

from tractscope import queries as Q
from tractscope.pipeline import Inputs
from tractscope.plans import analysis as A
from tractscope.plans import lenders as LN


def _km(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def test_sites_are_those_of_a_plain_greedy_search(spark):
    where = folder("sf0.01")
    scores = Q.opportunity_scores(spark, where)
    centroids = Inputs(spark, where).centroids()
    places = {r.census_tract: (r.lat, r.lon) for r in centroids.collect() if r.lat is not None and r.lon is not None}
    demand = {}
    for r in scores.collect():
        if r.census_tract in places:
            demand[r.census_tract] = demand.get(r.census_tract, 0) + r.collateral_denials
    near = {a: {b for b in demand if _km(places[a], places[b]) <= 5} for a in demand}
    left, want = set(demand), []
    while len(want) < 10:
        best = min(near, key=lambda a: (-sum(demand[b] for b in near[a] & left), a))
        new = near[best] & left
        if not sum(demand[b] for b in new):
            break
        left -= new
        reached = sum(d for t, d in demand.items() if t not in left)
        want.append((len(want) + 1, best, len(new), sum(demand[b] for b in new), reached / sum(demand.values())))
    got = LN.lender_site_plan(scores, centroids).collect()
    assert want and [(r.site, r.census_tract, r.new_tracts, r.new_denials, r.reached_share) for r in got] == want
    assert LN.lender_site_plan(scores.limit(0), centroids).count() == 0


def test_loans_are_dealt_out_before_they_are_counted_per_lender(spark):
    tract = "03009017900"
    kept = spark.createDataFrame([(tract, 18340, x, a) for x, a in [("a", 1), ("a", 1), ("b", 1), ("b", 3), (None, 1)]], "census_tract string, msa_md long, lei string, action_taken long")
    scores = spark.createDataFrame([(tract, 18340, 0.9, 5)], "census_tract string, msa_md long, opportunity_score double, total_applications long")
    lookup = spark.createDataFrame([(18340, "Ferncastle")], "msa_md long, short_name string")
    share, reach, gaps = A.lender_market_share(kept, scores), A.lender_tract_reach(kept, scores, lookup), A.lender_coverage_gaps(kept, scores, lookup)
    assert [(r.originations, r.lenders, r.top_lei) for r in share.collect()] == [(3, 2, "a")]
    assert sorted((r.lei, r.originations, r.high_tracts_served) for r in reach.collect()) == [("a", 2, 1), ("b", 1, 1)]
    assert [(r.originations, r.lenders) for r in gaps.collect()] == [(3, 2)]
    for rows in (share, reach, gaps):
        steps = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
        counting = next(i for i, s in enumerate(steps) if "lei#" in s and "functions=[partial_count(1)]" in s)
        assert "Exchange hashpartitioning" in next(s for s in steps[counting:] if "Exchange" in s or "Scan" in s)
