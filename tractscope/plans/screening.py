"""Screens for action: unmet demand, lenders that avoid tracts, denial hot spots, and how far to trust the score."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractscope import schemas as S
from tractscope.functions import columns as C
from tractscope.operators.joins import null_safe_join
from tractscope.operators.ranking import percent_ranks, positions
from tractscope.operators.spatial import pairs_within
from tractscope.plans import marts as M
from tractscope.plans.analysis import ANALYSIS_CTE, TRACT_SCORE_HISTORY_SQL
from tractscope.plans.reports import REPORTS_CTE, metro_of_codes, top_order
from tractscope.plans.staging import STAGED_CTE
from tractscope.session import materialize

TRACT = ["census_tract", "msa_md"]

# ---------------------------------------------------------------- unmet demand

#: What two applications of one household have in common, whichever lender they went to.
APPLICANT = ["activity_year", "census_tract", "derived_race", "derived_ethnicity", "derived_sex", "applicant_age", "income"]


def unmet_demand(kept: DataFrame, minimum: int = S.MIN_APPLICATIONS) -> DataFrame:
    """Per tract of the mart, its denials by whether another lender apparently made the loan.

    A denial is served when some other lender originated a loan to a like applicant in the same tract
    and year. It is untraceable when its lender or part of what describes the applicant is
    missing, and unmet otherwise. Of all originations to like applicants only the smallest and
    the largest lender id are kept: one of them differs from the denying lender if any does.
    """
    traceable = F.lit(True)
    for c in ["lei", *APPLICANT]:
        traceable = traceable & F.col(c).isNotNull()
    # Spark sorts rows to find the first of some texts. Like applicants come together before, so that no task sorts all it reads.
    loans = kept.where((F.col("action_taken") == S.ACTION_ORIGINATED) & traceable).select(*APPLICANT, "lei").repartition(*APPLICANT)
    lenders = loans.groupBy(*APPLICANT).agg(F.min("lei").alias("_first"), F.max("lei").alias("_last"))
    denials = kept.where(F.col("action_taken") == S.ACTION_DENIED).join(lenders, APPLICANT, "left")  # nulls meet nothing
    served = F.coalesce(traceable & ((F.col("_first") != F.col("lei")) | (F.col("_last") != F.col("lei"))), F.lit(False))
    counts = denials.groupBy(*TRACT).agg(
        F.count_if(served).alias("served_denials"),
        F.count_if(~traceable).alias("untraceable_denials"),
        F.count_if(traceable & ~served).alias("unmet_denials"),
        F.count_if(traceable & ~served & F.col("is_collateral_denial")).alias("unmet_collateral_denials"),
    )
    tracts = M.tract_denials(kept, minimum).select(*TRACT, "total_applications", "total_denials")
    kinds = ["served_denials", "untraceable_denials", "unmet_denials", "unmet_collateral_denials"]
    rows = null_safe_join(tracts, counts, TRACT, "left").fillna(0, kinds)
    return rows.select(*tracts.columns, *kinds, C.safe_ratio("unmet_denials", "total_applications").alias("unmet_rate"))


UNMET_DEMAND_SQL = "WITH " + ANALYSIS_CTE + """,
known AS (
  SELECT *, TRY_CAST(derived_msa_md AS BIGINT) AS msa_md, TRY_CAST(action_taken AS BIGINT) AS action,
    concat_ws('|', activity_year, census_tract, derived_race, derived_ethnicity, derived_sex, applicant_age, income) AS who,
    lei IS NOT NULL AND activity_year IS NOT NULL AND census_tract IS NOT NULL AND derived_race IS NOT NULL AND derived_ethnicity IS NOT NULL
      AND derived_sex IS NOT NULL AND applicant_age IS NOT NULL AND income IS NOT NULL AS traceable
  FROM kept),
denials AS (
  SELECT d.*, traceable AND EXISTS (
      SELECT 1 FROM known o WHERE o.action = 1 AND o.traceable AND o.who = d.who AND o.lei <> d.lei) AS served
  FROM known d WHERE action = 3),
counts AS (
  SELECT census_tract, msa_md, count(*) FILTER (WHERE served) AS served_denials,
    count(*) FILTER (WHERE NOT traceable) AS untraceable_denials,
    count(*) FILTER (WHERE traceable AND NOT served) AS unmet_denials,
    count(*) FILTER (WHERE traceable AND NOT served AND denial_reason_1 = '4') AS unmet_collateral_denials
  FROM denials GROUP BY ALL)
SELECT t.census_tract, t.msa_md, t.total_applications, t.total_denials, coalesce(served_denials, 0) AS served_denials,
  coalesce(untraceable_denials, 0) AS untraceable_denials, coalesce(unmet_denials, 0) AS unmet_denials,
  coalesce(unmet_collateral_denials, 0) AS unmet_collateral_denials, coalesce(unmet_denials, 0)::DOUBLE / t.total_applications AS unmet_rate
FROM tract_denials t LEFT JOIN counts c ON c.census_tract IS NOT DISTINCT FROM t.census_tract AND c.msa_md = t.msa_md
"""

# ---------------------------------------------------------------- lenders that avoid tracts


def lender_redlining_screen(kept: DataFrame, demographics: DataFrame, lookup: DataFrame, size_factor: int = 2) -> DataFrame:
    """Per lender and metro, its share of applications from minority-majority tracts beside lenders of like size.

    Peers have between 1/``size_factor`` and ``size_factor`` times as many applications in the metro. Lenders of
    one size share their peers, so sums over peers are differences of running sums over the
    distinct sizes of a metro; no lender is paired with another.
    """
    tracts = demographics.where(F.col("minority_pct").isNotNull()).select("census_tract", (F.col("minority_pct") > 0.5).alias("_minority"))
    rows = kept.where(F.col("lei").isNotNull()).join(tracts, "census_tract").join(metro_of_codes(lookup), "msa_md")
    lenders = materialize(rows.groupBy("lei", "short_name").agg(F.count(F.lit(1)).alias("applications"), F.count_if("_minority").alias("minority_tract_applications")))

    sizes = lenders.groupBy("short_name", "applications").agg(
        F.count(F.lit(1)).alias("_lenders"), F.sum("applications").alias("_all"), F.sum("minority_tract_applications").alias("_some")
    )
    sums = ["_lenders", "_all", "_some"]

    def event(place: int, turn: int, *values) -> F.Column:
        """Where a size counts (turn 1), or where its peers begin (0) or end (2), on a scale of ``size_factor`` times the size."""
        return F.struct((F.col("applications") * place).alias("_at"), F.lit(turn).alias("_turn"), *[F.lit(v).cast("long").alias(n) if v == 0 else F.col(n) for n, v in zip(sums, values)])

    events = sizes.select("short_name", "applications", F.inline(F.array(event(1, 0, 0, 0, 0), event(size_factor, 1, 1, 1, 1), event(size_factor**2, 2, 0, 0, 0))))
    running = Window.partitionBy("short_name").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    events = events.select("short_name", "applications", "_turn", *[F.sum(n).over(running).alias(n) for n in sums])
    sign = F.when(F.col("_turn") == 2, 1).when(F.col("_turn") == 0, -1).otherwise(0)
    peers = events.groupBy("short_name", "applications").agg(*[F.sum(sign * F.col(n)).alias(n) for n in sums])

    both = lenders.join(peers, ["short_name", "applications"])
    both = both.withColumn("peer_share", C.safe_ratio(F.col("_some") - F.col("minority_tract_applications"), F.col("_all") - F.col("applications")))
    both = both.withColumn("minority_tract_share", C.safe_ratio("minority_tract_applications", "applications"))
    return both.select(
        "lei", "short_name", "applications", "minority_tract_applications", "minority_tract_share", (F.col("_lenders") - 1).alias("peers"), "peer_share",
        (F.col("minority_tract_share") - F.col("peer_share")).alias("share_gap"),
        (F.col("peer_share") * F.col("applications") - F.col("minority_tract_applications")).alias("shortfall"),
    )


LENDER_REDLINING_SCREEN_SQL = "WITH " + ANALYSIS_CTE + """,
lenders AS (
  SELECT lei, short_name, count(*) AS applications, count(*) FILTER (WHERE minority_pct > 0.5) AS minority_tract_applications
  FROM staged JOIN demographics USING (census_tract) JOIN codes USING (msa_md)
  WHERE lei IS NOT NULL AND minority_pct IS NOT NULL GROUP BY ALL),
peers AS (
  SELECT a.lei, a.short_name, count(*) AS peers, sum(b.minority_tract_applications)::DOUBLE / sum(b.applications) AS peer_share
  FROM lenders a JOIN lenders b ON a.short_name = b.short_name AND a.lei <> b.lei
    AND 2 * b.applications >= a.applications AND b.applications <= 2 * a.applications GROUP BY ALL)
SELECT l.lei, l.short_name, applications, minority_tract_applications, minority_tract_applications::DOUBLE / applications AS minority_tract_share,
  coalesce(peers, 0) AS peers, peer_share, minority_tract_applications::DOUBLE / applications - peer_share AS share_gap,
  peer_share * applications - minority_tract_applications AS shortfall
FROM lenders l LEFT JOIN peers p ON p.lei = l.lei AND p.short_name = l.short_name
"""

# ---------------------------------------------------------------- hot spots


def denial_hot_spots(points: DataFrame, scores: DataFrame, distance_km: float = 5.0, least_z: float = 1.96) -> DataFrame:
    """Map points whose surroundings have more collateral denials than chance explains (Getis-Ord Gi*).

    A point's surroundings are the points of its metro within ``distance_km``, itself included.
    ``z_score`` compares their mean rate with that of the whole metro; it is null where the
    surroundings are the whole metro or all its rates are equal.
    """
    rates = scores.select(*TRACT, C.safe_ratio("collateral_denials", "total_applications").alias("collateral_rate"))
    places = materialize(points.select("short_name", *TRACT, "lat", "lon").join(rates, TRACT))
    pairs = pairs_within(places, places, distance_km).where(F.col("a_short_name") == F.col("b_short_name"))
    own = pairs.groupBy(*[F.col(f"a_{c}").alias(c) for c in ("short_name", *TRACT, "collateral_rate")]).agg(
        F.count(F.lit(1)).alias("neighbors"), F.avg("b_collateral_rate").alias("neighborhood_rate")
    )
    rate = F.col("collateral_rate")
    metros = places.groupBy("short_name").agg(F.count(F.lit(1)).alias("_n"), F.avg(rate).alias("_mean"), F.stddev_pop(rate).alias("_spread"), (F.min(rate) < F.max(rate)).alias("_varied"))
    k, n = F.col("neighbors"), F.col("_n")
    z = k * (F.col("neighborhood_rate") - F.col("_mean")) / (F.col("_spread") * F.sqrt(k * (n - k) / (n - 1)))
    rows = own.join(metros, "short_name").withColumn("z_score", F.when(F.col("_varied") & (k < n), z))
    hot = F.coalesce(F.col("z_score") >= least_z, F.lit(False)).alias("is_hot_spot")
    return rows.select("short_name", *TRACT, "collateral_rate", "neighbors", "neighborhood_rate", "z_score", hot)


DENIAL_HOT_SPOTS_SQL = "WITH " + REPORTS_CTE + """,
points AS (
  SELECT short_name, census_tract, msa_md, lat, lon, collateral_denials::DOUBLE / total_applications AS collateral_rate
  FROM named_scores JOIN centroids USING (census_tract)),
metro AS (SELECT short_name, count(*) AS n, avg(collateral_rate) AS m, stddev_pop(collateral_rate) AS s,
                 min(collateral_rate) < max(collateral_rate) AS varied FROM points GROUP BY ALL),
near AS (
  SELECT a.short_name, a.census_tract, a.msa_md, a.collateral_rate, count(*) AS neighbors, avg(b.collateral_rate) AS neighborhood_rate
  FROM points a JOIN points b ON a.short_name = b.short_name AND 2 * 6371.0 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) <= 5 GROUP BY ALL),
found AS (
  SELECT near.*, CASE WHEN varied AND neighbors < n
    THEN neighbors * (neighborhood_rate - m) / (s * sqrt(neighbors * (n - neighbors)::DOUBLE / (n - 1))) END AS z_score
  FROM near JOIN metro USING (short_name))
SELECT *, coalesce(z_score >= 1.96, false) AS is_hot_spot FROM found
"""

# ---------------------------------------------------------------- trust in the score


def score_backtest(history: DataFrame, kept: DataFrame, years: tuple[int, int] = (2022, 2023), bands: int = 10) -> DataFrame:
    """Tracts in bands of their first year's score, the highest in band 1, with the denials of the year after.

    ``lift`` compares a band's rate of collateral denials with that of all bands together.
    """
    score = f"score_{years[0]}"
    scored = history.where(F.col(score).isNotNull()).select(*TRACT, score)
    placed = positions(scored, [F.col(score).desc(), *map(F.col, TRACT)], "_place")
    last = placed.agg(F.max("_place")).first()[0] or 1
    tracts = placed.select(*TRACT, score, (1 + F.floor(bands * (F.col("_place") - 1) / last)).cast("int").alias("band"))
    after = kept.where(F.col("activity_year") == years[1]).groupBy(*TRACT).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("action_taken") == S.ACTION_DENIED).alias("_denials"), F.count_if("is_collateral_denial").alias("_collateral")
    )
    sums = {"applications": "_n", "denials": "_denials", "collateral_denials": "_collateral"}
    rows = tracts.join(after, TRACT, "left").groupBy("band").agg(
        F.count(F.lit(1)).alias("tracts"), F.avg(score).alias(f"mean_{score}"), *[F.coalesce(F.sum(c), F.lit(0)).alias(f"{name}_{years[1]}") for name, c in sums.items()]
    )
    applications, denials, collateral = (f"{name}_{years[1]}" for name in sums)
    every = Window.partitionBy()  # one row per band
    whole = C.safe_ratio(F.sum(collateral).over(every), F.sum(applications).over(every))
    rate = C.safe_ratio(collateral, applications)
    return rows.select("*", C.safe_ratio(denials, applications).alias(f"denial_rate_{years[1]}"), rate.alias(f"collateral_rate_{years[1]}"), C.safe_ratio(rate, whole).alias("lift"))


SCORE_BACKTEST_SQL = f"""
WITH history AS ({TRACT_SCORE_HISTORY_SQL}),
after AS (
  WITH {STAGED_CTE}
  SELECT census_tract, msa_md, count(*) AS n, count(*) FILTER (WHERE action_taken = 3) AS d, count(*) FILTER (WHERE is_collateral_denial) AS c
  FROM staged WHERE activity_year = 2023 GROUP BY ALL),
placed AS (
  SELECT *, (1 + 10 * (row_number() OVER (ORDER BY score_2022 DESC, census_tract, msa_md) - 1) // count(*) OVER ())::INT AS band
  FROM history WHERE score_2022 IS NOT NULL),
bands AS (
  SELECT band, count(*) AS tracts, avg(score_2022) AS mean_score_2022, coalesce(sum(n), 0)::BIGINT AS applications_2023,
    coalesce(sum(d), 0)::BIGINT AS denials_2023, coalesce(sum(c), 0)::BIGINT AS collateral_denials_2023
  FROM placed LEFT JOIN after USING (census_tract, msa_md) GROUP BY band)
SELECT *, denials_2023 / nullif(applications_2023, 0)::DOUBLE AS denial_rate_2023,
  collateral_denials_2023 / nullif(applications_2023, 0)::DOUBLE AS collateral_rate_2023,
  (collateral_denials_2023 / nullif(applications_2023, 0)::DOUBLE)
    / nullif(sum(collateral_denials_2023) OVER () / nullif(sum(applications_2023) OVER (), 0)::DOUBLE, 0) AS lift
FROM bands
"""


def score_uncertainty(scores: DataFrame, redraws: int = 200, top: int = S.TOP_K, seed: int = 1) -> DataFrame:
    """How far chance alone could move each tract's score, and how often the tract is among the ``top``.

    Each redraw replaces the applications of every tract by equally many, drawn from its own with
    replacement; all tracts are then ranked and scored anew. Only the numbers of denials and of
    collateral denials can change, so two binomial draws stand for a tract's applications.
    Draws depend on the tract and ``seed`` alone, so a task that runs again repeats them.
    ``low_score`` and ``high_score`` are the 10% and 90% points of the redrawn scores.
    """

    def redraw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tract, code, n, rate, share in zip(*(batch[c] for c in (*TRACT, "total_applications", "denial_rate", "collateral_denial_pct"))):
                random = np.random.default_rng([seed, zlib.crc32(f"{tract} {code}".encode())])
                denials = random.binomial(n, rate, redraws)
                flagged = random.binomial(denials, 0.0 if pd.isna(share) else share)
                with np.errstate(invalid="ignore"):
                    yield pd.DataFrame({"census_tract": tract, "msa_md": code, "_redraw": np.arange(redraws), "denial_rate": denials / n, "_flagged": flagged, "_denials": denials})

    drawn = scores.select(*TRACT, "total_applications", "denial_rate", "collateral_denial_pct").mapInPandas(
        redraw, "census_tract string, msa_md long, _redraw long, denial_rate double, _flagged long, _denials long"
    ).withColumn("collateral_denial_pct", C.safe_ratio("_flagged", "_denials"))
    changing = {name: c for name, c in S.RANKED_MEASURES.items() if c in ("denial_rate", "collateral_denial_pct")}
    ranked = percent_ranks(drawn.select(*TRACT, "_redraw", *changing.values()), changing, by=["_redraw"])
    fixed = scores.select(*TRACT, "opportunity_score", *[r for r in S.RANKED_MEASURES if r not in changing])
    again = materialize(M.add_score(ranked.join(fixed.drop("opportunity_score"), TRACT)).select(*TRACT, "_redraw", "opportunity_score"))
    best = again.withColumn("_rank", F.row_number().over(Window.partitionBy("_redraw").orderBy(*top_order()))).where(F.col("_rank") <= top)
    best = best.groupBy(*TRACT).agg((F.count(F.lit(1)) / redraws).alias("top_share"))
    spread = again.groupBy(*TRACT).agg(F.percentile("opportunity_score", F.array(F.lit(0.1), F.lit(0.9))).alias("_points"))
    rows = fixed.join(spread, TRACT).join(best, TRACT, "left")
    return rows.select(*TRACT, "opportunity_score", F.col("_points")[0].alias("low_score"), F.col("_points")[1].alias("high_score"), F.coalesce("top_share", F.lit(0.0)).alias("top_share"))
