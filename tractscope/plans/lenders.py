"""Reports for lenders: who drives collateral denials, how groups of like risk fare, and where to open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope import schemas as S
from tractscope.functions import columns as C
from tractscope.operators.spatial import pairs_within
from tractscope.plans import marts as M
from tractscope.plans.analysis import ANALYSIS_CTE, income_band
from tractscope.plans.reports import attach_centroids, drop_unlocated, metro_of_codes, metro_skeleton
from tractscope.session import materialize

TOP, LONG_TAIL = "Top", "Long tail"
LENDER_SIZES = [TOP, LONG_TAIL]


def top_lenders(kept: DataFrame, k: int = 10) -> DataFrame:
    """The k lenders with the most applications, ties to the smaller id."""
    volumes = kept.where(F.col("lei").isNotNull()).groupBy("lei").agg(F.count(F.lit(1)).alias("_rows"))
    return volumes.orderBy(F.col("_rows").desc(), "lei").limit(k).select("lei")


def tract_denials_by_lender_size(kept: DataFrame, k: int = 10, minimum: int = S.MIN_APPLICATIONS) -> DataFrame:
    """The tract mart with two rows per tract: the k largest lenders, and all others.

    An application without a lender counts with the others. The volume threshold is that
    of the whole tract, so a class may have few applications, or none.
    """
    top = top_lenders(kept, k).withColumn("_top", F.lit(True))
    # At most k rows, so every task can hold them.
    sized = kept.join(F.broadcast(top), "lei", "left").withColumn("lender_size", F.when(F.col("_top"), TOP).otherwise(LONG_TAIL))
    classes = sized.groupBy("census_tract", "msa_md", "lender_size").agg(*M.denial_counters())
    tracts = classes.groupBy("census_tract", "msa_md").agg(
        F.sum("total_applications").alias("_all"),
        F.sum("collateral_denials").alias("_collateral"),
        F.map_from_entries(F.collect_list(F.struct("lender_size", F.struct(*S.COUNTER_COLUMNS)))).alias("_by_size"),
    )
    rows = tracts.where(F.col("_all") >= minimum).withColumn("lender_size", F.explode(F.array(*map(F.lit, LENDER_SIZES))))
    own = F.try_element_at("_by_size", F.col("lender_size"))
    rows = rows.select(
        "census_tract", "msa_md", "lender_size", "_collateral", *[F.coalesce(own[c], F.lit(0)).alias(c) for c in S.COUNTER_COLUMNS]
    )
    share = C.safe_ratio("collateral_denials", "_collateral").alias("collateral_share")
    rows = rows.withColumn("collateral_share", share)
    return M.finish_tract_denials(rows, ("lender_size", "collateral_share"), minimum=0).select(
        "census_tract", "msa_md", "lender_size", *S.TRACT_DENIAL_COLUMNS[2:], "collateral_share"
    )


# ---------------------------------------------------------------- like risk

#: Upper ends of the loan-to-value bands, in percent; a last band lies above them.
LOAN_TO_VALUE_ENDS = (80, 90, 95)


def adjusted_denial_gap(kept: DataFrame, lookup: DataFrame) -> DataFrame:
    """Denial gaps per metro between minority and white applicants of like credit risk.

    Applications are alike if they share the income band, debt-to-income ratio, loan type
    and loan-to-value band. Only such strata with applicants of both groups count. Both
    groups' rates are means over the strata, weighted by the minority applications, so the
    white rate is what minority applicants would meet if they were treated as their peers.
    """
    value = F.when(C.is_plain_decimal("loan_to_value_ratio"), F.col("loan_to_value_ratio").try_cast("double"))
    band = F.size(F.filter(F.array(*map(F.lit, LOAN_TO_VALUE_ENDS)), lambda end: end < value))
    known = kept.withColumn("income_band", income_band(F.col("income"))).where(
        (F.col("income_band") != "unknown") & (F.col("debt_to_income_ratio") != "Exempt") & value.isNotNull() & F.col("loan_type").isNotNull()
    )
    denied = F.col("action_taken") == S.ACTION_DENIED
    counts = []
    for name, group in (("m", S.GROUP_MINORITY), ("w", S.GROUP_WHITE)):
        own = F.col("race_group") == group
        counts += [
            F.count_if(own).alias(name), F.count_if(own & denied).alias(f"{name}_denied"),
            F.count_if(own & F.col("is_collateral_denial")).alias(f"{name}_collateral"),
        ]
    strata = (
        known.withColumn("loan_to_value_band", band).join(metro_of_codes(lookup), "msa_md")
        .groupBy("short_name", "income_band", "debt_to_income_ratio", "loan_type", "loan_to_value_band").agg(*counts)
        .where("m > 0 AND w > 0")
    )

    def rate(group: str, what: str) -> F.Column:
        return F.sum(F.col("m") * F.col(f"{group}_{what}") / F.col(group)) / F.sum("m")

    rates = strata.groupBy("short_name").agg(
        F.count(F.lit(1)).alias("strata"), F.sum("m").alias("minority_applications"), F.sum("w").alias("white_applications"),
        rate("m", "denied").alias("minority_denial_rate"), rate("w", "denied").alias("white_denial_rate"),
        rate("m", "collateral").alias("minority_collateral_rate"), rate("w", "collateral").alias("white_collateral_rate"),
    )
    totals = ["strata", "minority_applications", "white_applications"]
    return metro_skeleton(lookup).join(rates, "short_name", "left").select(
        "short_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in totals],
        "minority_denial_rate", "white_denial_rate", (F.col("minority_denial_rate") - F.col("white_denial_rate")).alias("denial_gap"),
        "minority_collateral_rate", "white_collateral_rate",
        (F.col("minority_collateral_rate") - F.col("white_collateral_rate")).alias("collateral_gap"),
    )


# ---------------------------------------------------------------- sites

SITE_SCHEMA = "site int, census_tract string, tract_name string, new_tracts long, new_denials long, reached_share double"


def lender_site_plan(scores: DataFrame, centroids: DataFrame, sites: int = 10, distance_km: float = 5.0) -> DataFrame:
    """Places for a new lender that together reach the most collateral denials nearby.

    Sites are chosen one by one: each is the tract whose surroundings hold the most
    collateral denials that no earlier site reaches, ties to the smaller tract id. Every
    step is one grouping over the pairs of near tracts, of which only the winner comes to
    the driver. Choosing ends early when nothing is left to reach.
    """
    spark = scores.sparkSession
    tracts = materialize(
        drop_unlocated(attach_centroids(scores, centroids)).groupBy("census_tract").agg(
            F.sum("collateral_denials").alias("demand"), F.min("tract_name").alias("tract_name"),
            F.min("lat").alias("lat"), F.min("lon").alias("lon"),
        )
    )
    near = pairs_within(tracts.select("census_tract", "tract_name", "lat", "lon"), tracts.select("census_tract", "demand", "lat", "lon"), distance_km)
    near = materialize(near.select(F.col("a_census_tract").alias("place"), F.col("a_tract_name").alias("tract_name"), F.col("b_census_tract").alias("tract"), F.col("b_demand").alias("demand")))
    whole = tracts.agg(F.sum("demand")).first()[0]
    chosen, reached = [], 0
    while len(chosen) < sites:
        served = near.where(F.col("place").isin([c[1] for c in chosen])).select("tract").distinct()
        gains = near.join(served, "tract", "left_anti").groupBy("place").agg(
            F.min("tract_name").alias("tract_name"), F.count(F.lit(1)).alias("tracts"), F.sum("demand").alias("denials")
        )
        best = gains.where("denials > 0").orderBy(F.col("denials").desc(), "place").first()
        if best is None:
            break
        reached += best.denials
        chosen.append((len(chosen) + 1, best.place, best.tract_name, best.tracts, best.denials, reached / whole))
    return spark.createDataFrame(chosen, SITE_SCHEMA)


# ---------------------------------------------------------------- reference SQL

TRACT_DENIALS_BY_LENDER_SIZE_SQL = "WITH " + ANALYSIS_CTE + f""",
top AS (SELECT lei FROM staged WHERE lei IS NOT NULL GROUP BY lei ORDER BY count(*) DESC, lei LIMIT 10),
sized AS (SELECT *, CASE WHEN lei IN (SELECT lei FROM top) THEN 'Top' ELSE 'Long tail' END AS lender_size FROM staged),
per_class AS (SELECT census_tract, msa_md, lender_size, {M.COUNTERS_SQL} FROM sized GROUP BY ALL)
SELECT d.census_tract, d.msa_md, k.lender_size,
  {", ".join(f"coalesce(c.{n}, 0) AS {n}" for n in S.TRACT_DENIAL_COLUMNS[2:5])}, c.denial_rate, c.collateral_denial_pct,
  {", ".join(f"coalesce(c.{n}, 0) AS {n}" for n in S.TRACT_DENIAL_COLUMNS[7:])},
  coalesce(c.collateral_denials, 0) / NULLIF(d.collateral_denials, 0) AS collateral_share
FROM tract_denials d CROSS JOIN (VALUES ('Top'), ('Long tail')) k(lender_size)
LEFT JOIN per_class c ON c.census_tract IS NOT DISTINCT FROM d.census_tract AND c.msa_md = d.msa_md AND c.lender_size = k.lender_size
"""

ADJUSTED_DENIAL_GAP_SQL = "WITH " + ANALYSIS_CTE + """,
known AS (
  SELECT c.short_name, debt_to_income_ratio, loan_type, least(income::BIGINT // 50, 3) AS income_step,
    CASE WHEN loan_to_value_ratio::DOUBLE <= 80 THEN 1 WHEN loan_to_value_ratio::DOUBLE <= 90 THEN 2
         WHEN loan_to_value_ratio::DOUBLE <= 95 THEN 3 ELSE 4 END AS value_step,
    race_group = 'Minority' AS minority, (action_taken = 3)::INTEGER AS denied, is_collateral_denial::INTEGER AS collateral
  FROM staged JOIN codes c USING (msa_md)
  WHERE CASE WHEN regexp_full_match(income, '-?[0-9]+') THEN income::BIGINT >= 0 END
    AND debt_to_income_ratio <> 'Exempt' AND loan_type IS NOT NULL AND regexp_full_match(loan_to_value_ratio, '[0-9]+([.][0-9]+)?')),
strata AS (
  SELECT short_name, count(*) FILTER (WHERE minority) AS m, count(*) FILTER (WHERE NOT minority) AS w,
    avg(denied) FILTER (WHERE minority) AS md, avg(denied) FILTER (WHERE NOT minority) AS wd,
    avg(collateral) FILTER (WHERE minority) AS mc, avg(collateral) FILTER (WHERE NOT minority) AS wc
  FROM known GROUP BY short_name, debt_to_income_ratio, loan_type, income_step, value_step HAVING m > 0 AND w > 0),
rates AS (
  SELECT short_name, count(*) AS strata, sum(m) AS minority, sum(w) AS white, sum(m * md) / sum(m) AS md, sum(m * wd) / sum(m) AS wd,
    sum(m * mc) / sum(m) AS mc, sum(m * wc) / sum(m) AS wc
  FROM strata GROUP BY short_name)
SELECT short_name, coalesce(strata, 0) AS strata, coalesce(minority, 0)::BIGINT AS minority_applications,
  coalesce(white, 0)::BIGINT AS white_applications, md AS minority_denial_rate, wd AS white_denial_rate, md - wd AS denial_gap,
  mc AS minority_collateral_rate, wc AS white_collateral_rate, mc - wc AS collateral_gap
FROM metros LEFT JOIN rates USING (short_name)
"""
