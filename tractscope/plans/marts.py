"""The tract denial mart and the opportunity score mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractscope import schemas as S
from tractscope.functions import columns as C
from tractscope.operators.ranking import approximate_percent_ranks, percent_ranks, positions
from tractscope.plans.staging import DEMOGRAPHICS_RAW_CTE, STAGED_CTE
from tractscope.session import materialize


def denial_counters() -> list[Column]:
    """Every counter of the tract mart as one list of aggregate expressions.

    They run in a single grouping, so the mart shuffles once; Spark splits the
    aggregate into a partial (map-side) and a final step. Each counter is one
    SQL expression, so building the list costs one call per counter.
    """
    denied = f"action_taken = {S.ACTION_DENIED}"
    minority = f"race_group = '{S.GROUP_MINORITY}'"
    white = f"race_group = '{S.GROUP_WHITE}'"
    by_name = {name: code for code, name, _ in S.REASONS}
    conditions = {
        "total_denials": denied,
        "total_originated": f"action_taken = {S.ACTION_ORIGINATED}",
        "collateral_flagged": "is_collateral_denial",
        "minority_denials": f"{denied} AND {minority}",
        "white_denials": f"{denied} AND {white}",
        "minority_collateral_denials": f"is_collateral_denial AND {minority}",
        "white_collateral_denials": f"is_collateral_denial AND {white}",
        **{
            name: f"{denied} AND denial_reason_1 = '{by_name[name]}'"
            for name in ("dti_denials", "credit_history_denials", "collateral_denials", "employment_denials", "insufficient_cash_denials")
        },
    }
    return [F.expr("count(1) AS total_applications")] + [
        F.expr(f"count_if(coalesce({cond}, false)) AS {name}") for name, cond in conditions.items()
    ]


def require_min_applications(df: DataFrame, minimum: int = S.MIN_APPLICATIONS) -> DataFrame:
    """Keeps groups with at least ``minimum`` applications."""
    return df.where(F.col("total_applications") >= minimum)


def finish_tract_denials(counts: DataFrame, keys: Sequence[str] = ("census_tract", "msa_md"), minimum: int = S.MIN_APPLICATIONS) -> DataFrame:
    """Applies the volume threshold and derives the two rates from stored counters."""
    out = require_min_applications(counts, minimum)
    out = out.withColumn("denial_rate", C.safe_ratio("total_denials", "total_applications"))
    out = out.withColumn("collateral_denial_pct", C.safe_ratio("collateral_flagged", "total_denials"))
    extra = [k for k in keys if k not in ("census_tract", "msa_md")]
    return out.select(*extra, *S.TRACT_DENIAL_COLUMNS)


#: Staged columns that the tract mart is counted from.
MART_INPUTS = ("census_tract", "msa_md", "action_taken", "denial_reason_1", "race_group", "is_collateral_denial")


def tract_denials(staged: DataFrame, minimum: int = S.MIN_APPLICATIONS, by_year: bool = False) -> DataFrame:
    """Per (tract, metro code): volume, denial rate, collateral share and denial counts.

    Years are pooled unless ``by_year``. A NULL tract forms its own group per code.
    Groups with fewer than ``minimum`` applications are dropped.
    """
    keys = (["activity_year"] if by_year else []) + ["census_tract", "msa_md"]
    counts = staged.groupBy(*keys).agg(*denial_counters())
    return finish_tract_denials(counts, keys, minimum)


def join_demographics(denials: DataFrame, demographics: DataFrame) -> DataFrame:
    """Inner join on the tract id; NULL and unmatched tracts drop out."""
    demo = demographics.select(
        "census_tract", "total_population", "median_household_income", "median_home_value",
        "minority_pct", "state_abbr", "tract_name",
    )
    return denials.drop("total_denials", "total_originated").join(demo, "census_tract")


def add_score(df: DataFrame, weights: Sequence[float] = S.DEFAULT_WEIGHTS, name: str = "opportunity_score") -> DataFrame:
    return df.withColumn(name, C.weighted_score(list(S.RANKED_MEASURES), weights))


def opportunity_scores(
    denials: DataFrame,
    demographics: DataFrame,
    weights: Sequence[float] = S.DEFAULT_WEIGHTS,
    method: str = "exact",
) -> DataFrame:
    """The score mart: tract denials joined to demographics, ranked and scored.

    Ranks are taken over all joined rows together (not per metro): denial rate,
    collateral share, volume and minority share, NULL lowest, ties shared. The
    joined rows are written to the checkpoint folder first, so the ranking jobs
    read them instead of recomputing the upstream plan.
    """
    joined = materialize(join_demographics(denials, demographics))
    ranked = percent_ranks(joined, S.RANKED_MEASURES, method=method)
    return add_score(ranked, weights).select(*S.SCORE_COLUMNS)


def metro_opportunity_scores(
    denials: DataFrame,
    demographics: DataFrame,
    lookup: DataFrame,
    weights: Sequence[float] = S.DEFAULT_WEIGHTS,
    method: str = "exact",
) -> DataFrame:
    """Scores with every rank taken within the tract's metro name.

    A metro with two codes ranks them together.
    """
    names = lookup.select("msa_md", "short_name").distinct()
    joined = materialize(join_demographics(denials, demographics).join(names, "msa_md"))
    ranked = percent_ranks(joined, S.RANKED_MEASURES, by=["short_name"], method=method)
    return add_score(ranked, weights).select(
        "short_name", "census_tract", "msa_md", "total_applications", "denial_rate", "collateral_denial_pct",
        "minority_pct", "tract_name", *S.RANKED_MEASURES, "opportunity_score",
    )


def approximate_opportunity_scores(denials: DataFrame, demographics: DataFrame, weights: Sequence[float] = S.DEFAULT_WEIGHTS) -> DataFrame:
    """Scores from approximate global ranks (rank error about 0.001), for very large inputs."""
    joined = join_demographics(denials, demographics)
    ranked = approximate_percent_ranks(joined, S.RANKED_MEASURES)
    return add_score(ranked, weights).select("census_tract", "msa_md", *S.RANKED_MEASURES, "opportunity_score")


def custom_weight_scores(scores: DataFrame, weights: Sequence[float] = (0.25, 0.25, 0.25, 0.25)) -> DataFrame:
    """Each tract's score under other weights for the same ranks, and the change."""
    out = add_score(scores, weights, "score")
    return out.select("census_tract", "msa_md", "score", (F.col("score") - F.col("opportunity_score")).alias("score_change"))


def check_metro_coverage(lookup: DataFrame, denials: DataFrame) -> DataFrame:
    """Lookup codes with no tract in the tract mart; an empty result means all loaded."""
    present = denials.select("msa_md").distinct()
    return (
        lookup.select("msa_md", "short_name").distinct()
        .join(present, "msa_md", "left_anti")
    )


def mart_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per tract, score, rank and denial rate in two versions of the score mart, and their changes.

    The rank is the tract's position in its version, best score first. A tract that only
    one version has gets null for the other and for the changes.
    """

    def side(scores: DataFrame, name: str) -> DataFrame:
        order = [F.col("opportunity_score").desc(), F.col("census_tract"), F.col("msa_md")]
        placed = positions(scores.select("census_tract", "msa_md", "opportunity_score", "denial_rate"), order, f"{name}_rank")
        return placed.withColumnsRenamed({"opportunity_score": f"{name}_score", "denial_rate": f"{name}_denial_rate"})

    both = side(old, "old").join(side(new, "new"), ["census_tract", "msa_md"], "full")
    columns = ["census_tract", "msa_md"]
    for measure in ("score", "rank", "denial_rate"):
        change = F.col(f"new_{measure}") - F.col(f"old_{measure}")
        columns += [f"old_{measure}", f"new_{measure}", change.alias(f"{measure}_change")]
    return both.select(*columns)


# ---------------------------------------------------------------- incremental counters

def tract_counters(staged: DataFrame) -> DataFrame:
    """Threshold-free counters per (tract, code); a NULL tract is a key of its own."""
    return staged.groupBy("census_tract", "msa_md").agg(*denial_counters())


def add_counters(store: DataFrame) -> DataFrame:
    """Sums the counters of all merged batches per (tract, code)."""
    return store.groupBy("census_tract", "msa_md").agg(*[F.sum(c).cast("long").alias(c) for c in S.COUNTER_COLUMNS])


def tracts_lost_at_join(denials: DataFrame, demographics_raw: DataFrame, demographics: DataFrame) -> DataFrame:
    """Tract-mart groups that get no score, and why they fall out at the demographic join."""
    staged_ids = demographics.select(F.col("census_tract").alias("_staged")).distinct()
    raw_ids = demographics_raw.select(C.pad_tract_id("census_tract").alias("_raw")).distinct()
    lost = denials.join(staged_ids, denials["census_tract"] == F.col("_staged"), "left_anti")
    lost = lost.join(raw_ids, lost["census_tract"] == F.col("_raw"), "left")
    reason = (
        F.when(F.col("census_tract").isNull(), F.lit("null tract"))
        .when(F.col("_raw").isNotNull(), F.lit("unpopulated"))
        .otherwise(F.lit("no demographics"))
    )
    return lost.select("census_tract", "msa_md", "total_applications", reason.alias("reason"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the marts. NULLs rank lowest, so every window says NULLS FIRST.

COUNTERS_SQL = """
  count(*) AS total_applications,
  count(*) FILTER (WHERE action_taken = 3) AS total_denials,
  count(*) FILTER (WHERE action_taken = 1) AS total_originated,
  count(*) FILTER (WHERE action_taken = 3)::DOUBLE / count(*) AS denial_rate,
  (count(*) FILTER (WHERE is_collateral_denial))::DOUBLE / NULLIF(count(*) FILTER (WHERE action_taken = 3), 0) AS collateral_denial_pct,
  count(*) FILTER (WHERE action_taken = 3 AND race_group = 'Minority') AS minority_denials,
  count(*) FILTER (WHERE action_taken = 3 AND race_group = 'White Non-Hispanic') AS white_denials,
  count(*) FILTER (WHERE is_collateral_denial AND race_group = 'Minority') AS minority_collateral_denials,
  count(*) FILTER (WHERE is_collateral_denial AND race_group = 'White Non-Hispanic') AS white_collateral_denials,
  count(*) FILTER (WHERE action_taken = 3 AND denial_reason_1 = '1') AS dti_denials,
  count(*) FILTER (WHERE action_taken = 3 AND denial_reason_1 = '3') AS credit_history_denials,
  count(*) FILTER (WHERE action_taken = 3 AND denial_reason_1 = '4') AS collateral_denials,
  count(*) FILTER (WHERE action_taken = 3 AND denial_reason_1 = '2') AS employment_denials,
  count(*) FILTER (WHERE action_taken = 3 AND denial_reason_1 = '5') AS insufficient_cash_denials
"""

TRACT_DENIALS_CTE = STAGED_CTE + "," + DEMOGRAPHICS_RAW_CTE + f""",
tract_denials AS (
  SELECT census_tract, msa_md, {COUNTERS_SQL}
  FROM staged GROUP BY census_tract, msa_md HAVING count(*) >= 10)
"""

TRACT_DENIALS_SQL = "WITH " + TRACT_DENIALS_CTE + "SELECT * FROM tract_denials"

TRACT_DENIALS_BY_YEAR_SQL = "WITH " + STAGED_CTE + f"""
SELECT activity_year, census_tract, msa_md, {COUNTERS_SQL}
FROM staged GROUP BY activity_year, census_tract, msa_md HAVING count(*) >= 10
"""

_RANKS_SQL = """
  percent_rank() OVER (PARTITION BY {part} ORDER BY denial_rate ASC NULLS FIRST) AS denial_rate_rank,
  percent_rank() OVER (PARTITION BY {part} ORDER BY collateral_denial_pct ASC NULLS FIRST) AS collateral_rank,
  percent_rank() OVER (PARTITION BY {part} ORDER BY total_applications ASC NULLS FIRST) AS volume_rank,
  percent_rank() OVER (PARTITION BY {part} ORDER BY minority_pct ASC NULLS FIRST) AS minority_rank
"""

_SCORE_SQL = """floor((0.3::DOUBLE * denial_rate_rank + 0.3::DOUBLE * collateral_rank + 0.2::DOUBLE * volume_rank
        + 0.2::DOUBLE * minority_rank) * 1000 + 0.5) / 1000"""

SCORES_CTE = TRACT_DENIALS_CTE + f""",
joined AS (
  SELECT d.census_tract, d.msa_md, d.total_applications, d.denial_rate, d.collateral_denial_pct,
         d.minority_denials, d.white_denials, d.minority_collateral_denials, d.white_collateral_denials,
         d.dti_denials, d.credit_history_denials, d.collateral_denials, d.employment_denials,
         d.insufficient_cash_denials, s.total_population, s.median_household_income, s.median_home_value,
         s.minority_pct, s.state_abbr, s.tract_name
  FROM tract_denials d JOIN demographics s ON s.census_tract = d.census_tract),
ranked AS (SELECT *, {_RANKS_SQL.format(part="NULL")} FROM joined),
scores AS (SELECT *, {_SCORE_SQL} AS opportunity_score FROM ranked)
"""

OPPORTUNITY_SCORES_SQL = "WITH " + SCORES_CTE + "SELECT * FROM scores"

METRO_OPPORTUNITY_SCORES_SQL = "WITH " + SCORES_CTE + f""",
named AS (SELECT j.*, l.short_name FROM joined j JOIN (SELECT DISTINCT msa_md, short_name FROM metro_lookup) l USING (msa_md)),
mranked AS (SELECT *, {_RANKS_SQL.format(part="short_name")} FROM named)
SELECT short_name, census_tract, msa_md, total_applications, denial_rate, collateral_denial_pct, minority_pct,
       tract_name, denial_rate_rank, collateral_rank, volume_rank, minority_rank, {_SCORE_SQL} AS opportunity_score
FROM mranked
"""

_FIRST_YEAR_CTE = SCORES_CTE.replace("FROM extract_files", "FROM main.extract_files WHERE activity_year = 2022")
_PLACED = """SELECT census_tract, msa_md, opportunity_score AS score, denial_rate,
  row_number() OVER (ORDER BY opportunity_score DESC, census_tract, msa_md) AS place FROM scores"""

# From the score mart over the extracts of 2022 to that over all extracts.
MART_DRIFT_SQL = f"""
WITH o AS (WITH {_FIRST_YEAR_CTE} {_PLACED}), n AS (WITH {SCORES_CTE} {_PLACED})
SELECT census_tract, msa_md, o.score AS old_score, n.score AS new_score, n.score - o.score AS score_change,
  o.place AS old_rank, n.place AS new_rank, n.place - o.place AS rank_change,
  o.denial_rate AS old_denial_rate, n.denial_rate AS new_denial_rate, n.denial_rate - o.denial_rate AS denial_rate_change
FROM o FULL JOIN n USING (census_tract, msa_md)
"""

CHECK_METRO_COVERAGE_SQL = "WITH " + TRACT_DENIALS_CTE + """
SELECT DISTINCT msa_md, short_name FROM metro_lookup
WHERE msa_md NOT IN (SELECT msa_md FROM tract_denials WHERE msa_md IS NOT NULL)
"""

TRACTS_LOST_AT_JOIN_SQL = "WITH " + TRACT_DENIALS_CTE + """
SELECT d.census_tract, d.msa_md, d.total_applications,
  CASE WHEN d.census_tract IS NULL THEN 'null tract'
       WHEN d.census_tract IN (SELECT lpad(census_tract, 11, '0') FROM demographics_raw WHERE census_tract IS NOT NULL)
         THEN 'unpopulated'
       ELSE 'no demographics' END AS reason
FROM tract_denials d
WHERE d.census_tract IS NULL OR d.census_tract NOT IN (SELECT census_tract FROM demographics WHERE census_tract IS NOT NULL)
"""

CUSTOM_WEIGHT_SCORES_SQL = "WITH " + SCORES_CTE + """
SELECT census_tract, msa_md,
  floor((0.25::DOUBLE * denial_rate_rank + 0.25::DOUBLE * collateral_rank + 0.25::DOUBLE * volume_rank
         + 0.25::DOUBLE * minority_rank) * 1000 + 0.5) / 1000 AS score,
  floor((0.25::DOUBLE * denial_rate_rank + 0.25::DOUBLE * collateral_rank + 0.25::DOUBLE * volume_rank
         + 0.25::DOUBLE * minority_rank) * 1000 + 0.5) / 1000 - opportunity_score AS score_change
FROM scores
"""


def tract_score_history(staged: DataFrame, demographics: DataFrame, years: Sequence[int] = (2022, 2023), method: str = "exact") -> DataFrame:
    """Scores computed from each year's applications alone, side by side per tract.

    One tract mart per year (threshold within the year), ranked within its year.
    """
    yearly = tract_denials(staged.where(F.col("activity_year").isin(*years)), by_year=True)
    joined = materialize(join_demographics(yearly, demographics))
    scored = add_score(percent_ranks(joined, S.RANKED_MEASURES, by=["activity_year"], method=method))
    first, second = years
    wide = scored.groupBy("census_tract", "msa_md").agg(
        F.max(F.when(F.col("activity_year") == first, F.col("opportunity_score"))).alias(f"score_{first}"),
        F.max(F.when(F.col("activity_year") == second, F.col("opportunity_score"))).alias(f"score_{second}"),
    )
    return wide.withColumn("score_change", F.col(f"score_{second}") - F.col(f"score_{first}"))
