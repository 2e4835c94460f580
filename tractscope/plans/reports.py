"""Reports over the score mart: metro summaries, top tracts, map data, reason mix.

Reports that answer per metro start from the metro names of the lookup, so a
metro without scored tracts still gets its rows (zero counts, NULL means).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractscope import schemas as S
from tractscope.functions import columns as C
from tractscope.operators.ranking import positions
from tractscope.plans.marts import SCORES_CTE

TOP_TRACT_COLUMNS = [
    "census_tract", "msa_md", "tract_name", "opportunity_score", "denial_rate", "collateral_denial_pct",
    "minority_pct", "median_household_income", "total_applications",
]
# Ties of three-place scores are broken by tract id, then code, so the order is stable.
def top_order() -> list:
    return [F.col("opportunity_score").desc(), F.col("census_tract").asc(), F.col("msa_md").asc()]


def metro_names(lookup: DataFrame) -> DataFrame:
    """Selectable metro names in ascending binary order; the first is the default."""
    names = lookup.select("short_name").distinct()
    w = Window.orderBy(F.col("short_name").asc())
    return names.select(
        F.row_number().over(w).alias("position"), "short_name"
    ).withColumn("is_default", F.col("position") == 1)


def metro_catalog(lookup: DataFrame) -> DataFrame:
    """Each metro name with the sorted list of its codes."""
    return lookup.groupBy("short_name").agg(F.sort_array(F.collect_set("msa_md")).alias("msa_codes")).select(
        "short_name", "msa_codes", F.size("msa_codes").alias("code_count")
    )


def metro_of_codes(lookup: DataFrame) -> DataFrame:
    """(msa_md, short_name) pairs; small and broadcast after a size check."""
    return lookup.select("msa_md", "short_name").distinct()


def label_metros(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds ``short_name`` for each code; unknown codes get NULL."""
    return df.join(metro_of_codes(lookup), "msa_md", "left")


def filter_metro(df: DataFrame, lookup: DataFrame, metro: str) -> DataFrame:
    """Rows of every code that belongs to one named metro."""
    codes = lookup.where(F.col("short_name") == F.lit(metro)).select("msa_md")
    return df.join(codes.distinct(), "msa_md", "left_semi")


def metro_skeleton(lookup: DataFrame) -> DataFrame:
    return lookup.select("short_name").distinct()


def metro_summary(scores: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per metro: scored rows, mean denial rate and mean (rounded) score; unweighted."""
    per_metro = scores.join(metro_of_codes(lookup), "msa_md").groupBy("short_name").agg(
        F.count(F.lit(1)).alias("tract_count"),
        F.avg("denial_rate").alias("avg_denial_rate"),
        F.avg("opportunity_score").alias("avg_opportunity_score"),
    )
    return metro_skeleton(lookup).join(per_metro, "short_name", "left").select(
        "short_name",
        F.coalesce(F.col("tract_count"), F.lit(0)).cast("long").alias("tract_count"),
        "avg_denial_rate",
        "avg_opportunity_score",
    )


def top_tracts(scores: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """The k highest scores over all metros, numbered 1 upward.

    ``orderBy().limit()`` runs as a per-partition top-k and a final merge of at
    most k rows per partition; the numbering then runs over those k rows only.
    """
    top = scores.select(*TOP_TRACT_COLUMNS).orderBy(*top_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*top_order())).alias("rank"), *TOP_TRACT_COLUMNS)


def top_tracts_by_metro(scores: DataFrame, lookup: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """Each metro's k highest-scoring tracts under the global scores.

    The rank filter lets Spark insert a group limit before the shuffle, so each
    partition sends at most k rows per metro however large a metro is.
    """
    named = scores.join(metro_of_codes(lookup), "msa_md")
    w = Window.partitionBy("short_name").orderBy(*top_order())
    ranked = named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("short_name", "rank", *TOP_TRACT_COLUMNS)


def metro_tracts(scores: DataFrame, centroids: DataFrame, lookup: DataFrame) -> DataFrame:
    """All scored tracts of one metro, best score first, with their type and, where known, location.

    ``scores`` and ``lookup`` hold the rows of that metro alone.
    """
    placed = positions(attach_centroids(label_metros(scores, lookup), centroids), top_order())
    return placed.withColumn("tract_type", C.tract_type()).select(
        "short_name", "rank", "census_tract", "msa_md", "tract_name", "opportunity_score", "denial_rate", "collateral_denial_pct",
        "minority_pct", "tract_type", "median_household_income", "total_applications", "lat", "lon",
    )


def drop_unlocated(df: DataFrame) -> DataFrame:
    """Drops rows missing a latitude or longitude."""
    return df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def located(centroids: DataFrame) -> DataFrame:
    """Centroids with both coordinates, one row per tract id (repeated rows are copies)."""
    return drop_unlocated(centroids).dropDuplicates(["census_tract"])


def attach_centroids(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Adds ``lat`` and ``lon`` of each tract; tracts without a centroid get NULL."""
    return df.join(located(centroids), "census_tract", "left")


def map_points(scores: DataFrame, centroids: DataFrame, lookup: DataFrame) -> DataFrame:
    """Scored tracts that have a centroid, with location and key figures for a map."""
    pts = drop_unlocated(attach_centroids(scores, centroids))
    pts = label_metros(pts, lookup)
    return pts.select(
        "short_name", "census_tract", "msa_md", "tract_name", "lat", "lon", "opportunity_score",
        "denial_rate", "minority_pct", F.col("total_applications").cast("double").alias("total_applications"),
    )


def tracts_without_centroid(scores: DataFrame, centroids: DataFrame, lookup: DataFrame) -> DataFrame:
    """Scored tracts that cannot be placed on a map; with map_points they cover all scored rows."""
    ids = located(centroids).select("census_tract")
    missing = scores.join(ids, "census_tract", "left_anti")
    return label_metros(missing, lookup).select("census_tract", "msa_md", "short_name", "opportunity_score")


def reason_totals(typed: DataFrame, keys: list[str]) -> DataFrame:
    """Sums the five first-reason counters per tract type within ``keys``."""
    counters = {label: name for _, name, label in S.REASONS}
    return typed.where(F.col("tract_type").isNotNull()).groupBy(*keys, "tract_type").agg(
        *[F.sum(counters[label]).alias(f"_s{i}") for i, label in enumerate(S.REPORT_REASON_ORDER)]
    )


def unpivot_reasons(skeleton: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """Ten long rows per key: both tract types times five reasons, zero where a side is empty."""
    combos = F.array(*[
        F.struct(F.lit(t).alias("tract_type"), F.lit(label).alias("denial_reason"), F.lit(i).alias("_i"))
        for t in (S.MINORITY_MAJORITY, S.WHITE_MAJORITY)
        for i, label in enumerate(S.REPORT_REASON_ORDER)
    ])
    long = skeleton.select(*keys, F.inline(combos)).join(totals, [*keys, "tract_type"], "left")
    n = F.coalesce(
        F.element_at(F.array(*[F.col(f"_s{i}") for i in range(len(S.REPORT_REASON_ORDER))]), F.col("_i") + 1),
        F.lit(0),
    )
    return long.select(*keys, "tract_type", "denial_reason", n.cast("double").alias("n"))


def reason_shares(long: DataFrame, keys: list[str]) -> DataFrame:
    """Each reason as a percentage of its tract type's five-reason total; 0 when that is 0."""
    total = F.sum("n").over(Window.partitionBy(*keys, "tract_type"))
    pct = F.when(total > 0, F.lit(100.0) * F.col("n") / total).otherwise(F.lit(0.0))
    return long.select(*keys, "tract_type", "denial_reason", pct.alias("percentage"))


def denial_reason_mix(scores: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per metro, the share of each of five reasons in minority- vs white-majority tracts.

    Ten rows per metro always: each type's counters are summed, reshaped to one
    row per reason, and divided by the type's five-reason total (0 when empty).
    """
    typed = scores.join(metro_of_codes(lookup), "msa_md").withColumn("tract_type", C.tract_type())
    totals = reason_totals(typed, ["short_name"])
    return reason_shares(unpivot_reasons(metro_skeleton(lookup), totals, ["short_name"]), ["short_name"])


def tract_type_counts(scores: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per metro, scored tracts that are minority-majority, white-majority or unclassified."""
    kinds = [S.MINORITY_MAJORITY, S.WHITE_MAJORITY, S.UNCLASSIFIED]
    typed = scores.join(metro_of_codes(lookup), "msa_md").withColumn(
        "tract_type", F.coalesce(C.tract_type(), F.lit(S.UNCLASSIFIED))
    )
    counts = typed.groupBy("short_name", "tract_type").agg(F.count(F.lit(1)).alias("tracts"))
    skeleton = metro_skeleton(lookup).select("short_name", F.explode(F.array(*[F.lit(k) for k in kinds])).alias("tract_type"))
    return skeleton.join(counts, ["short_name", "tract_type"], "left").select(
        "short_name", "tract_type", F.coalesce(F.col("tracts"), F.lit(0)).cast("long").alias("tracts")
    )


def demographic_comparison(scores: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per metro, minority- vs white-majority tracts on income, home value, denial rate, score."""
    typed = scores.join(metro_of_codes(lookup), "msa_md").withColumn("tract_type", C.tract_type())
    stats = typed.where(F.col("tract_type").isNotNull()).groupBy("short_name", "tract_type").agg(
        F.count(F.lit(1)).alias("tracts"),
        F.avg(F.when(F.col("median_household_income") > 0, F.col("median_household_income"))).alias("mean_income"),
        F.avg(F.when(F.col("median_home_value") > 0, F.col("median_home_value"))).alias("mean_home_value"),
        F.avg("denial_rate").alias("mean_denial_rate"),
        F.avg("opportunity_score").alias("mean_score"),
    )
    kinds = F.array(F.lit(S.MINORITY_MAJORITY), F.lit(S.WHITE_MAJORITY))
    skeleton = metro_skeleton(lookup).select("short_name", F.explode(kinds).alias("tract_type"))
    return skeleton.join(stats, ["short_name", "tract_type"], "left").select(
        "short_name", "tract_type", F.coalesce(F.col("tracts"), F.lit(0)).cast("long").alias("tracts"),
        "mean_income", "mean_home_value", "mean_denial_rate", "mean_score",
    )


def score_distribution(scores: DataFrame, lookup: DataFrame, bands: int = 10) -> DataFrame:
    """Histogram of scores in equal bands per metro; the top band includes 1.0."""
    k = F.round(F.col("opportunity_score") * 1000).cast("long")
    band = F.least(F.floor(k / F.lit(1000 // bands)), F.lit(bands - 1)).cast("int")
    counts = scores.join(metro_of_codes(lookup), "msa_md").withColumn("band", band).groupBy("short_name", "band").agg(
        F.count(F.lit(1)).alias("tracts")
    )
    skeleton = metro_skeleton(lookup).select("short_name", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"))
    out = skeleton.join(counts, ["short_name", "band"], "left").withColumn(
        "tracts", F.coalesce(F.col("tracts"), F.lit(0)).cast("long")
    )
    total = F.sum("tracts").over(Window.partitionBy("short_name"))
    return out.select("short_name", "band", "tracts", F.when(total > 0, F.col("tracts") / total).alias("share"))


def score_heat_grid(points: DataFrame, cell_degrees: float = 0.1) -> DataFrame:
    """Located scored tracts aggregated into a latitude-longitude grid."""
    per = 1.0 / cell_degrees
    cells = points.select(
        F.floor(F.col("lat") * F.lit(per)).cast("long").alias("lat_cell"),
        F.floor(F.col("lon") * F.lit(per)).cast("long").alias("lon_cell"),
        "opportunity_score",
        "total_applications",
    )
    out = cells.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("tracts"),
        F.sum("total_applications").cast("long").alias("applications"),
        F.avg("opportunity_score").alias("mean_score"),
        F.max("opportunity_score").alias("max_score"),
        F.sum(F.col("opportunity_score") * F.col("total_applications")).alias("_w"),
    )
    return out.select(
        "lat_cell", "lon_cell", "tracts", "applications", "mean_score", "max_score",
        C.safe_ratio("_w", "applications").alias("weighted_score"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the reports, built on the score-mart fragment.

_NAMES_CTE = """,
codes AS (SELECT DISTINCT msa_md, short_name FROM metro_lookup),
metros AS (SELECT DISTINCT short_name FROM metro_lookup),
named_scores AS (SELECT s.*, c.short_name FROM scores s JOIN codes c USING (msa_md)),
centroids AS (SELECT DISTINCT geoid AS census_tract, intptlat AS lat, intptlong AS lon FROM tract_centroids
              WHERE intptlat IS NOT NULL AND intptlong IS NOT NULL)
"""
REPORTS_CTE = SCORES_CTE + _NAMES_CTE

METRO_NAMES_SQL = """
SELECT (row_number() OVER (ORDER BY short_name COLLATE "binary"))::INTEGER AS position, short_name,
       row_number() OVER (ORDER BY short_name COLLATE "binary") = 1 AS is_default
FROM (SELECT DISTINCT short_name FROM metro_lookup)
"""

METRO_CATALOG_SQL = """
SELECT short_name, list_sort(list(DISTINCT msa_md)) AS msa_codes, count(DISTINCT msa_md)::INTEGER AS code_count
FROM metro_lookup GROUP BY short_name
"""

METRO_SUMMARY_SQL = "WITH " + REPORTS_CTE + """
SELECT m.short_name, count(n.census_tract IS NOT NULL OR n.msa_md IS NOT NULL OR NULL) AS tract_count,
       avg(n.denial_rate) AS avg_denial_rate, avg(n.opportunity_score) AS avg_opportunity_score
FROM metros m LEFT JOIN named_scores n USING (short_name) GROUP BY m.short_name
"""

TOP_TRACTS_SQL = "WITH " + REPORTS_CTE + """
SELECT (row_number() OVER (ORDER BY opportunity_score DESC, census_tract ASC, msa_md ASC))::INTEGER AS rank,
       census_tract, msa_md, tract_name, opportunity_score, denial_rate, collateral_denial_pct, minority_pct,
       median_household_income, total_applications
FROM scores ORDER BY rank LIMIT 50
"""

TOP_TRACTS_BY_METRO_SQL = "WITH " + REPORTS_CTE + """
SELECT * FROM (
  SELECT short_name,
         (row_number() OVER (PARTITION BY short_name ORDER BY opportunity_score DESC, census_tract ASC, msa_md ASC))::INTEGER AS rank,
         census_tract, msa_md, tract_name, opportunity_score, denial_rate, collateral_denial_pct, minority_pct,
         median_household_income, total_applications
  FROM named_scores) WHERE rank <= 50
"""

MAP_POINTS_SQL = "WITH " + REPORTS_CTE + """
SELECT c2.short_name, s.census_tract, s.msa_md, s.tract_name, c.lat, c.lon, s.opportunity_score, s.denial_rate,
       s.minority_pct, s.total_applications::DOUBLE AS total_applications
FROM scores s JOIN centroids c USING (census_tract) LEFT JOIN codes c2 USING (msa_md)
"""

TRACTS_WITHOUT_CENTROID_SQL = "WITH " + REPORTS_CTE + """
SELECT s.census_tract, s.msa_md, c2.short_name, s.opportunity_score
FROM scores s LEFT JOIN codes c2 USING (msa_md)
WHERE s.census_tract NOT IN (SELECT census_tract FROM centroids)
"""

_TYPE_SQL = "CASE WHEN minority_pct > 0.5 THEN 'Minority-Majority' WHEN minority_pct <= 0.5 THEN 'White-Majority' END"

DENIAL_REASON_MIX_SQL = "WITH " + REPORTS_CTE + f""",
typed AS (SELECT *, {_TYPE_SQL} AS tract_type FROM named_scores),
sums AS (
  SELECT short_name, tract_type,
    sum(collateral_denials) AS s_col, sum(dti_denials) AS s_dti, sum(credit_history_denials) AS s_cre,
    sum(employment_denials) AS s_emp, sum(insufficient_cash_denials) AS s_cash
  FROM typed WHERE tract_type IS NOT NULL GROUP BY ALL),
skeleton AS (
  SELECT m.short_name, t.tract_type, r.denial_reason, r.i
  FROM metros m,
       (VALUES ('Minority-Majority'), ('White-Majority')) t(tract_type),
       (VALUES ('Collateral', 1), ('Debt-to-Income', 2), ('Credit History', 3), ('Employment', 4), ('Insufficient Cash', 5)) r(denial_reason, i)),
vals AS (
  SELECT k.short_name, k.tract_type, k.denial_reason,
    coalesce(CASE k.i WHEN 1 THEN s.s_col WHEN 2 THEN s.s_dti WHEN 3 THEN s.s_cre WHEN 4 THEN s.s_emp ELSE s.s_cash END, 0)::DOUBLE AS n
  FROM skeleton k LEFT JOIN sums s USING (short_name, tract_type))
SELECT short_name, tract_type, denial_reason,
  CASE WHEN sum(n) OVER (PARTITION BY short_name, tract_type) > 0
       THEN 100.0 * n / sum(n) OVER (PARTITION BY short_name, tract_type) ELSE 0.0 END AS percentage
FROM vals
"""

# For the metro whose name comes first.
METRO_TRACTS_SQL = "WITH " + REPORTS_CTE + f"""
SELECT short_name, row_number() OVER (ORDER BY opportunity_score DESC, census_tract, msa_md) AS rank, census_tract, msa_md, tract_name,
  opportunity_score, denial_rate, collateral_denial_pct, minority_pct, {_TYPE_SQL} AS tract_type, median_household_income,
  total_applications, lat, lon
FROM named_scores LEFT JOIN centroids USING (census_tract) WHERE short_name = (SELECT min(short_name) FROM metros)
"""

TRACT_TYPE_COUNTS_SQL = "WITH " + REPORTS_CTE + f""",
typed AS (SELECT short_name, coalesce({_TYPE_SQL}, 'Unclassified') AS tract_type FROM named_scores)
SELECT m.short_name, t.tract_type, (SELECT count(*) FROM typed y WHERE y.short_name = m.short_name AND y.tract_type = t.tract_type) AS tracts
FROM metros m, (VALUES ('Minority-Majority'), ('White-Majority'), ('Unclassified')) t(tract_type)
"""

DEMOGRAPHIC_COMPARISON_SQL = "WITH " + REPORTS_CTE + f""",
typed AS (SELECT *, {_TYPE_SQL} AS tract_type FROM named_scores),
stats AS (
  SELECT short_name, tract_type, count(*) AS tracts,
    avg(median_household_income) FILTER (WHERE median_household_income > 0) AS mean_income,
    avg(median_home_value) FILTER (WHERE median_home_value > 0) AS mean_home_value,
    avg(denial_rate) AS mean_denial_rate, avg(opportunity_score) AS mean_score
  FROM typed WHERE tract_type IS NOT NULL GROUP BY ALL)
SELECT m.short_name, t.tract_type, coalesce(s.tracts, 0) AS tracts, s.mean_income, s.mean_home_value,
       s.mean_denial_rate, s.mean_score
FROM metros m CROSS JOIN (VALUES ('Minority-Majority'), ('White-Majority')) t(tract_type)
LEFT JOIN stats s ON s.short_name = m.short_name AND s.tract_type = t.tract_type
"""

SCORE_DISTRIBUTION_SQL = "WITH " + REPORTS_CTE + """,
banded AS (SELECT short_name, least(round(opportunity_score * 1000)::BIGINT // 100, 9)::INTEGER AS band FROM named_scores),
counts AS (SELECT short_name, band, count(*) AS tracts FROM banded GROUP BY ALL),
grid AS (SELECT m.short_name, b.band::INTEGER AS band FROM metros m, range(0, 10) b(band))
SELECT g.short_name, g.band, coalesce(c.tracts, 0) AS tracts,
       coalesce(c.tracts, 0)::DOUBLE / NULLIF(sum(coalesce(c.tracts, 0)) OVER (PARTITION BY g.short_name), 0) AS share
FROM grid g LEFT JOIN counts c USING (short_name, band)
"""

SCORE_HEAT_GRID_SQL = "WITH " + REPORTS_CTE + """,
pts AS (SELECT floor(c.lat * 10)::BIGINT AS lat_cell, floor(c.lon * 10)::BIGINT AS lon_cell, s.opportunity_score,
               s.total_applications FROM scores s JOIN centroids c USING (census_tract))
SELECT lat_cell, lon_cell, count(*) AS tracts, sum(total_applications)::BIGINT AS applications,
       avg(opportunity_score) AS mean_score, max(opportunity_score) AS max_score,
       sum(opportunity_score * total_applications) / NULLIF(sum(total_applications), 0) AS weighted_score
FROM pts GROUP BY ALL
"""
