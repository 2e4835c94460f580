"""Spatial reports over located, scored tracts: neighbours and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope.operators.components import connected_components
from tractscope.operators.spatial import pairs_within
from tractscope.plans.reports import REPORTS_CTE


def tract_neighbors(top_by_metro: DataFrame, points: DataFrame, distance_km: float = 5.0) -> DataFrame:
    """For each metro's top tracts, the other scored tracts within ``distance_km``.

    Anchors are top tracts that have a location; candidates are all map points.
    """
    located = points.select("census_tract", "msa_md", "lat", "lon", "opportunity_score")
    anchors = top_by_metro.select("census_tract", "msa_md").join(located.select("census_tract", "msa_md", "lat", "lon"), ["census_tract", "msa_md"])
    pairs = pairs_within(anchors, located, distance_km)
    return pairs.where(F.col("a_census_tract") != F.col("b_census_tract")).select(
        F.col("a_census_tract").alias("census_tract"),
        F.col("a_msa_md").alias("msa_md"),
        F.col("b_census_tract").alias("neighbor_tract"),
        F.col("b_msa_md").alias("neighbor_msa_md"),
        "distance_km",
        F.col("b_opportunity_score").alias("neighbor_score"),
    )


def opportunity_clusters(points: DataFrame, threshold: float = 0.7, link_km: float = 3.0) -> DataFrame:
    """Clusters of high-scoring located tracts whose centroids chain within ``link_km``.

    Nodes are tracts whose best score reaches ``threshold``; each node joins the
    component of every node within ``link_km``. cluster_id is the smallest tract
    id of the component; cluster_applications sums each node's largest volume.
    """
    per_tract = points.groupBy("census_tract").agg(
        F.max("opportunity_score").alias("_best"),
        F.max("total_applications").alias("_apps"),
        F.first("lat", ignorenulls=True).alias("lat"),
        F.first("lon", ignorenulls=True).alias("lon"),
    )
    nodes = per_tract.where(F.col("_best") >= F.lit(threshold)).select("census_tract", "lat", "lon", "_apps")
    located = nodes.select("census_tract", "lat", "lon")
    links = pairs_within(located, located, link_km).where(F.col("a_census_tract") < F.col("b_census_tract"))
    comps = connected_components(
        nodes.select(F.col("census_tract").alias("id")),
        links.select(F.col("a_census_tract").alias("src"), F.col("b_census_tract").alias("dst")),
    )
    labelled = nodes.join(comps.withColumnRenamed("id", "census_tract"), "census_tract")
    sizes = labelled.groupBy("component").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.sum("_apps").cast("long").alias("cluster_applications")
    )
    return labelled.join(sizes, "component").select(
        "census_tract", F.col("component").alias("cluster_id"), "cluster_size", "cluster_applications"
    )


# DuckDB SQL stating what ``tract_neighbors`` returns, by comparing every pair.
TRACT_NEIGHBORS_SQL = "WITH " + REPORTS_CTE + """,
points AS (SELECT s.census_tract, s.msa_md, c.lat, c.lon, s.opportunity_score FROM scores s JOIN centroids c USING (census_tract)),
top AS (
  SELECT census_tract, msa_md FROM (
    SELECT census_tract, msa_md,
           row_number() OVER (PARTITION BY short_name ORDER BY opportunity_score DESC, census_tract, msa_md) AS rk
    FROM named_scores) WHERE rk <= 50),
anchors AS (SELECT p.* FROM points p JOIN top USING (census_tract, msa_md)),
pairs AS (
  SELECT a.census_tract, a.msa_md, b.census_tract AS neighbor_tract, b.msa_md AS neighbor_msa_md,
    2 * 6371.0 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS distance_km,
    b.opportunity_score AS neighbor_score
  FROM anchors a, points b WHERE a.census_tract <> b.census_tract)
SELECT * FROM pairs WHERE distance_km <= 5.0
"""
