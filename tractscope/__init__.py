"""tractscope: census-tract mortgage analytics on Apache Spark.

The library loads landed mortgage-application extracts and census tract
estimates, stages them, builds a per-tract denial mart and a weighted
percentile opportunity score, and answers the reports built on top of them.
Every step is a function from DataFrames to DataFrames, so jobs compose with
``DataFrame.transform`` and run unchanged from a laptop to a cluster.

Layout:

- ``functions``: scalar column expressions (ids, ratios, scores, distances).
- ``sources``: readers and writers for tables, CSV extracts and JSON payloads.
- ``operators``: reusable relational building blocks (size-checked broadcast,
  distributed percentile ranks, grid neighbour joins, connected components).
- ``plans``: the jobs themselves: ingestion, staging, marts, reports, analyses.
- ``streaming``: Structured Streaming versions of ingestion and the mart.
- ``queries``: one function per named query, taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
