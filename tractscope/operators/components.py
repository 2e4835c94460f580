"""Connected components of a graph held as DataFrames.

Every node starts labelled with the smallest id among itself and its
neighbours. Each round then (1) takes, for every node, the smallest label among
its neighbours and itself, and (2) replaces each label by the label of the node
it names ("pointer jumping"), which halves the remaining distance to the
component's smallest id. Labels only ever decrease and always name a node of
the same component, so at the fixed point every node carries the smallest id
of its component. Rounds grow with the logarithm of the component diameter;
each round's labels are written to the checkpoint folder to keep the lineage
short, and the loop stops when no label changed. Step (2) looks up the distinct labels
alone and joins only those that moved back to the nodes, so a component that holds
most nodes is no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractscope.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id", src: str = "src", dst: str = "dst") -> DataFrame:
    """(id, component) for every node; component is the smallest id of its component.

    ``nodes`` has one row per node id; ``edges`` holds undirected links (src, dst),
    one direction is enough. Ids are compared in their natural (for text,
    binary) order.
    """
    ids = nodes.select(F.col(node).alias("id")).distinct()
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = materialize(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())

    first = both.groupBy("a").agg(F.min("b").alias("_m"))
    labels = ids.join(first.withColumnRenamed("a", "id"), "id", "left").select(
        "id", F.least(F.col("id"), F.coalesce(F.col("_m"), F.col("id"))).alias("label")
    )
    labels = materialize(labels)
    while True:
        via = both.join(labels.withColumnRenamed("id", "b").withColumnRenamed("label", "_nl"), "b").groupBy("a").agg(
            F.min("_nl").alias("_m")
        )
        step = labels.join(via.withColumnRenamed("a", "id"), "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("_m"), F.col("label"))).alias("label")
        )
        step = materialize(step)
        named = step.select(F.col("label").alias("id")).distinct()
        moved = step.where(F.col("label") < F.col("id")).join(named, "id", "left_semi").select(F.col("id").alias("label"), F.col("label").alias("_to"))
        new = materialize(step.join(moved, "label", "left").select("id", F.coalesce("_to", "label").alias("label")))
        changed = new.alias("n").join(labels.alias("o"), "id").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.select("id", F.col("label").alias("component"))
