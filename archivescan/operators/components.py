"""Connected components of an undirected graph given as an edge DataFrame.

Used to cluster archives that share instances. Each node ends with the
smallest node id of its component as its label.

Edges are kept linear in the input: a group of nodes sharing one key is linked
as a star to the group's smallest member, never as all pairs. Labels then
spread along edges, to the neighbours and to the nodes their labels name, and by
pointer jumping (a node adopts its label's label), so the rounds grow with the
logarithm of the longest chain. Every round is staged under the checkpoint folder so lineage stays
short and a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivescan.operators.rowid import stage


def star_edges(memberships: DataFrame, node: str, key: str) -> DataFrame:
    """``src, dst`` edges linking every node of a ``key`` group to the group's minimum node.

    ``memberships`` holds (node, key) pairs; the result has one edge per pair,
    so a hot key adds edges in proportion to its rows, not their square.
    """
    pairs = memberships.select(F.col(node).alias("src"), F.col(key).alias("_key")).distinct()
    hub = pairs.groupBy("_key").agg(F.min("src").alias("dst"))
    return (pairs.join(hub, "_key").select("src", "dst")
            .filter(F.col("src") != F.col("dst")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """``node, component``: the smallest node id reachable from each node.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``.
    """
    undirected = stage(edges.select("src", "dst")
                       .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                       .distinct(), "cc-edges")
    labels = stage(nodes.select(F.col(node).alias("node")).distinct()
                   .withColumn("label", F.col("node")), "cc-labels")
    while True:
        # The smallest label next to each node goes to the node and to the node that its label names,
        # so whole trees of labels hang themselves below smaller ones.
        near = (undirected.join(labels.withColumnRenamed("node", "dst"), "dst")
                .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("near")))
        offers = labels.join(near, "node")
        offered = (offers.select("node", "near").union(offers.select("label", "near"))
                   .groupBy("node").agg(F.min("near").alias("near")))
        merged = (labels.join(offered, "node", "left")
                  .select("node", F.least("label", F.coalesce("near", "label")).alias("label")))
        # Pointer jumping: take the label of the node named by the label.
        jumped = (merged.alias("m").join(merged.alias("p"), F.col("m.label") == F.col("p.node"), "left")
                  .select(F.col("m.node").alias("node"),
                          F.least(F.col("m.label"), F.coalesce(F.col("p.label"), F.col("m.label"))).alias("label")))
        updated = stage(jumped.join(labels.withColumnRenamed("label", "_before"), "node")
                        .select("node", "label", (F.col("label") != F.col("_before")).alias("_changed")), "cc-labels")
        labels = updated.select("node", "label")
        if updated.filter("_changed").isEmpty():
            break
    return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
