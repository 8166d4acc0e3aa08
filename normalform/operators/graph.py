"""Connected components of a graph given as an edge DataFrame.

Labels start as the node's own id and repeatedly take the smallest label
among the node and its neighbours, followed by a pointer jump (a node
takes the label of its label), until nothing changes.  Every component ends
labelled with its smallest node id.  Each round is a few shuffles over the
edges; the labels are checkpointed so lineage stays short across rounds.
Edges should be given as stars (each member linked to one representative
of its group) rather than all pairs, so their number stays linear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normalform.session import reliable_checkpoint


def star_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Edges (src, dst) linking every member of a group to the group's smallest member.

    The group minimum is a map-side-combined aggregate, so a group holding a
    large share of the rows is not gathered in one task.
    """
    m = members.select(F.col(group_col).alias("__g"), F.col(node_col).alias("src")).where(
        F.col("__g").isNotNull()).distinct()
    hub = m.groupBy("__g").agg(F.min("src").alias("dst"))
    return m.join(hub, "__g").where(F.col("src") != F.col("dst")).select("src", "dst")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge; component is the smallest node id."""
    e = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where(F.col("a") != F.col("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = reliable_checkpoint(both)
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = reliable_checkpoint(labels)
    while True:
        heard = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        best = labels.unionByName(heard).groupBy("node").agg(F.min("label").alias("label"))
        hop = best.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = (best.join(hop, "label", "left")
                  .select("node", F.least("label", F.coalesce("hop", "label")).alias("label")))
        jumped = reliable_checkpoint(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes in each node's component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
