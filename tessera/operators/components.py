"""Connected components of a document graph.

Labels start as the node's own id.  Each round takes, for every node, the
smallest label among itself and its neighbours, then jumps pointers (a node
adopts its label's label).  Labels only decrease and always name a node of the
same component, so at the fixpoint every node holds its component's smallest
id.  Pointer jumping shortens long chains, so the number of rounds grows with
the logarithm of the path lengths rather than the diameter.  Each round's
labels are checkpointed, which keeps the plan and the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component, component_size`` for every node; ``edges`` has ``src, dst``.

    ``component`` is the smallest node id of the node's component; a node with
    no edge is its own component.
    """
    links = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
             .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
             .where(F.col("a") != F.col("b")).distinct().checkpoint())
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    changed = True
    while changed:
        from_nbrs = (links.join(labels.withColumnRenamed("node", "b").withColumnRenamed("label", "nl"), "b")
                     .groupBy("a").agg(F.min("nl").alias("nl")))
        stepped = (labels.join(from_nbrs.withColumnRenamed("a", "node"), "node", "left")
                   .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        target = stepped.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = (stepped.join(target, "label", "left")
                  .select("node", F.least("label", F.coalesce("jump", "label")).alias("label"))).checkpoint()
        changed = not (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                       .where(F.col("label") != F.col("old")).isEmpty())
        labels = jumped
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "component_size")
