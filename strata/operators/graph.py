"""Connected components of an undirected graph given as an edge DataFrame.

Every node starts with its own id as label. Each round, an edge offers the
label at one end to the node at the other end and to that node's own label, so
whole groups move at once; then every node takes the label of its label. The
number of rounds follows the logarithm of a chain's length. Rounds repeat until
no label changes; labels are checkpointed to the shared checkpoint folder, so
lineage stays short and a lost executor only costs the current round. A hub
node adjacent to many others is handled by partial aggregation (the minimum is
taken map-side) and AQE's skew-join splitting; nothing is collected except the
count of changed labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component = the smallest node id connected to it.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    e = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    changed = 1
    while changed:
        near = labels.select(F.col("node").alias("src"), F.col("label").alias("near"))
        far = labels.select(F.col("node").alias("dst"), F.col("label").alias("far"))
        offers = (
            e.join(near, "src").join(far, "dst").filter("far < near")
            .select(F.explode(F.array("src", "near")).alias("node"), "far")
            .groupBy("node").agg(F.min("far").alias("offer"))
        )
        best = labels.join(offers, "node", "left").select("node", F.least("label", "offer").alias("label")).checkpoint()
        root = best.select(F.col("node").alias("label"), F.col("label").alias("root"))
        hop = best.join(root, "label", "left").select("node", F.least("label", "root").alias("label")).checkpoint()
        changed = hop.alias("n").join(labels.alias("o"), "node").filter(F.col("n.label") != F.col("o.label")).count()
        labels = hop
    return labels.select("node", F.col("label").alias("component"))
