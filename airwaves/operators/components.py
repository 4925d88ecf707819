"""Connected components of a graph given as DataFrames, by min-label propagation.

Each node starts labelled with itself. A round sends every node's label across
its edges and keeps the smallest label seen (a grouped minimum, combined before
the shuffle), then jumps each label to its own label (pointer jumping), which
shortens long chains so few rounds are needed. Every round is checkpointed, so
lineage stays short and a lost executor recomputes one round only. The loop
ends when a round changes no label, which must come as labels only fall; then every
node holds the smallest node of its component. Labels may be numbers or strings (strings compare by code point).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from airwaves.session import checkpoint


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` (``node``) and ``edges`` (``src``, ``dst``) to ``node``, ``component``, ``size``.

    ``component`` is the smallest node of the node's connected component and
    ``size`` the number of nodes in it. Edge ends missing from ``nodes`` are added.
    """
    e = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = checkpoint(
        e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    all_nodes = (
        nodes.select("node")
        .unionByName(both.select(F.col("src").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    labels = checkpoint(all_nodes.select("node", F.col("node").alias("label")))
    while True:
        sent = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        best = labels.unionByName(sent).groupBy("node").agg(F.min("label").alias("label"))
        jumped = best.join(
            best.select(F.col("node").alias("label"), F.col("label").alias("_root")), "label", "left"
        ).select("node", F.least("label", F.coalesce("_root", "label")).alias("label"))
        jumped = checkpoint(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), "node")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")
