"""Connected components of an edge table, by minimum labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wattline.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of edges(a, b) with the smallest node of its component.

    Returns node and component. Each round takes the smallest label among a
    node's neighbours, then the label of that label, which halves the length of
    label chains; it ends with the first round that changes nothing. Repeated
    edges and self-loops are allowed; an empty edge table gives no rows.
    """
    both = stored(
        edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "edges",
    )
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        hooked = stored(
            labels.join(near, "node").select("node", F.col("label").alias("before"), F.least("label", "near").alias("label")),
            "hooked",
        )
        roots = hooked.select(F.col("node").alias("label"), F.col("label").alias("root"))
        labels = stored(hooked.join(roots, "label").select("node", "before", F.col("root").alias("label")), "labels")
        if labels.where("label <> before").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.select("node", "label")
