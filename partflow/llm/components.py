"""Connected components of a link table by minimum-label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partflow.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links (a, b)``; the label is the component's smallest node.

    Each round gives a node the smallest label among its neighbours and then the
    label of that label, so the rounds grow with the logarithm of a component's
    width.  Every round is one written table; no component is ever gathered.
    """
    edges = stored(
        links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "component-edges"
    )
    labels = stored(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
            "node", F.least("node", "near").alias("label")
        ),
        "component-labels",
    )
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lowered = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("via")
        )
        target = labels.select(F.col("node").alias("via"), F.col("label").alias("jump"))
        step = stored(
            lowered.join(target, "via").select("node", "old", F.least("via", "jump").alias("label")),
            "component-labels",
        )
        labels = step.select("node", "label")
        if step.where("label <> old").isEmpty():
            return labels
