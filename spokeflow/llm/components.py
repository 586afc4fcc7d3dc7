"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: (node, component).

    ``links`` holds pairs (a, b) of long ids, in any direction and order.  Each
    step takes the smallest label next to a node and then the label of that
    label, which halves long chains; it ends when no label changes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    edges = stored(both, "component-links")
    labels = stored(
        edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components"
    )
    while True:
        near = (
            edges.join(labels, F.col("b") == F.col("node"))
            .groupBy("a")
            .agg(F.min("component").alias("near"))
            .select(F.col("a").alias("node"), "near")
        )
        hop = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = stored(
            hop.join(jump, "next").select("node", "before", F.least("next", "further").alias("component")), "components"
        )
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
