"""Connected components of an undirected graph, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b long); component is the smallest node reachable.

    Every round lowers a node's label to the smallest label among its
    neighbours and then to that label's own label, so labels travel twice as
    far each round. Minima are combined before the shuffle, and a node with
    very many neighbours only makes one side of a join uneven, which adaptive
    execution splits. Rows with a null end are ignored; no links give no rows.
    """
    clean = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    edges = staged(clean.select("a", "b").union(clean.select("b", "a")).distinct(), "component-links")
    labels = staged(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("component")), "component-labels")
    while True:
        near = (edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        lowered = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("low"))
        of_label = labels.select(F.col("node").alias("low"), F.col("component").alias("lower"))
        moved = staged(lowered.join(of_label, "low").select(
            "node", F.least("low", "lower").alias("component"), "before"), "component-labels")
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
