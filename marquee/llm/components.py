"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Every round a node takes the least label among its neighbours and then
    that label's own label, so labels travel along chains in leaps.  Both
    sides of each join are tables read back from the shared folder, which lets
    adaptive execution split the node that has the most links.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    edges = stored(both, "links")
    labels = stored(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
        .select("node", F.least("node", "label").alias("component")),
        "labels",
    )
    while True:
        nearest = stored(
            edges.join(labels, edges["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
            .join(labels, F.col("a") == F.col("node"))
            .select("node", "component", F.least("near", "component").alias("near")),
            "nearest",
        )
        parents = nearest.select(F.col("node").alias("parent"), F.col("near").alias("further"))
        step = stored(
            nearest.join(parents, F.col("near") == F.col("parent")).select(
                "node",
                F.least("near", "further").alias("component"),
                (F.least("near", "further") < F.col("component")).alias("changed"),
            ),
            "labels",
        )
        labels = step.select("node", "component")
        if step.where("changed").isEmpty():
            return labels
