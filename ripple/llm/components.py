"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is its smallest node.

    Each pass takes the smallest label among a node's neighbours and then the label of that label,
    so chains halve in length per pass. Edges and labels stay distributed; every pass is written to
    the shared folder, which cuts the lineage and survives lost executors. No links give no rows.
    """
    edges = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node <> other")
    edges = materialize(edges.union(edges.select("other", "node")).distinct(), "edges")
    labels = materialize(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        seen = labels.select(F.col("node").alias("other"), F.col("component").alias("theirs"))
        nearest = edges.join(seen, "other").groupBy("node").agg(F.min("theirs").alias("nearest"))
        lowered = labels.join(nearest, "node").select("node", "component", F.least("component", "nearest").alias("lower"))
        jump = labels.select(F.col("node").alias("lower"), F.col("component").alias("root"))
        passed = materialize(lowered.join(jump, "lower").select(
            "node", F.least("lower", "root").alias("component"), (F.least("lower", "root") < F.col("component")).alias("changed")), "labels")
        labels = passed.select("node", "component")
        if passed.where("changed").isEmpty():
            return labels
