"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.storage import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (a, b).

    Every node takes the smallest label among its neighbours and then its label's
    label, which halves the way to the smallest node.  Labels are stored in
    each round, so a lost executor costs one round at most.
    """
    work = Workspace(edges.sparkSession, "components")
    both = work.stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    first = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component"))
    labels = work.stored(first, "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        jump = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = work.stored(lower.join(jump, "label").select("node", "old", F.least("label", "next").alias("component")), "labels")
        changed = new.where("component <> old").limit(1).count()
        labels = new.select("node", "component")
        if not changed:
            return work.result(labels)
