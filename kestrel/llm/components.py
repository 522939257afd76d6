"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import durable


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``.

    A component is named by its smallest node. Each pass gives a node the
    smallest label among its neighbours and then that label's own label, so
    long chains shorten quickly. Labels and links stay distributed.
    """
    both = durable(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = durable(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                     .select("node", F.least("node", "near").alias("component")))
    while True:
        heard = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                 .agg(F.min("component").alias("heard")))
        lower = durable(labels.join(heard, "node")
                        .select("node", F.col("component").alias("old"), F.least("component", "heard").alias("label")))
        roots = lower.select(F.col("node").alias("label"), F.col("label").alias("root"))
        after = durable(lower.join(roots, "label").select("node", "old", F.least("label", "root").alias("component")))
        labels = after.select("node", "component")
        if after.where("old <> component").isEmpty():
            return labels
