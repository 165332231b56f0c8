"""Connected components of an undirected graph, as repeated grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeshare.sources.workspace import materialize


def connected(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (``a``, ``b``): its smallest node.

    Each step points every node at the smallest neighbour known to it or to
    its present label, so chains shorten by a factor at every step.  Hubs are
    absorbed by partial minima.  The number of steps grows with the logarithm
    of the longest chain.
    """
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialize(both.distinct(), "edges")
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        named = labels.select(F.col("node").alias("b"), F.col("component").alias("near"))
        seen = edges.join(named, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        hooked = labels.join(seen, "node").select("node", "component", F.least("component", "near").alias("next"))
        # A label's own label is in the same component: jump to the smallest one offered to it.
        offered = hooked.groupBy(F.col("component").alias("root")).agg(F.min("next").alias("best"))
        moved = hooked.join(offered, F.col("component") == F.col("root")).select("node", F.col("component").alias("old"), F.least("next", "best").alias("component"))
        up = labels.select(F.col("node").alias("component"), F.col("component").alias("higher"))
        after = materialize(moved.join(up, "component", "left").select("node", "old", F.least("component", F.coalesce("higher", "component")).alias("component")), "labels")
        labels = after.select("node", "component")
        if after.where("old <> component").isEmpty():
            return labels
