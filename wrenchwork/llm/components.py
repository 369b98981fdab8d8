"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchwork.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in ``links`` (columns ``a``, ``b``).

    Each round merges every node into whichever neighbour, or itself, comes first in an order that
    is drawn anew, and drops links that have become loops, so a constant share of the nodes goes
    each time whatever the graph's shape. Aggregations combine a hub's links before the exchange.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    labels = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node")), "labels")
    round_ = 0
    while not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(round_)).alias("rank"), F.col(c).alias("node"))
        both = links.union(links.select("b", "a"))
        parents = both.groupBy("a").agg(F.min(rank("b")).alias("best")).select(
            F.col("a").alias("old"), F.least("best", rank("a"))["node"].alias("new")
        )
        parents = stored(parents, "parents")
        left, right = (parents.select(F.col("old").alias(c), F.col("new").alias(f"new_{c}")) for c in ("a", "b"))
        moved = links.join(left, "a").join(right, "b").where("new_a != new_b")
        links = stored(
            moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links"
        )
        renamed = labels.join(parents, labels["label"] == parents["old"], "left")
        labels = stored(renamed.select("node", F.coalesce("new", "label").alias("label")), "labels")
        round_ += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
