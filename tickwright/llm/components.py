"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.running import checkpointed


def _to_least(edges: DataFrame) -> DataFrame:
    """(node, near, least): each link with the least node among ``node`` and its neighbours."""
    least = edges.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
    return edges.join(least, "node")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Map every linked node to the least node it can reach: columns node and component.

    Each round hangs larger neighbours onto the least neighbour (large star), then does the
    same with smaller ones (small star), until every component is one star. Long chains
    shrink by halves. Links and labels stay in the cluster; the driver sees one number per
    round. Self-links, repeated links and null ends are ignored.
    """
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("near"))).distinct())
    edges = checkpointed(edges)
    seen = None
    while True:
        both = edges.union(edges.select("near", "node"))
        large = _to_least(both).where(F.col("near") > F.col("node")).select(F.col("near").alias("node"), F.col("least").alias("near"))
        large = large.where("node != near").distinct()
        small = _to_least(large)
        edges = checkpointed(
            small.select("node", F.col("least").alias("near"))
            .union(small.select(F.col("near").alias("node"), F.col("least").alias("near")))
            .where("node != near").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    ends = edges.select("node", F.col("near").alias("component"))
    return ends.union(ends.select("component", "component").distinct())
