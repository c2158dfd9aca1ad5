"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm.lineage import cut


def _to_lowest_neighbour(links: DataFrame, upward: bool) -> DataFrame:
    """Re-link neighbours of each node to the lowest node beside it.

    ``upward`` moves the higher neighbours (links are seen from both ends);
    otherwise the lower ones and the node itself move. The lowest neighbour is
    an aggregate joined back, so a node with very many links is combined
    before the shuffle and its rows can be split over tasks.
    """
    if upward:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    seen = links.join(lowest, "a")
    if upward:
        out = seen.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    else:
        out = seen.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        out = out.union(lowest.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Lowest reachable node of every linked node.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and
    self-links do not matter and links with a null end are ignored. Returns
    ``node, component`` for each node with a link to another one, except
    those that are their own component. The links shrink to stars in a number of steps that
    grows with the logarithm of the longest path; each step is checkpointed.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = cut(links.where("a <> b").select(high, low).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = cut(_to_lowest_neighbour(_to_lowest_neighbour(links, upward=True), upward=False))
