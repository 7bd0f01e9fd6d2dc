"""Connected components of a graph given as a table of links, by alternating star operations.

Each turn hangs nodes nearer to the smallest node of their neighbourhood: first
every neighbour larger than a node is linked to the smallest of that
neighbourhood, then every smaller one is.  Both are one aggregate and one join;
links are never collected, and the tables of a turn are no larger than the
input.  The number of turns grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapkeep.llm.texts import saved


def _linked(links: DataFrame) -> DataFrame:
    return links.where(F.col("node") != F.col("near")).distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` with ``low``: the smallest of the node and its neighbours."""
    low = links.groupBy("node").agg(F.min("near").alias("low"))
    return links.join(low.select("node", F.least("node", "low").alias("low")), "node")


def components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (columns a and b, of one type): node, component (its smallest reachable node).

    Direction, repeated links and links from a node to itself don't matter.
    The smallest nodes themselves, and nodes without a link to another, have no
    row; no links give no rows.
    """
    links = saved(_linked(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))))
    state = None
    while True:
        both = links.union(links.select("near", "node"))
        large = _to_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        # What the large star leaves out are the smallest nodes themselves, whose links all others carry.
        stars = _to_smallest(_linked(large))
        small = stars.select(F.col("near").alias("node"), F.col("low").alias("near")).union(stars.select("node", "low"))
        links = saved(_linked(small))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("near").alias("component"))
        state = now
