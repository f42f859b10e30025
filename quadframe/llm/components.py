"""Connected components of a graph that lives in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach from it.

    ``links`` has two columns of one type; direction and repeats do not matter.
    Each round hangs every node's neighbours below its smallest neighbour,
    first the larger ones, then the smaller ones (star contraction), until every
    link leads to a component's smallest node. Rounds grow with the logarithm
    of the longest path. Nodes without links to others do not appear.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("below")).distinct()
    before = None
    while True:
        edges = stored(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "below").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("below").alias("component"))
        before = state

        both = edges.unionByName(edges.select(F.col("below").alias("node"), F.col("node").alias("below")))
        least = both.groupBy("node").agg(F.min("below").alias("least"))
        large = (
            both.join(least, "node").where("below > node")
            .select(F.col("below").alias("node"), F.least("least", "node").alias("below"))
            .distinct()
        )
        large = stored(large, "links")
        least = large.groupBy("node").agg(F.min("below").alias("least"))
        small = large.join(least, "node").where("below > least").select(F.col("below").alias("node"), F.col("least").alias("below"))
        edges = small.unionByName(least.select("node", F.col("least").alias("below"))).distinct()
