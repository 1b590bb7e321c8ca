"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.storage import saved


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root for every node that has a link, except the roots themselves.

    ``links`` has two columns of one orderable type. A root is the smallest
    node of its component. Every round moves nodes toward the smallest
    neighbour they know, first for all neighbours and then for smaller ones,
    so the number of rounds grows with the logarithm of the longest chain. A
    node with very many neighbours is only ever a join key, never a group held
    in memory.
    """
    a, b = links.columns
    edge = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars = saved(edge.distinct(), "components")
    mark = _mark(stars)
    while True:
        both = stars.union(stars.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        larger = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        # every link now points to a smaller node
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = saved(smaller.union(lowest.select("node", F.col("low").alias("root"))).distinct(), "components")
        before, mark = mark, _mark(stars)
        if mark == before:
            return stars
