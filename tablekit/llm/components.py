"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.common import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, root): for every linked node the least node it can reach.

    Each round points the larger neighbours of a node at its least neighbour, then the
    node's smaller neighbours at the least of them, so chains shorten by a constant
    factor. Only minima are gathered per node, never its list of neighbours. Rounds end
    when the links no longer change. Self-links, repeated links and an empty table are
    fine; links with NULL are ignored.
    """
    stars = cut_lineage(_sorted(links.where(F.col("a") != F.col("b")), "a", "b"))
    before = _signature(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
        large = both.where(F.col("low") > F.col("high")).join(least, "high")
        large = _sorted(large.unionByName(stars.join(least, "high")), "low", "least").where("low > high or high > low")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        stars = cut_lineage(_sorted(small.select("low", "least").union(least.select("high", "least")), "low", "least"))
        after = _signature(stars)
        if after == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = after


def _sorted(links: DataFrame, a: str, b: str) -> DataFrame:
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    return pairs.where("high > low").distinct()


def _signature(stars: DataFrame) -> tuple:
    row = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low", "high"))).first()
    return tuple(row)
