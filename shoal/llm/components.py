"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node of ``links``.

    ``links`` has two columns of longs in any order; links to null or to itself are ignored.
    Every pass ties the larger neighbours of a node to its smallest neighbour, then does the same
    with the smaller ones, until only stars are left: about the logarithm of the longest chain.
    Minima are combined before the shuffle, so a node with very many links is no hot spot.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    current = staged(links.where(a != b).select(F.greatest(a, b).alias("hi"),
                                                F.least(a, b).alias("lo")).distinct(), "links")
    state = _fingerprint(current)
    while state[0]:
        both = current.toDF("node", "other").union(current.select("lo", "hi"))
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lo"))
        large = (both.where("other > node").join(lowest, "node")
                 .select(F.col("other").alias("hi"), "lo").distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = (large.join(least, "hi").where("lo > least")
                 .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
        current = staged(least.toDF("hi", "lo").union(small).distinct(), "links")
        before, state = state, _fingerprint(current)
        if before == state:
            break
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        current.select("lo", "lo").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
