"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """``set_key`` and ``grp``, the smallest node it is connected with, from links ``a``, ``b``.

    Every round points each node's neighbours, and then the nodes themselves, to the
    smallest neighbour known, until all nodes of a component point to its smallest one.
    The number of rounds grows with the logarithm of a component's size.
    """
    edges = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        larger = larger.where("u <> v").distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(smaller.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("set_key"), F.col("v").alias("grp")).unionByName(
        edges.select(F.col("v").alias("set_key"), F.col("v").alias("grp")).distinct())
