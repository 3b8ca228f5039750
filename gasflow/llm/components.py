"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasflow.session import cut_lineage


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node a with the smallest of itself and its neighbours b."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node of
    links a-b but the roots themselves.

    Alternates two steps that hang neighbours below their smallest neighbour,
    first the larger ones, then the smaller ones; any graph turns into stars in
    a number of rounds that grows with the logarithm of its size.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        small = large.join(_nearest(large), "a")
        small = small.select(F.col("b").alias("a"), F.col("root").alias("b")).union(small.select("a", "root"))
        edges = cut_lineage(small.where("a > b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "root")
        state = now
