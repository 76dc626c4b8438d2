"""Connected components of a graph given as a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamledger.sources.store import checkpointed


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of ``links`` that isn't its component's smallest node; root is that one.

    Each pass ties every node's neighbours to the smallest of them, first the larger neighbours, then the
    smaller ones, until nothing changes. Passes grow with the logarithm of the longest chain. A node's
    neighbours are only ever reduced to their minimum, never gathered. Self-links and nulls are ignored.
    """
    e = checkpointed(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    mark = None
    while True:
        both = e.select(F.col("hi").alias("v"), F.col("lo").alias("u")).union(e.select("lo", "hi"))
        low = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.where("u > v").join(low, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        low = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(low, "v")
        e = checkpointed(small.select(F.col("u").alias("hi"), F.col("m").alias("lo")).where("hi <> lo")
                         .union(low.select("v", "m")).distinct())
        now = e.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == mark:
            return e.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        mark = now
