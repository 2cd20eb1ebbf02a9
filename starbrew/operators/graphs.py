"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbrew.session import materialize


def components(links: DataFrame) -> DataFrame:
    """node and root for every node of the links (a, b); the root is the component's smallest node.

    Every round first hangs each node's larger neighbours, then its smaller ones, below the
    smallest neighbour. Long chains halve, so a few rounds do. Each round is written as a table:
    a lost executor repeats that round only. Null nodes and links of a node to itself are ignored.
    """
    edges, before = links.where("a <> b").select("a", "b"), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        digest = F.sum(F.shiftrightunsigned(F.xxhash64("a", "b"), 24)).alias("digest")
        edges, now = materialize(small.distinct(), "links", [F.count(F.lit(1)).alias("links"), digest])
        if now == before or not now["links"]:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
