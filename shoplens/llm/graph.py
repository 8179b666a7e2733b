"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for the nodes of links (a, b); the least node names its component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows. Both are
    grouped minima, which combine before the shuffle, so a node with very many
    links is no hot spot; the rounds grow with the logarithm of the longest path.
    """
    # Each link is stored once, from the larger node to the smaller.
    pairs = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m")).select("n", F.least("n", "m").alias("m"))
        # Larger neighbours of u point to u's least neighbour.
        wide = pairs.join(least, pairs.v == least.n).select("u", F.col("m").alias("v")).where("u <> v").distinct()
        low = wide.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
        # Smaller neighbours of u, and u itself, point to the least of them.
        near = wide.join(low, wide.u == low.n)
        pairs = cut_lineage(
            near.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
            .unionByName(low.select(F.col("n").alias("u"), F.col("m").alias("v"))).distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
