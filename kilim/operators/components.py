"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilim.session import materialize


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); a component is named after its
    smallest node.

    Each round every node hands its smallest neighbour to its larger ones, then to all smaller
    ones; chains halve, so the rounds grow with the logarithm of the longest one. The smallest
    neighbours are aggregates, so a node with very many links is never gathered. Each round's links
    are written to the shared folder.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # larger neighbours of a node link to the smallest around it
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # a node and its smaller neighbours link to the smallest of them
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*").where("a > b").distinct()
        new = materialize(small, "links")
        # done when every node has one link, to a node that links no further
        open_ends = new.groupBy("a").agg(F.count("*").alias("n")).alias("x").join(new.select(F.col("b").alias("a")).distinct().withColumn("root", F.lit(True)), "a", "left").where("n > 1 or root").limit(1)
        links = new
        if not open_ends.take(1):
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
