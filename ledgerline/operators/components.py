"""Connected components of a graph of links, by alternating large-star and small-star steps.

Every step is a grouping and a join over the links, so neither links nor
components pass through one task or the driver. The number of steps grows with
the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node with the least of the node and its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours with the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    near = down.join(least, "a")
    return (near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
            .where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``edges(a, b)``; a component is named by its least node.

    Repeated links, both directions of a link and links of a node with itself are fine;
    links with a null end are left out. No links give no rows.
    """
    checkpoint_dir(edges.sparkSession)
    known = edges.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b").distinct()
    loops = known.where("a = b")
    state, links = None, known.where("a <> b").checkpoint()
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            break
        state = now
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    alone = loops.select(F.col("a").alias("node"), F.col("b").alias("component")).join(
        found.union(roots).select("node"), "node", "left_anti")
    return found.union(roots).union(alone)
