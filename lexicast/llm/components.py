"""Connected components of very large graphs with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicast.sources.tables import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``).

    A component is named by its smallest node.  Rounds of star contraction hang
    each node's neighbours on the smallest one around it, until nothing changes;
    the number of rounds grows with the logarithm of the longest path.  Every
    round works on sums and joins by node, so no component is gathered in one
    place, and is written to the checkpoint folder, so a lost executor costs one
    round at most.  Self-links and nulls are ignored.
    """
    shared_dir(edges.sparkSession)
    links = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while (now := _fingerprint(links)) != before and now[0]:
        before = now
        links = _lower_neighbours(_larger_neighbours(links)).checkpoint()
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _larger_neighbours(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (links.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(least, "a")
            .select(F.col("larger").alias("a"), F.least("a", "least").alias("b")).distinct())


def _lower_neighbours(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).unionByName(moved).distinct()
