"""Connected components of a graph given as a table of links.

Large-star and small-star steps (Kiveris et al., 2014) turn the links into one
star per component around its smallest node.  Every step is a minimum per node
and a join, so no node's neighbours are ever gathered, and each round is
checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long")),
                           F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def component_roots(links: DataFrame) -> DataFrame:
    """``links`` has columns ``a`` and ``b``; returns (``node``, ``root``) for
    every node that isn't its component's smallest.  Links to itself and
    repeated links don't matter."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        # Large star: every larger neighbour of a node links to the smallest of all.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .distinct()
        # Small star: a node and its smaller neighbours link to the smallest of them.
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
