"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strider.session import discard, materialize


def _towards_least(links: DataFrame) -> DataFrame:
    """Hang every ``v`` of each ``u`` on the least of u and all its v."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """For a table of undirected links between longs ``a`` and ``b``, each linked node and the
    least node it can reach: node, component.

    Each round hangs a node's larger neighbours on its least one, then does the same with its
    smaller neighbours, until every component is one star. Rounds grow with the logarithm of
    the longest chain. Minima are pre-aggregated before the shuffle and the joins may be split
    at run time, so a node with very many links isn't bound to one task. Each round is a
    written table. Links with a null or to oneself are ignored.
    """
    now = materialize(links.where("a != b").select(
        F.greatest("a", "b").cast("long").alias("u"), F.least("a", "b").cast("long").alias("v"))
        .distinct(), "links")
    before = None
    while True:
        size = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if tuple(size) == before or not size[0]:
            break
        before = tuple(size)
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both).where("v > u").select(F.col("v").alias("u"),
                                                           F.col("m").alias("v")).distinct()
        small = _towards_least(large)
        small = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(small.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        last, now = now, materialize(small, "links")
        discard(last)
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
