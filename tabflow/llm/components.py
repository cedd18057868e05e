"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.session import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """From links (a, b) between values of one ordered type: ``node`` and ``root``, the
    smallest value that it can reach, for every value with a link.

    Each round hangs the larger neighbours of every node on its smallest one, then its
    smaller ones likewise, until nothing changes; the number of rounds grows with the
    logarithm of the longest chain. Rounds are written out, so a lost executor repeats
    at most one. Minima are combined before each shuffle and joins follow node keys that
    adaptive execution can split."""
    edges = _keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        edges = _keep(small)
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _keep(edges: DataFrame) -> DataFrame:
    return materialize(edges, "links")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")),
                           F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first())
