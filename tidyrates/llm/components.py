"""Connected components of very large graphs, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrates.sources.sinks import materialize


def connected_components(spark: SparkSession, edges: DataFrame, work: str) -> DataFrame:
    """The smallest node reachable from each node: ``node``, ``component``.

    ``edges`` has ``a`` and ``b``.  Each round first links a node's larger
    neighbours, then its smaller ones, to the smallest node next to it, until
    every component is a star around its smallest node.  Rounds grow with the
    logarithm of a component's size.  Only pairs of ids move, and minima are
    taken before the shuffle, so a node with very many neighbours is no burden.
    """
    edges = materialize(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{work}/edges-0")
    before, step = None, 0
    while (now := _fingerprint(edges)) != before:
        before, step = now, step + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        linked = smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
        edges = materialize(spark, linked.distinct(), f"{work}/edges-{step}")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal only for equal sets of edges, but for hash collisions."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed % (1 << 30)), F.bit_xor(mixed)).first())
