"""Connected components of link tables too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.tables import stored


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the node's smallest neighbour."""
    both = _undirected(edges)
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    return (both.join(least, "high").where("low > high")
            .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component) for every node of a link: the smallest node it can reach, itself included.

    Alternates the two star steps until nothing changes, in about log(n) rounds. Each is a
    minimum per node and a join, so a node with very many links is no task of its own.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    before = None
    while True:
        edges = stored(edges, "links")
        state = edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(high, low) as decimal(38)))")).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
        edges = _small_star(_large_star(edges))
