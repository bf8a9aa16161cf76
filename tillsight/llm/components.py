"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = both.groupBy("high").agg(F.min("low").alias("least"))
    return both.where("low > high").join(around, "high").select(
        F.col("low").alias("high"), F.least("least", "high").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    around = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(around, "high").where("low > least").select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(around.withColumnRenamed("least", "low")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                           F.bit_xor(F.xxhash64("low", "high"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); a component is named
    after its smallest node.

    Every step keeps one row per edge at most and groups by minimum only, so a
    node with very many neighbours needs no more memory than others. Steps are
    repeated until the edges no longer change.
    """
    edges = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "edges")
    before = _state(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
