"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.lineage import stored


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every linked node but the roots, which are the
    smallest nodes of their components.  ``links`` has ``a`` and ``b``.

    Alternating star contraction: each node hands its larger neighbours to its
    smallest one, then its smaller neighbours likewise.  The links shrink toward
    one star per component within a number of passes that grows with the
    logarithm of the component's size.  Every pass joins links with one
    minimum per node, so a node with very many links is no group in one task.
    """
    edges = stored(_downward(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))), "links")
    state = None
    while (found := _state(edges)) != state:
        state = found
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("u") > F.col("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    larger = both.where(F.col("v") > F.col("u")).join(lowest, "u")
    return _downward(larger.select(F.col("v").alias("u"), F.col("low").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    smaller = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return _downward(smaller.union(lowest))
