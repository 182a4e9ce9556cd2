"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import written


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for each node of links ``a``, ``b``.

    Alternating stars: every node first hands its larger neighbours to the
    smallest node it sees, then its smaller ones, until each component is a
    star around its smallest node.  The rows never outnumber the links, and a
    node with very many neighbours is only ever reduced to its minimum.
    Self-links and links with a null end are ignored.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    state = None
    while True:
        edges = written(_small_star(_large_star(edges)), "components")
        seen = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum("b")).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = seen


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("lowest"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("lowest").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("lowest"))
    moved = edges.join(lowest, "a").where("b <> lowest").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
    return moved.union(lowest.select("a", "lowest")).distinct()
