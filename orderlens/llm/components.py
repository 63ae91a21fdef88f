"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of ``links`` (a, b) is linked with.

    A distributed union-find.  Each round hangs every node and its larger neighbours under
    the smallest neighbour, alternating between larger and smaller neighbours, until only
    stars are left.  The number of rounds grows with the logarithm of the longest chain, and
    hubs are aggregated partially, so a component may hold any share of the nodes.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = written(ordered.where("a != b").distinct(), "links")
    count = _figure(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both, both.where("b > a"), include_self=True)
        edges = written(_hang(edges, edges, include_self=False), "links")
        figure = _figure(edges)
        if figure == count:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        count = figure


def _hang(neighbours: DataFrame, moved: DataFrame, include_self: bool) -> DataFrame:
    """Link the ``moved`` neighbours of each node to the least of its neighbours and itself."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least"))
    least = written(least.select("a", F.least("a", "least").alias("least")), "roots")
    hung = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return hung.unionByName(own).where("a > b").distinct()


def _figure(edges: DataFrame) -> tuple:
    """Equal for equal sets of links: their number and a sum of hashes."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
