"""Connected components of a large graph, as joins and aggregations.

Alternating star contraction: a round links every node's larger neighbours to
its smallest neighbour, then every node's smaller neighbours to the smallest
of them.  Paths fold onto themselves, so the number of rounds grows with the
logarithm of the longest path, and there is no round limit.  Minima are
combined map-side and the joins leave hot nodes to adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.ordering import materialize


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another node.

    ``component`` is the smallest node reachable.  Links are undirected;
    repeated links, links of a node to itself and links with a null end add
    nothing.  Nodes without a link to another node do not appear.
    """
    links = _downward(edges.select(F.col(left).alias("u"), F.col(right).alias("v")))
    links = materialize(links)
    mark = _signature(links)
    while True:
        links = materialize(_small_star(_large_star(links)))
        before, mark = mark, _signature(links)
        if mark == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (
        links.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    upward = links.select(F.col("v").alias("u"), F.col("u").alias("w"))
    return _downward(upward.join(lowest, "u").select(F.col("w").alias("u"), F.col("m").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _downward(moved.union(lowest.select("u", F.col("m").alias("v"))))


def _signature(links: DataFrame) -> tuple:
    """Row count and an order-free hash: equal for equal link sets."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
