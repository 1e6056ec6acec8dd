"""Connected components of an edge table of any shape and size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.skew import hot_keys, salted_join
from marquee.operators.steps import written

#: Links from which on a node's rows are dealt to several tasks.
HUB = 100_000


def both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"),
                                          F.col("src").alias("dst")))


def with_least(edges: DataFrame, hubs: Sequence) -> DataFrame:
    """``edges`` with the ``least`` node linked to each ``src``."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    return salted_join(edges, least, "src", hot=hubs)


def _large_star(edges: DataFrame, hubs: Sequence) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    return (with_least(both_ways(edges), hubs).where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"),
                    F.least("src", "least").alias("dst")).distinct())


def _small_star(edges: DataFrame, hubs: Sequence) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    moved = (with_least(edges, hubs).where(F.col("dst") != F.col("least"))
             .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
    return moved.unionByName(edges.groupBy("src").agg(F.min("dst").alias("dst"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst), where the
    component is the least node reachable.

    Alternates the large-star and small-star steps, which turn each
    component into a star around its least node.  Their number grows with
    the logarithm of the component's size, not with its longest path, no
    step holds a node's neighbours together in memory, and a hub's rows are
    reduced before they are shuffled.  Edges with a null end or from a node
    to itself link nothing; nodes without any other edge are not returned.
    """
    current = written(
        edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"),
                     F.least("src", "dst").alias("dst")).distinct(), "edges")
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)),
                            F.bit_xor(F.xxhash64("src", "dst")),
                            F.sum(F.shiftright(F.xxhash64("dst", "src"), 20))
                            ).first()
        if state == seen or not state[0]:
            return current.select(F.col("src").alias("node"),
                                  F.col("dst").alias("component")).unionByName(
                current.select(F.col("dst").alias("node"),
                               F.col("dst").alias("component")).distinct())
        seen = state
        # the large star gives no node more links than it had
        hubs = hot_keys(both_ways(current), "src", min_rows=HUB) if state[0] >= HUB else ()
        current = written(_small_star(_large_star(current, hubs), hubs), "edges")
