"""Connected components of a link graph, by alternating star contractions.

Each round re-points every node's neighbours at the smallest node it knows
(first its larger neighbours, then its smaller ones). The edge set shrinks to
one star per component in a few rounds. Rounds are joins and aggregates over
the edge table, so neither a component nor the edge list is ever held in one
place. Each half of a round is written before the next one starts: planned as one
query, they would keep dozens of shuffles and broadcasts on the driver at a time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.staging import measured, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` ``(a long, b long)``
    that is linked to another one; ``component`` is the smallest node
    reachable. Self-links, repeated edges and either direction are fine; a
    component's smallest node is among the rows. No edges give no rows."""
    state = {"rows": F.count(F.lit(1)), "checksum": F.bit_xor(F.xxhash64("a", "b"))}
    links, now = measured(
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
        **state,
    )
    before = None
    while now != before and now["rows"]:
        before = now
        links, now = measured(_small_star(stored(_large_star(links), "large_stars")), "links", **state)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = _smallest(both).select("a", F.least("a", "low").alias("low"))
    return (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    )


def _smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour. Dealt out again afterwards: a join on
    the aggregate's own partitioning could not split the links of a hub."""
    return links.groupBy("a").agg(F.min("b").alias("low")).hint("rebalance")


def _small_star(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = _smallest(links)
    moved = (
        links.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    )
    return moved.union(least.select("a", "low")).distinct()


def local_roots(linked: np.ndarray) -> np.ndarray:
    """The smallest row index reachable from each row of a symmetric boolean
    link matrix."""
    roots = np.arange(len(linked))
    waiting = linked.any(1)
    for start in np.flatnonzero(waiting):
        if not waiting[start]:
            continue
        reached = np.zeros(len(linked), bool)
        reached[start] = True
        front = np.array([start])
        while len(front):
            near = linked[front].any(0) & ~reached
            reached |= near
            front = np.flatnonzero(near)
        roots[reached] = start
        waiting &= ~reached
    return roots
