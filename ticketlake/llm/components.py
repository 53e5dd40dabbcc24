"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tables import stored

MAX_ROUNDS = 60


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) that is not its component's smallest.

    Each round links all larger neighbours of a node, then all smaller ones, to
    the smallest neighbour, until every edge leads straight to the smallest
    node.  Minima are taken by grouped sums that combine before the shuffle and
    are joined back, so a node with very many edges needs no single task.
    Null ends and loops are ignored.
    """
    links = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = stored(links.where("a is not null and b is not null and a <> b").distinct(), "links")
    before = _mark(links)
    for _ in range(MAX_ROUNDS):
        if before[0] == 0:
            break
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        around = both.groupBy("high").agg(F.min("low").alias("least"))
        larger = (
            links.select(F.col("low").alias("at"), F.col("high").alias("other"))
            .join(around.withColumnRenamed("high", "at"), "at")
            .select(F.col("other").alias("high"), F.least("least", "at").alias("low"))
            .distinct()
        )
        larger = stored(larger, "links")
        below = larger.groupBy("high").agg(F.min("low").alias("least"))
        joined = larger.join(below, "high")
        links = joined.select("high", F.col("least").alias("low")).unionByName(
            joined.where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        )
        links = stored(links.distinct(), "links")
        after = _mark(links)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components are not settled after {MAX_ROUNDS} rounds")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _mark(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1]


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; ``roots`` holds each item's smallest set member."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
