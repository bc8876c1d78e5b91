"""Groups of linked rows: connected components of a link table of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stores import stored


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions by the links ``a[i]``-``b[i]``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, whole numbers).

    The component is the smallest node reachable. Each round hangs the neighbours of every
    node on the smallest of them, first the larger ones, then the smaller ones; the number of
    rounds grows with the logarithm of the longest chain. Rounds are written tables, sums are
    pre-aggregated, and joins read plain tables, so a node with very many links is split.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.select(larger, smaller).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        up = lowest.select(F.col("a").alias("b"), F.least("a", "low").alias("low"))
        hung = edges.join(up, "b").select("a", F.col("low").alias("b")).distinct()
        hung = stored(hung, "links")
        lowest = stored(hung.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        moved = hung.join(lowest, "a")
        edges = stored(moved.select("a", F.col("low").alias("b"))
                       .unionByName(moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                       .distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    tops = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        tops.withColumn("component", F.col("node")))
