"""Connected components of links between ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n nodes and links a[i] - b[i]: the smallest node reachable from each."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if (root == before).all():
            return root


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (a, b): the smallest id reachable from it.

    Each round hangs all neighbours of a node on the smallest of them, first the
    larger neighbours, then the smaller ones, until only stars are left; their
    number grows with the logarithm of the longest chain.  Links with a null or
    of an id with itself count for nothing.
    """
    state = links.where("a is not null and b is not null and a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = _mark(state)
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link")).select("link.*")
        state = small.where("a <> b").distinct().checkpoint()
        before, mark = mark, _mark(state)
        if mark == before:
            stars = state.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            return stars.unionByName(stars.select(F.col("component_id").alias("id"), "component_id").distinct())


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
