"""Groups of values that are connected by chains of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(pairs: DataFrame) -> DataFrame:
    """(value, group) for every value in ``pairs`` (a, b), where the group is the least value reachable.

    Each step hangs a value's neighbours on the least of them, by turns the greater
    and the lesser ones, which halves long chains.  A value with very many
    neighbours is only ever aggregated or joined, never gathered in one place.
    Needs the session's checkpoint folder.
    """
    links = pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state, before = _summary(links), None
    while state != before:
        turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        greater = _with_least(links.unionByName(turned)).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lesser = _with_least(greater)
        hung = lesser.select("a", F.col("least").alias("b")).unionByName(lesser.select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = hung.where("a <> b").distinct().checkpoint()
        state, before = _summary(links), state
    members = links.select(F.col("a").alias("value"), F.col("b").alias("group"))
    return members.unionByName(links.select(F.col("b").alias("value"), F.col("b").alias("group")).distinct())


def _with_least(links: DataFrame) -> DataFrame:
    """The links, each with the least value among a and all its neighbours."""
    return links.join(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "a")


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
