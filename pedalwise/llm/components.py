"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalwise.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """id and component (its smallest reachable id) for every id in the links (a, b).

    Each round merges every node into its smallest neighbour, that one into its own and so on to
    the end of the chain, and keeps the links between the merged nodes. The graph shrinks by at
    least half, a chain of any length is followed in steps that double, and no group is gathered.
    """
    links = scratch.keep(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = None
    while found is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        merged = scratch.keep(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("into")))
        merged = _follow(merged, scratch)
        found = merged.toDF("id", "component") if found is None else scratch.keep(
            found.join(merged, F.col("component") == F.col("node"), "left")
            .select("id", F.coalesce("into", "component").alias("component")))
        links = scratch.keep(
            links.join(merged, F.col("a") == F.col("node")).select(F.col("into").alias("a"), "b")
            .join(merged, F.col("b") == F.col("node")).select("a", F.col("into").alias("b"))
            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return found


def _follow(merged: DataFrame, scratch: Scratch) -> DataFrame:
    """Each node with the end of its chain, where a node leads to itself, in place of the next one."""
    moved = True
    while moved:
        ahead = merged.select(F.col("node").alias("into"), F.col("into").alias("further"))
        merged = scratch.keep(merged.join(ahead, "into").select("node", F.col("further").alias("into"), (F.col("further") != F.col("into")).alias("moved")))
        moved = not merged.where("moved").isEmpty()
        merged = merged.drop("moved")
    return merged
