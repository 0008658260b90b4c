"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import written


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them: the larger neighbours, or the smaller ones."""
    if large:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = edges.join(least, "a")
    if large:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")).where("a > b").distinct()


def settled(edges: DataFrame) -> bool:
    """Whether every node ``a`` hangs on a single ``b`` that hangs on no other node."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (a, b) but the smallest of each component.

    The component is its smallest node. Large and small stars alternate until every node
    hangs on that node; each pass is written, so no pass repeats the ones before it. Edges that
    continue earlier components take few passes, or none if there is nothing new.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "components")
    while not settled(edges):
        edges = written(star(star(edges, large=True), large=False), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
