"""Connected components of links between documents, by repeated joins over the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the lowest node that a path reaches.

    Each round alternates two steps that keep every component connected and
    hang its nodes on ever lower ones: larger neighbours go to the lowest
    neighbour, then smaller neighbours do. When a round changes nothing, every
    component is a star round its lowest node. The number of rounds grows with
    the logarithm of the longest path, and a node with many neighbours is only
    ever aggregated, never gathered.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = written(edges, "links")
    mark = _mark(edges)
    while mark[0]:
        edges = written(_hang_smaller(_hang_larger(edges)), "links")
        last, mark = mark, _mark(edges)
        if mark == last:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
    return moved.union(lowest.select("a", "m")).distinct()
