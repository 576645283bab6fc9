"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.stored import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them.

    ``edges`` has a > b. The large star moves a node's larger neighbours, the
    small star the node itself and its smaller ones.
    """
    if large:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.where("a > b").unionByName(least.withColumnRenamed("m", "b"))
    return moved.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: (a, b) edges -> (node, root).

    Large and small stars alternate until nothing changes, which takes about
    as many rounds as the logarithm of the longest path. Minima are taken
    before the shuffle, so a node with many neighbours is not a hot spot.
    Roots are not listed. Edges from a node to itself are ignored.
    """
    greater, less = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(edges.where("a <> b").select(greater.alias("a"), less.alias("b")).distinct(), "components")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        edges = stored(_star(_star(edges, large=True), large=False), "components")
