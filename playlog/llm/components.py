"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.session import stage


def _point_to_smallest(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest id the node knows.

    ``only_smaller`` keeps, for each node, its links to smaller ids (and the node
    itself moves with them); otherwise its links to larger ids move.  The
    smallest id is a combining aggregate, so a node with very many links is never
    gathered in one place; the join back splits at run time if it is skewed.
    """
    if only_smaller:
        near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    smallest = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = near.join(smallest, "u")
    if only_smaller:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    else:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link; component = smallest node reachable.

    Nodes without links do not appear.  Null ends and self-links are ignored; the
    order and repetition of links do not matter; no links give an empty result.
    Each round is written to the shared checkpoint folder.
    """
    edges = stage(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                  .where("a is not null and b is not null and a <> b"), "links")
    state = None
    while True:
        edges = stage(_point_to_smallest(_point_to_smallest(edges, False), True), "stars")
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (row[0], row[1]) == state:
            break
        state = (row[0], row[1])
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
