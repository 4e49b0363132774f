"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from emberline.llm.crowds import salted_join
from emberline.llm.frames import staged, materialize_step


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of a two-column edge list. A root is its component's minimum node.

    Edges point from the larger node to the smaller. In each iteration, a node with several parents keeps the smallest
    and links the others to it, then replaces that parent with its grandparent. This merges trees and halves their
    depth until only stars remain (based on Liu and Tarjan, "Simple concurrent labeling algorithms", 2019). Minima are
    partially aggregated before the shuffle and joins are salted, so a node may have any number of parents or children.
    """
    endpoints = [col(name) for name in edge_list.columns]
    edges = edge_list.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = staged(edges.where(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize_step(edges, _relink_and_compress_paths)
    return edges


def _relink_and_compress_paths(edges: DataFrame) -> DataFrame:
    min_parents = staged(edges.groupBy("node").agg(F.min("root").alias("parent")))
    relinked_edges = (
        salted_join(edges, min_parents, "node", "root")
        .where(col("root") != col("parent"))
        .select("root", "parent")
    )
    with_grandparents = salted_join(
        min_parents, min_parents.toDF("parent", "grandparent"), "parent", "node", "left"
    )
    return (
        with_grandparents.select(
            "node", coalesce("grandparent", "parent").alias("root")
        )
        .union(relinked_edges)
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return not degrees.where((col("is_child") > 0) & (col("degree") > 1)).count()
