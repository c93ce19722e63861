"""Distributed connected components over document links, without collecting any component on a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.execution import materialize_as_table
from meteospark.operators.lookups import Lookup


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to its ``component_id``, the smallest reachable id. Component roots are omitted.

    ``links`` is an edge list with two id columns. In each iteration, every node takes its smallest neighbour as its
    parent. The edge to the parent is shortcut to the grandparent, and all other edges move to the parents of their
    endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). The edge
    count never grows, path lengths halve, and iteration stops when every component is a star.
    """
    edges = _materialize_edges(links, *map(F.col, links.columns))
    while not _is_star_forest(edges):
        min_neighbours = edges.groupBy(F.col("high_id").alias("node")).agg(
            F.min("low_id").alias("parent")
        )
        parents = Lookup(min_neighbours, ["node"], materialize_as_table)
        for endpoint in ("high", "low"):
            edges = parents.join_to(edges.withColumn("node", F.col(f"{endpoint}_id")))
            edges = edges.withColumn(
                f"{endpoint}_parent", F.coalesce("parent", "node")
            ).drop("node", "parent")
        new_src = F.expr("if(low_id = high_parent, high_id, high_parent)")
        edges = _materialize_edges(edges, new_src, F.col("low_parent"))
    return edges.toDF("doc_id", "component_id")


def _materialize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.select(
        F.greatest(src, dst).alias("high_id"), F.least(src, dst).alias("low_id")
    )
    return materialize_as_table(edges.filter("high_id != low_id").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high_id, true, low_id, false) AS (node, is_high)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
