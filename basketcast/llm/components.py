"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from basketcast.llm.tables import MaterialisedTable


def connected_components(pairs_df: DataFrame) -> MaterialisedTable:
    """Map each ``doc_id`` to its ``component_id``, the smallest reachable ID. Component roots are omitted.

    ``pairs_df`` has two ID columns, in either order. Each edge is directed towards its smaller endpoint, and a node's
    parent is its smallest out-neighbour. Each iteration shortcuts parent edges to the grandparent and moves all other
    edges to the parents of their endpoints, until every component is a star. This takes about log n iterations (Liu
    and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019). No task has to collect a
    node's adjacency list.
    """
    edges = _canonicalize_edges(pairs_df)
    while True:
        endpoints_df = edges.rows.select(
            col("doc_id").alias("node"), col("component_id").alias("parent")
        ).union(edges.rows.select("component_id", lit(None).cast("bigint")))
        nodes_df = endpoints_df.groupBy("node").agg(
            F.min("parent").alias("parent"), count("*").alias("degree")
        )
        inner_nodes = MaterialisedTable.of(
            nodes_df.where(col("parent").isNotNull() & (col("degree") > 1)).drop(
                "degree"
            )
        )
        if not inner_nodes.n_rows:
            return edges
        joined_df = _with_parent(
            _with_parent(edges.rows, inner_nodes, "doc_id", "upper"),
            inner_nodes,
            "component_id",
            "lower",
        )
        is_cross_edge = col("upper") < col("component_id")
        new_source = when(is_cross_edge, col("upper")).otherwise(col("doc_id"))
        edges = _canonicalize_edges(
            joined_df.select(new_source, coalesce("lower", "component_id"))
        )


def _canonicalize_edges(pairs_df: DataFrame) -> MaterialisedTable:
    pairs_df = pairs_df.toDF("one", "other").where(col("one") != col("other"))
    edges_df = pairs_df.select(
        greatest("one", "other").alias("doc_id"),
        least("one", "other").alias("component_id"),
    )
    return MaterialisedTable.of(edges_df.distinct())


def _with_parent(
    edges_df: DataFrame, parents: MaterialisedTable, endpoint_col: str, output_col: str
) -> DataFrame:
    joined_df = parents.join_to(
        edges_df.withColumn("node", col(endpoint_col)), ["node"]
    )
    return joined_df.select(*edges_df.columns, col("parent").alias(output_col))
