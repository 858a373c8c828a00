"""Iterative graph algorithms whose iteration count grows only logarithmically.

Each iteration is materialized to shared storage, so losing an executor recomputes at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, struct, when

from millrace.operators.groups import with_group_aggregate
from millrace.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component, returned as ``other``.

    ``edges`` has the same two columns. The smallest nodes themselves get no row. This is the
    alternating star contraction of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which never increases the number of edges.
    """
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    edges = materialize(
        edges.filter(col("node") != col("other")).select(*endpoints), "edges"
    )
    while not _is_forest_of_stars(edges):
        edges = materialize(_large_star(edges), "edges")
        edges = materialize(_small_star(edges), "edges")
    return edges


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return with_group_aggregate(edges, "node", "other", F.min, col("other"), "smallest")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return (
        _with_min_neighbor(_symmetrize_edges(edges))
        .filter(col("other") > col("node"))
        .select(col("other").alias("node"), least("node", "smallest").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    source_node = when(col("other") == col("smallest"), col("node")).otherwise(
        col("other")
    )
    new_edges = _with_min_neighbor(edges).select(source_node, "smallest")
    return new_edges.toDF("node", "other").distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), count("*").alias("degree"))
        .filter((col("smallest") < col("node")) & (col("degree") > 1))
        .isEmpty()
    )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow ``next`` pointers from each ``link`` to the end of its chain. Chains must be acyclic.

    Each row gets the ``outcome`` of its chain's last link and the number of links traversed as
    ``hops``. Uses pointer jumping, so each iteration doubles the distance covered.
    """
    links = materialize(links.withColumn("hops", lit(1).cast("long")), "chains")
    while not (unresolved := links.filter(col("next").isNotNull())).isEmpty():
        successor = struct("next", "outcome", "hops").alias("ahead")
        updated_cols = {
            "next": col("ahead.next"),
            "outcome": col("ahead.outcome"),
            "hops": col("hops") + col("ahead.hops"),
        }
        successor_lookup = links.select(col("link").alias("next"), successor)
        advanced = (
            unresolved.join(successor_lookup, "next")
            .withColumns(updated_cols)
            .drop("ahead")
        )
        resolved = links.filter(col("next").isNull())
        links = materialize(resolved.unionByName(advanced), "chains")
    return links.drop("next")
