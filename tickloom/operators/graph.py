"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tickloom.operators.skew import lookup_join
from tickloom.session import materialize, materialize_result


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Map ``column`` from ``node`` to ``component`` using ``mapping``; flag matches as ``moved``."""
    lookup = mapping.select(
        col("node").alias(column), col("component").alias("_target")
    )
    updates = {column: coalesce("_target", column), "moved": col("_target").isNotNull()}
    return (
        lookup_join(df, lookup, [column], "left").withColumns(updates).drop("_target")
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    """Link each node to its smallest lower-id neighbour, then find the roots by pointer jumping."""
    parents = materialize(
        edges.groupBy(greatest("left", "right").alias("node")).agg(
            F.min(least("left", "right")).alias("component")
        )
    )
    while True:
        parents = materialize(_relabel_nodes(parents, "component", parents))
        if not parents.where("moved").count():
            return parents.select("node", "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another by a ``left``-``right`` edge.

    A component is labelled with its smallest node. Each iteration contracts every node into the
    root of its chain of smaller neighbours, until no edges remain. Two iterations at least halve
    the node count for any graph, and no task holds an entire component or adjacency list.
    """
    is_not_self_loop = col("left") != col("right")

    def contract_graph() -> DataFrame:
        remaining_edges = materialize(
            edges.where(is_not_self_loop).select("left", "right")
        )
        labels = None
        while True:
            root_mapping = _find_roots(remaining_edges)
            if labels is None:
                labels = root_mapping
            else:
                updated_labels = _relabel_nodes(labels, "component", root_mapping).drop(
                    "moved"
                )
                labels = materialize(root_mapping.unionByName(updated_labels))
            contracted = _relabel_nodes(
                _relabel_nodes(remaining_edges, "left", root_mapping),
                "right",
                root_mapping,
            )
            remaining_edges = materialize(
                contracted.where(is_not_self_loop).select("left", "right")
            )
            if not remaining_edges.count():
                roots = labels.select(col("component").alias("node"), "component")
                return labels.unionByName(roots.distinct())

    return materialize_result(edges.sparkSession, contract_graph)
