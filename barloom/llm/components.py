"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.groups import with_group_aggregates
from barloom.llm.steps import Step


def connected_components(edges: DataFrame, step: Step) -> DataFrame:
    """Return (``node``, ``component``) for a two-column edge list, where ``component`` is the smallest reachable node.

    The smallest node of each component is omitted. The number of iterations is logarithmic in the length of the
    longest path. Each iteration is materialized, and high-degree nodes are spread across tasks to avoid skew.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    )
    current_edges = step(_drop_self_loops_and_duplicates(oriented_edges))
    while not _has_converged(current_edges):
        current_edges = step(_small_star_step(_large_star_step(current_edges)))
    return current_edges.withColumnRenamed("other", "component")


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node (0 to ``n_nodes`` - 1) of an in-memory graph with its smallest reachable node."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        endpoint_labels = labels[src], labels[dst]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges),
        ["node"],
        ["other"],
        least=F.min(F.least("node", "other")),
    )
    return (
        neighbours_df.filter(F.col("other") > F.col("node"))
        .select("other", "least")
        .toDF("node", "other")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_aggregates(
        edges, ["node"], ["other"], least=F.min("other")
    )
    return _drop_self_loops_and_duplicates(
        neighbours_df.select(
            F.inline(
                F.array(_edge_struct("node", "least"), _edge_struct("other", "least"))
            )
        )
    )


def _has_converged(edges: DataFrame) -> bool:
    node_stats_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return (
        node_stats_df.filter(
            (F.col("degree") > 1) & (F.col("least") < F.col("node"))
        ).count()
        == 0
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.inline(F.array(_edge_struct("node", "other"), _edge_struct("other", "node")))
    )


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("other")).distinct()


def _edge_struct(src: str, dst: str) -> Column:
    return F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
