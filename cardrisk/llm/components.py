"""Connected components, computed across an edge table or locally within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.joins import join_lookup_table
from cardrisk.runtime import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    `input_edges` has two integer columns. In each iteration, a node takes its smallest neighbour as its parent, that
    edge is shortcut to the grandparent, and its other edges move to the parents of both endpoints (Liu and Tarjan,
    2019). The edge count never grows and path lengths halve. Parents are found by partial aggregation, so the edges of
    a high-degree node are never collected in a single task.
    """
    edges = _stage_edges(
        input_edges.toDF("one", "other").withColumn("moved", F.lit(True))
    )
    while True:
        n_edges, n_changed = edges.agg(F.count("*"), F.count_if("moved")).first()
        if not n_changed:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        edges_with_parents = join_lookup_table(
            edges, parents, ["high"], table_rows=n_edges
        )
        edges_with_parents = join_lookup_table(
            edges_with_parents,
            parents.toDF("low", "above"),
            ["low"],
            "left",
            table_rows=n_edges,
        )
        is_parent_edge = F.col("low") == F.col("parent")
        edges = _stage_edges(
            edges_with_parents.select(
                F.when(is_parent_edge, F.col("high"))
                .otherwise(F.col("parent"))
                .alias("one"),
                F.coalesce("above", "low").alias("other"),
                (~is_parent_edge | F.col("above").isNotNull()).alias("moved"),
            )
        )


def _stage_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("one", "other").alias("high"), F.least("one", "other").alias(
        "low"
    )
    return stage(
        edges.filter(F.col("one") != F.col("other"))
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )


def with_component_root(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the component root of `node_col`. An isolated node is its own root."""
    joined_df = join_lookup_table(
        df, components.toDF(node_col, output_col), [node_col], "left"
    )
    return joined_df.withColumn(output_col, F.coalesce(output_col, node_col))


class SpanningForest:
    """Union-find structure that tracks connected components within a single task.

    A cluster of near-duplicates has a quadratic number of edges. Its spanning tree connects the same nodes with one
    edge per node, so the task only needs to emit those edges.
    """

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._roots = np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of node indices in `left` and `right`."""
        while (disconnected := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disconnected]]
            right = self._roots[right[disconnected]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def roots(self) -> np.ndarray:
        """Return the root of each node's component."""
        return self._nodes[self._roots]
