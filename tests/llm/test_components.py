import random

import numpy as np
from pyspark.sql import functions as F

from cardrisk.llm.blocks import find_candidate_block_pairs
from cardrisk.llm.components import SpanningForest, connected_components
from tests.llm.corpus import (
    sort_by_repr,
    brute_force_component_ids,
    collect_sorted_tuples,
)


def test_connected_components_assigns_min_node_id_for_chains_hubs_and_random_edges(
    any_spark,
):
    rng = random.Random(0)
    edges = (
        [(i, i + 1) for i in range(20)]
        + [(99, i) for i in range(30, 60)]
        + [(7, 7), (1, 0), (-5, 98), (None, 3)]
    )
    edges += [(rng.randrange(100, 150), rng.randrange(100, 150)) for _ in range(40)]
    nodes = sorted({node for edge in edges for node in edge} - {None})
    roots = brute_force_component_ids(
        nodes,
        lambda i, j: (nodes[i], nodes[j]) in edges or (nodes[j], nodes[i]) in edges,
    )
    actual = connected_components(any_spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_tuples(actual) == sort_by_repr(
        (node, root) for node, root in zip(nodes, roots) if node != root
    )


def test_spanning_forest_matches_brute_force_components():
    left, right = np.random.default_rng(0).integers(0, 80, (2, 60))
    forest = SpanningForest(np.arange(80))
    edges = set(zip(left, right)) | set(zip(right, left))
    forest.link(left[:25], right[:25])
    forest.link(left[25:], right[25:])
    assert forest.roots().tolist() == brute_force_component_ids(
        list(range(80)), lambda i, j: (i, j) in edges
    )


def test_hierarchical_block_search_returns_exactly_the_pairs_within_distance(spark):
    bounds = F.array(F.col("id") * 10).alias("low"), F.array(
        F.col("id") * 10 + 4
    ).alias("high")
    bounding_boxes = spark.range(1100).select(F.col("id").alias("block"), *bounds)
    pairs = find_candidate_block_pairs(
        bounding_boxes, 1100, 1, lambda gaps: gaps[0] <= 16
    )
    assert collect_sorted_tuples(pairs, "left", "right") == sort_by_repr(
        (a, b) for a in range(1100) for b in range(a, min(a + 3, 1100))
    )
