"""Explain flagged payments by the features that contributed most to their score.

At each split on a payment's decision path, the change in expected output from parent to child is attributed to the
split feature (the Saabas method). Summed over all trees, the contributions equal the difference between the payment's
margin and the mean margin of the table.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.models.scoring import (
    with_decision,
    build_input_vector,
    to_list_array,
    with_leaf_indices,
)
from cardrisk.models.trees import Deployment, Tree, TreeModel, to_feature_arrays

DEFAULT_TOP_REASONS = 3


def explain_flagged_rows(
    features: DataFrame, deployment: Deployment, top: int = DEFAULT_TOP_REASONS
) -> DataFrame:
    """Return each flagged row's `top` features by margin `contribution`, breaking ties by the model's feature order."""
    model = deployment.model
    leaf_counts = _count_leaf_rows(features, model)

    @F.arrow_udf("array<double>")
    def contributions_udf(vectors: pa.Array) -> pa.Array:
        inputs = to_feature_arrays(vectors)
        total = np.zeros((len(vectors), len(inputs)))
        for tree, counts in zip(model.trees, leaf_counts):
            total += _compute_leaf_contributions(tree, counts, len(inputs))[
                tree.leaves(inputs)
            ]
        return to_list_array(total.T)

    def build_sort_key(contribution: Column, feature_idx: Column) -> Column:
        return F.struct((-contribution).alias("weakness"), feature_idx.alias("place"))

    top_indices = F.slice(
        F.sort_array(F.transform("contributions", build_sort_key)), 1, top
    )["place"]
    return (
        with_decision(features, deployment)
        .filter("is_fraud")
        .select("id", "score", build_input_vector(features, model).alias("inputs"))
        .withColumn("contributions", contributions_udf("inputs"))
        .select("*", F.posexplode(top_indices).alias("rank", "place"))
        .select(
            "id",
            "score",
            (F.col("rank") + 1).alias("reason_rank"),
            F.get(F.lit(list(model.features)), "place").alias("feature"),
            F.get("inputs", "place").alias("value"),
            F.get("contributions", "place").alias("contribution"),
        )
    )


def _count_leaf_rows(features: DataFrame, model: TreeModel) -> list[list[int]]:
    """Count the rows in each leaf of each tree. At most one row per leaf is collected to the driver."""
    leaves_df = with_leaf_indices(features, model).select(
        F.posexplode("leaves").alias("tree", "leaf")
    )
    counts = [[0] * len(tree.leaf_value) for tree in model.trees]
    for tree_idx, leaf_idx, n_rows in (
        leaves_df.groupBy("tree", "leaf").count().collect()
    ):
        counts[tree_idx][leaf_idx] = n_rows
    return counts


def _compute_leaf_contributions(
    tree: Tree, leaf_counts: Sequence[int], n_features: int
) -> np.ndarray:
    """Return the feature contributions along the path to each leaf, with shape (n_leaves, n_features)."""
    counts = {-leaf - 1: count for leaf, count in enumerate(leaf_counts)}
    means = {-leaf - 1: value for leaf, value in enumerate(tree.leaf_value)}
    nodes = tree.parents_first()
    for node in reversed(nodes):
        left = tree.left_child[node]
        right = tree.right_child[node]
        counts[node] = counts[left] + counts[right]
        means[node] = (means[left] * counts[left] + means[right] * counts[right]) / max(
            counts[node], 1
        )

    contributions = {0: np.zeros(n_features)}
    for node in nodes:
        for child in (tree.left_child[node], tree.right_child[node]):
            contributions[child] = contributions[node].copy()
            contributions[child][tree.split_feature[node]] += means[child] - means[node]
    return np.array([contributions[-leaf - 1] for leaf in range(len(leaf_counts))])
