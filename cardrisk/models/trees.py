"""Storage format for gradient-boosted tree models, with vectorized inference on a batch of rows within a task."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# One array per feature, in the model's feature order, with NaN for missing values.
FeatureArrays = Sequence[np.ndarray]


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as parallel lists of internal nodes, with the root at index 0.

    A child index c >= 0 refers to an internal node, and c < 0 refers to leaf -c - 1.
    """

    split_feature: Sequence[int]
    split_value: Sequence[float]
    missing_left: Sequence[bool]
    left_child: Sequence[int]
    right_child: Sequence[int]
    leaf_value: Sequence[float]

    def leaves(self, feature_arrays: FeatureArrays) -> np.ndarray:
        """Return the leaf index for each row, evaluating each split as one vectorized comparison."""
        index_dtype = np.min_scalar_type(-len(self.leaf_value)).type
        leaves_by_node = {
            -leaf - 1: index_dtype(leaf) for leaf in range(len(self.leaf_value))
        }
        for node in reversed(self.parents_first()):
            left = leaves_by_node.pop(self.left_child[node])
            right = leaves_by_node.pop(self.right_child[node])
            leaves_by_node[node] = right + self.goes_left(node, feature_arrays).view(
                np.int8
            ) * (left - right)
        return leaves_by_node[0]

    def goes_left(self, node: int, feature_arrays: FeatureArrays) -> np.ndarray:
        """Return a boolean mask of the rows that take the left branch at an internal node."""
        values = feature_arrays[self.split_feature[node]]
        threshold = self.split_value[node]
        return ~(values > threshold) if self.missing_left[node] else values <= threshold

    def parents_first(self) -> list[int]:
        """Return the internal nodes in pre-order, so each parent precedes its children."""
        order, stack = [], [0]
        while stack:
            order.append(node := stack.pop())
            stack += [
                child
                for child in (self.left_child[node], self.right_child[node])
                if child >= 0
            ]
        return order

    def outputs(self, feature_arrays: FeatureArrays) -> np.ndarray:
        """Return this tree's contribution to each row's margin."""
        return np.take(self.leaf_value, self.leaves(feature_arrays))


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble: feature names in input order and trees in boosting order."""

    features: Sequence[str]
    trees: Sequence[Tree]

    def scores(self, feature_arrays: FeatureArrays) -> np.ndarray:
        """Return the predicted fraud probability for each row."""
        return probability(sum(tree.outputs(feature_arrays) for tree in self.trees))


@dataclass(frozen=True)
class Deployment:
    """A versioned model and its decision threshold."""

    version: str
    model: TreeModel
    threshold: float


def probability(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities with the logistic (sigmoid) function."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def to_feature_arrays(vectors: pa.ListArray) -> FeatureArrays:
    """Transpose a batch of equal-length feature vectors into one array per feature."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
        .T.copy()
    )
