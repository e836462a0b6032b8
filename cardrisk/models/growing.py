"""Grow a single tree level-wise from gradient histograms over all training rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from cardrisk.models.binning import BinnedInput
from cardrisk.models.histograms import FIRMNESS, GRADIENT, ROWS, SURPLUS, EncodedTree
from cardrisk.models.trees import Tree

# Smaller gains are floating-point noise caused by summation order.
MIN_SPLIT_GAIN = 1e-10

# `leaf_histograms` bound to a training set. Takes the feature indices, the tree and the leaf indices.
HistogramFn = Callable[[Sequence[int], EncodedTree | None, Sequence[int]], np.ndarray]


@dataclass(eq=False)
class Node:
    """A tree node and its gradient statistics. Internal nodes route a row left if its bin is at most `limit`."""

    sums: np.ndarray
    input: BinnedInput | None = None
    limit: float = 0.0
    children: Sequence["Node"] = ()

    def leaves(self) -> list["Node"]:
        """Return the leaves of this subtree from left to right."""
        return [node for node in self._in_preorder() if not node.children]

    def steps(self, learning_rate: float, l2: float) -> list[float]:
        """Return each leaf's L2-regularised Newton step, scaled by `learning_rate`."""
        sums = np.transpose([leaf.sums for leaf in self.leaves()])
        return (
            -learning_rate * sums[GRADIENT] / (sums[FIRMNESS] - sums[SURPLUS] + l2)
        ).tolist()

    def stored(self, leaf_values: Sequence[float]) -> Tree:
        """Convert this subtree to a `Tree` with the given leaf values."""
        return Tree(*self._fields(BinnedInput.split, leaf_values))

    def coded(self, leaf_values: Sequence[float]) -> EncodedTree:
        """Convert this subtree to an `EncodedTree`, which splits on bin codes."""
        return self._fields(BinnedInput.coded_split, leaf_values)

    def _in_preorder(self) -> list["Node"]:
        return [
            self,
            *(node for child in self.children for node in child._in_preorder()),
        ]

    def _fields(
        self,
        split_fn: Callable[[BinnedInput, float], tuple],
        leaf_values: Sequence[float],
    ) -> list[list]:
        if not self.children:
            return [[0], [0.0], [True], [-1], [-2], [*leaf_values, *leaf_values]]
        internal = [node for node in self._in_preorder() if node.children]
        node_ids = {node: i for i, node in enumerate(internal)} | {
            leaf: -i - 1 for i, leaf in enumerate(self.leaves())
        }
        splits = (
            (*split_fn(node.input, node.limit), *map(node_ids.get, node.children))
            for node in internal
        )
        return [*map(list, zip(*splits)), list(leaf_values)]


def grow_tree(
    histogram_fn: HistogramFn,
    inputs: Sequence[BinnedInput],
    max_depth: int,
    min_leaf_rows: int,
    sample_inputs: Callable[[], Sequence[int]] | None = None,
) -> Node:
    """Grow a tree and return its root. Each node takes the split with the highest Newton gain, if any is positive.

    Each level runs one Spark job, which aggregates only the smaller child of each node; the sibling is derived by
    histogram subtraction. If given, `sample_inputs` returns the indices of the candidate `inputs` for each node.
    """
    features = sorted({binned_input.feature for binned_input in inputs})
    (root_hist,) = histogram_fn(features, None, [0])
    finder = _SplitFinder(root_hist, inputs, features, max(1, min_leaf_rows))
    root = Node(root_hist[:, 0].sum(axis=-1))
    level = {root: root_hist}
    for remaining_levels in reversed(range(max_depth)):
        for node, hist in level.items():
            finder.split(
                node, hist, sample_inputs() if sample_inputs else range(len(inputs))
            )
        parents = {
            node: hist
            for node, hist in level.items()
            if any(map(finder.is_large_enough, node.children))
        }
        if not (parents and remaining_levels):
            break
        siblings = [
            sorted(parent.children, key=lambda child: child.sums[ROWS])
            for parent in parents
        ]
        leaves, level = root.leaves(), {}
        child_hists = histogram_fn(
            features,
            root.coded([0.0] * len(leaves)),
            [leaves.index(smaller) for smaller, _ in siblings],
        )
        for (smaller, larger), parent_hist, child_hist in zip(
            siblings, parents.values(), child_hists
        ):
            # Zero out empty bins so that the subtraction leaves no floating-point residue in them.
            level |= {
                smaller: child_hist,
                larger: (parent_hist - child_hist)
                * (parent_hist[ROWS] > child_hist[ROWS]),
            }
    return root


class _SplitFinder:
    """Finds a node's best split. Thresholds are midpoints between bins that are non-empty in the full training set."""

    def __init__(
        self,
        root_hist: np.ndarray,
        inputs: Sequence[BinnedInput],
        features: Sequence[int],
        min_leaf_rows: int,
    ) -> None:
        self._inputs = inputs
        self._min_leaf_rows = min_leaf_rows
        self._columns = np.array(
            [features.index(binned_input.feature) for binned_input in inputs]
        )
        self._has_missing = np.array(
            [
                np.arange(root_hist.shape[-1] - 1) >= binned_input.missing_bin
                for binned_input in inputs
            ]
        )
        self._all_rows = self._up_to_bins(root_hist[ROWS], range(len(inputs)))

    def is_large_enough(self, node: Node) -> bool:
        """Return whether the node has enough rows to split into two leaves."""
        return node.sums[ROWS] >= 2 * self._min_leaf_rows

    def split(self, node: Node, hist: np.ndarray, candidates: Sequence[int]) -> None:
        """Split the node in place on the best of the candidate inputs, if the gain reaches `MIN_SPLIT_GAIN`."""
        if not self.is_large_enough(node):
            return
        left = self._up_to_bins(hist, candidates)
        right = left[..., -1:] - left
        is_valid = np.minimum(left[ROWS], right[ROWS]) >= self._min_leaf_rows
        is_valid &= np.minimum(left[FIRMNESS], right[FIRMNESS]) > 0
        with np.errstate(all="ignore"):
            step_diff = (
                left[GRADIENT] / left[FIRMNESS] - right[GRADIENT] / right[FIRMNESS]
            )
            gains = np.where(
                is_valid,
                left[FIRMNESS]
                * right[FIRMNESS]
                * (step_diff / node.sums[FIRMNESS]) ** 2,
                0,
            )
        best_idx, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_idx, split_bin] >= MIN_SPLIT_GAIN:
            cumulative_counts = self._all_rows[candidates[best_idx]]
            next_bin = np.searchsorted(
                cumulative_counts, cumulative_counts[split_bin], side="right"
            )
            node.input, node.limit = (
                self._inputs[candidates[best_idx]],
                float(split_bin + next_bin) / 2,
            )
            node.children = [
                Node(side[:, best_idx, split_bin].copy()) for side in (left, right)
            ]

    def _up_to_bins(self, hist: np.ndarray, candidates: Sequence[int]) -> np.ndarray:
        """Return cumulative sums over each candidate input's bins, counting missing values in its `missing_bin`."""
        columns = self._columns[candidates]
        missing = hist[..., :1]
        cumulative = hist[..., 1:].cumsum(axis=-1)
        return (
            cumulative.take(columns, axis=-2)
            + missing.take(columns, axis=-2) * self._has_missing[candidates]
        )
