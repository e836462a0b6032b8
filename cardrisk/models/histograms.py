"""Pack training rows into binary blocks and aggregate their gradients by leaf, feature and bin.

Each row takes one byte per feature, one for its label and eight for its margin. Tasks emit only partial histograms,
whose size depends on the tree rather than on the row count.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.models.binning import MISSING_CODE, BinnedInput
from cardrisk.models.scoring import coalesce_batches, to_list_array
from cardrisk.models.trees import to_feature_arrays, probability

# Statistics per feature and bin code. FIRMNESS is the Hessian clipped from below and SURPLUS is the amount added by
# clipping, so the unclipped Hessian is FIRMNESS - SURPLUS.
GRADIENT, FIRMNESS, ROWS, SURPLUS = _KINDS = range(4)

_BLOCK_SCHEMA = "y binary, codes binary, margins binary, code_type string"
# Larger blocks exceed the CPU cache and force every task to allocate new buffers when transferring them to Python.
_BLOCK_ROWS = 10_000
_MARGIN_RANGE = (-30.0, 30.0)
# Upper bound on any single row's Newton step during split finding.
_MAX_STEP_SIZE = 4.0
# Maximum number of partial histograms merged by one task or by the driver.
_FAN_IN = 32
# A Python worker only exceeds this many GC-tracked objects after importing modules.
_GC_FREEZE_THRESHOLD = 20_000

# The cell count, a bitmap of the non-empty cells, and the serialised statistics of those cells.
_SparseHistogram = tuple[int, np.ndarray, bytes]
# The fields of a `Tree` in preorder, splitting on `encode_bins` codes. A class would be pickled again for every job.
EncodedTree = Sequence[Sequence]
# Maps bin codes of shape (n_features, n_rows) to one value per row.
_TreePredictor = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class WeightedLogLoss:
    """Class-weighted log loss.

    Attributes:
        weights: The weights of the legitimate and fraud classes, in that order.
        is_curved: Whether to use the exact Hessian. If false, its constant upper bound is used instead.
    """

    weights: Sequence[float]
    is_curved: bool = True

    def derivatives(
        self, y: np.ndarray, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's gradient and Hessian."""
        weight = np.take(self.weights, y)
        p = probability(margins.clip(*_MARGIN_RANGE))
        return weight * (p - y), weight * (p * (1 - p) if self.is_curved else 0.25)


def pack_blocks(rows: DataFrame) -> DataFrame:
    """Pack the labels `y` and `codes` arrays into blocks, preserving row order and initialising margins to 0.

    Each block stores its partition ID in `part`, so floating-point sums are unchanged when partitions are coalesced.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(_BLOCK_ROWS, batches):
            y = batch["y"].to_numpy(zero_copy_only=False)
            codes = to_feature_arrays(batch["codes"])
            codes = codes.astype(np.min_scalar_type(codes.max()))
            block = {
                "y": y.tobytes(),
                "codes": codes.tobytes(),
                "margins": np.zeros(len(y)).tobytes(),
            }
            yield pa.RecordBatch.from_pylist([block | {"code_type": codes.dtype.str}])

    return (
        rows.select("y", "codes")
        .mapInArrow(pack, _BLOCK_SCHEMA)
        .withColumn("part", F.spark_partition_id().cast("long"))
    )


def unpack_blocks(blocks: DataFrame, inputs: Sequence[BinnedInput]) -> DataFrame:
    """Unpack blocks into rows, in order, with a numeric label `y` and a `bins` array holding one bin per input."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                y, codes, _ = _decode_block(block)
                yield pa.record_batch(
                    {
                        "y": y.astype(float),
                        "bins": to_list_array([x.bins(codes) for x in inputs]),
                    }
                )

    return blocks.mapInArrow(unpack, "y double, bins array<smallint>")


def update_margins(blocks: DataFrame, trees: Sequence[EncodedTree]) -> DataFrame:
    """Add the trees' outputs to the margins of each block."""

    def apply_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictors = [_build_tree_predictor(*tree) for tree in trees]
        for batch in batches:
            for block in batch.to_pylist():
                _, codes, margins = _decode_block(block)
                margins = sum((predict(codes) for predict in predictors), margins)
                yield pa.RecordBatch.from_pylist(
                    [block | {"margins": margins.tobytes()}]
                )

    return blocks.mapInArrow(apply_trees, blocks.schema)


def leaf_histograms(
    blocks: RDD,
    pending: Sequence[EncodedTree],
    loss: WeightedLogLoss,
    width: int,
    features: Sequence[int],
    tree: EncodedTree | None,
    leaves: Sequence[int],
) -> np.ndarray:
    """Compute gradient histograms for the given leaves, indexed by leaf, statistic, feature and bin code.

    Args:
        blocks: Training rows packed by `pack_blocks`. Should be cached.
        pending: Earlier trees whose outputs have not yet been added to the blocks' margins.
        loss: The loss function to differentiate.
        width: The number of bin codes.
        features: Indices of the features to build histograms for.
        tree: The tree grown so far. If None, all rows are in leaf 0.
        leaves: Indices of the leaves to build histograms for.
    """

    def aggregate_partition(
        partition: Iterator[dict],
    ) -> Iterator[tuple[int, _SparseHistogram]]:
        _freeze_imports()
        for part_id, part_blocks in groupby(partition, itemgetter("part")):
            yield part_id, _compute_partial_histograms(
                pending, loss, width, features, tree, leaves, part_blocks
            )

    return (
        _total(blocks.mapPartitions(aggregate_partition))
        .reshape(-1, len(features), len(leaves), width)
        .transpose(2, 0, 1, 3)
    )


def _compute_partial_histograms(
    pending: Sequence[EncodedTree],
    loss: WeightedLogLoss,
    width: int,
    features: Sequence[int],
    tree: EncodedTree | None,
    leaves: Sequence[int],
    blocks: Iterator[dict],
) -> _SparseHistogram:
    """Compute one source partition's contribution to `leaf_histograms`."""
    shape = (len(features), len(leaves) * width)
    predictors = [_build_tree_predictor(*fields) for fields in pending]
    # Store the gradient and clipped Hessian as one complex number so that a single pass accumulates both.
    sums = np.zeros(shape, complex)
    counts = np.zeros(shape, np.int64)
    clip_sums = np.zeros(shape)
    feature_offsets = np.arange(0, clip_sums.size, shape[1])[:, None]
    for y, codes, margins, slots in _iter_leaf_batches(blocks, tree, leaves):
        grad, hess = loss.derivatives(
            y, sum((predict(codes) for predict in predictors), margins)
        )
        clipped_hess = np.maximum(hess, np.abs(grad) / _MAX_STEP_SIZE)
        grad_hess = grad + 1j * clipped_hess
        cells = codes[features] + (slots * width).astype(np.min_scalar_type(shape[1]))
        for i in range(len(features)):
            feature_cells = cells[i].astype(np.intp)
            np.add.at(sums[i], feature_cells, grad_hess)
            counts[i] += np.bincount(feature_cells, minlength=shape[1])
        (clipped_idx,) = np.nonzero(clipped_hess > hess)
        clip_deltas = np.tile(
            clipped_hess[clipped_idx] - hess[clipped_idx], len(features)
        )
        np.add.at(
            clip_sums.ravel(),
            (cells.take(clipped_idx, axis=1) + feature_offsets).ravel(),
            clip_deltas,
        )
    return _to_sparse_histogram([sums.real, sums.imag, counts, clip_sums])


def _freeze_imports() -> None:
    """Exclude a worker's imported modules from post-task garbage collection, which takes longer than a short task."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _build_tree_predictor(
    features: Sequence[int],
    thresholds: Sequence[int],
    missing_left: Sequence[bool],
    left: Sequence[int],
    right: Sequence[int],
    leaf_values: Sequence[float],
) -> _TreePredictor:
    """Build a function that returns each row's leaf value in an `EncodedTree`.

    The tree is padded to a perfect binary tree. All splits are evaluated at once and the results are bit-packed. Each
    level then selects the half of the remaining bits that belongs to the branch the row takes.
    """
    # Below the root, the nodes of the left and right subtrees are interleaved, recursively.
    split_nodes, level = [], [0]
    while max(level) >= 0:
        split_nodes += [max(node, 0) for node in level]
        level = [
            children[node] if node >= 0 else node
            for children in (left, right)
            for node in level
        ]
    split_features = np.take(features, split_nodes)
    outputs = np.take(leaf_values, np.invert(level))
    # Where missing values go right, shift all codes down so that the missing code wraps around to the maximum.
    shifts = np.where(missing_left, 0, MISSING_CODE + 1)
    shifts, shifted_thresholds = np.array(
        [shifts, thresholds - shifts], np.min_scalar_type(int(max(thresholds)))
    )[:, split_nodes, None]

    def predict(codes: np.ndarray) -> np.ndarray:
        split_bits = np.packbits(
            codes.take(split_features, axis=0) - shifts > shifted_thresholds, axis=1
        )
        path_bits = []
        while len(split_bits):
            path_bits.append(split_bits[0])
            split_bits = split_bits[1::2] ^ (
                (split_bits[1::2] ^ split_bits[2::2]) & split_bits[0]
            )
        leaf_indices = np.zeros(codes.shape[1], np.min_scalar_type(len(split_features)))
        for goes_right in np.unpackbits(
            path_bits[::-1], axis=1, count=len(leaf_indices)
        ):
            leaf_indices += leaf_indices + goes_right
        return outputs.take(leaf_indices)

    return predict


def _decode_block(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a block into labels, bin codes of shape (n_features, n_rows), and margins."""
    y = np.frombuffer(block["y"], np.uint8)
    codes = np.frombuffer(block["codes"], block["code_type"])
    return y, codes.reshape(-1, len(y)), np.frombuffer(block["margins"])


def _iter_leaf_batches(
    blocks: Iterable[dict], tree: EncodedTree | None, leaves: Sequence[int]
) -> Iterator[list[np.ndarray]]:
    """Yield the `_decode_block` arrays for rows that reach `leaves`, plus each row's slot (its index into `leaves`).

    Deep leaves match few rows per block, so consecutive blocks are concatenated until they reach `_BLOCK_ROWS` rows.
    """
    if tree is None:
        yield from (
            [y, codes, margins, np.zeros(len(y), np.intp)]
            for y, codes, margins in map(_decode_block, blocks)
        )
        return
    *splits, leaf_values = tree
    predict_slots = _build_tree_predictor(
        *splits,
        [
            leaves.index(leaf) if leaf in leaves else -1
            for leaf in range(len(leaf_values))
        ],
    )

    def filter_block(block: dict) -> list[np.ndarray]:
        y, codes, margins = _decode_block(block)
        slots = predict_slots(codes)
        (matched_idx,) = np.nonzero(slots >= 0)
        return [
            column.take(matched_idx, axis=-1) for column in (y, codes, margins, slots)
        ]

    batch_iter = (batch for batch in map(filter_block, blocks) if len(batch[0]))
    for first_batch in batch_iter:
        buffer, n_rows = [first_batch], len(first_batch[0])
        while n_rows < _BLOCK_ROWS and (next_batch := next(batch_iter, None)):
            buffer.append(next_batch)
            n_rows += len(next_batch[0])
        yield [np.concatenate(chunks, axis=-1) for chunks in zip(*buffer)]


def _total(parts: RDD) -> np.ndarray:
    """Tree-reduce histograms keyed by partition ID. The merge order is fixed, so rounding is deterministic."""

    def merge_partition(
        part_id: int, partition: Iterator[tuple[int, _SparseHistogram]]
    ) -> Iterator[tuple[int, _SparseHistogram]]:
        if partials := list(partition):
            yield part_id, _to_sparse_histogram(_merge_histograms(partials))

    while (n_partitions := parts.getNumPartitions()) > _FAN_IN:
        shuffled = parts.partitionBy(
            math.ceil(n_partitions / _FAN_IN), lambda part_id: part_id // _FAN_IN
        )
        parts = shuffled.mapPartitionsWithIndex(merge_partition)
    return _merge_histograms(parts.collect())


def _to_sparse_histogram(sums: Sequence[np.ndarray]) -> _SparseHistogram:
    is_nonempty = sums[ROWS].ravel() > 0
    (indices,) = np.nonzero(is_nonempty)
    return (
        len(is_nonempty),
        np.packbits(is_nonempty),
        np.stack([stat.reshape(-1)[indices] for stat in sums]).tobytes(),
    )


def _merge_histograms(parts: Iterable[tuple[int, _SparseHistogram]]) -> np.ndarray:
    sorted_hists = [hist for _, hist in sorted(parts, key=itemgetter(0))]
    total = np.zeros((len(_KINDS), sorted_hists[0][0]))
    for n_cells, bitmap, values in sorted_hists:
        (indices,) = np.nonzero(np.unpackbits(bitmap, count=n_cells).view(bool))
        for stat_total, sums in zip(
            total, np.frombuffer(values).reshape(len(total), -1)
        ):
            np.add.at(stat_total, indices, sums)
    return total
