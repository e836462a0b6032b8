"""Fit class-balanced gradient-boosted trees.

MLlib's `GBTClassifier` has no warm start, so it cannot do early stopping with patience, and it has no leaf
regularisation. MLlib's single-tree learners convert and bin all rows again on every fit. Here the rows are binned and
packed once. In each round, Spark aggregates the log-loss gradients at the current margins into histograms, which give
the splits of one tree, and each leaf value is set to its regularised Newton step.

Throwaway models with a fixed number of rounds need neither early stopping nor regularisation, so they use
`GBTClassifier` on small tables. On large tables they apply its update rule using the same histograms.
"""

import math
import random
import re
import uuid
from collections.abc import Generator, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import count, islice

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardrisk.functions.columns import double_array, double_array_lit, quoted
from cardrisk.functions.confusion import is_fraud_label
from cardrisk.functions.numbers import is_missing, is_true
from cardrisk.models.binning import BinnedInput, encode_bins, plan_bins
from cardrisk.models.growing import MIN_SPLIT_GAIN, Node, grow_tree
from cardrisk.models.histograms import (
    EncodedTree,
    WeightedLogLoss,
    update_margins,
    leaf_histograms,
    pack_blocks,
    unpack_blocks,
)
from cardrisk.models.stopping import (
    EARLY_STOPPING_ROUNDS,
    EarlyStoppingResult,
    run_early_stopping,
)
from cardrisk.models.trees import Tree, TreeModel
from cardrisk.operators.slicing import get_single_slice_max_rows
from cardrisk.runtime import checkpoint
from cardrisk.schemas import DataError

# Each partition produces a set of histograms per tree level, so use few partitions unless they would get too large.
_MAX_PARTITIONS_TO_COALESCE = 12
_PARTITION_ROWS = (50_000, 500_000)
# Reapplying the last few trees to the margins in every job is cheaper than re-caching the rows after each tree.
_ROUNDS_PER_CACHE = 8
# Truncate the lineage periodically: every round left in it is replanned and serialised with each task.
_ROUNDS_PER_CHECKPOINT = 64
# Further digits of a leaf value are floating-point noise that depends on summation order.
_LEAF_DECIMALS = 10

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# The storage format requires at least one split, so this placeholder represents a model that found no useful split.
ZERO_MARGIN_TREE = Tree([0], [0.0], [True], [-1], [-2], [0.0, 0.0])


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    Attributes:
        max_rounds: Maximum number of trees.
        learning_rate: Shrinkage factor applied to each tree's leaf values.
        max_leaves: Maximum number of leaves per tree, which determines the depth limit.
        feature_share: Fraction of features sampled for each tree.
        patience: Number of rounds without improvement before early stopping.
        bins: Maximum number of bins per feature for split finding.
        min_leaf_rows: Minimum number of rows per leaf.
        l2: L2 regularisation on leaf values, added to each leaf's Hessian.
        seed: Random seed for data splits and all sampling.
    """

    max_rounds: int = 2000
    learning_rate: float = 0.05
    max_leaves: int = 64
    feature_share: float = 0.8
    patience: int = EARLY_STOPPING_ROUNDS
    bins: int = 255
    min_leaf_rows: int = 20
    l2: float = 1.0
    seed: int = 42

    @property
    def depth(self) -> int:
        """Maximum tree depth, counted in splits from the root to a leaf."""
        return self.max_leaves.bit_length() - 1


@dataclass(frozen=True)
class TrainingSet:
    """Binned training data, checkpointed once and reusable across fits.

    Attributes:
        features: Feature names, in order.
        inputs: Binned features that are candidates for splits.
        size: Number of rows.
        weights: Class-balancing weights for legitimate and fraudulent rows, in that order.
        blocks: Rows packed by `pack_blocks`.
    """

    features: Sequence[str]
    inputs: Sequence[BinnedInput]
    size: int
    weights: Sequence[float]
    blocks: DataFrame

    @classmethod
    def of(
        cls,
        train: DataFrame,
        features: Sequence[str],
        bins: int = BoostingSettings.bins,
        fits: int = 1,
    ) -> "TrainingSet":
        """Build from rows with `id`, `label` and `features`. Raises `DataError` unless both classes are present.

        Floating-point sums depend on partitioning, so for reproducibility the rows are partitioned and sorted by id.
        The partition count depends only on the row count and the number of concurrent `fits`.
        """
        is_fraud = is_true(is_fraud_label())
        missing_flags = F.array(
            *(F.bool_or(is_missing(quoted(name))) for name in features)
        )
        total, frauds, has_missing = train.agg(
            F.count("*"), F.count_if(is_fraud), missing_flags.alias("missing")
        ).first()
        if not 0 < frauds < total:
            raise DataError("the training rows have fewer than two classes")

        labelled = train.select(
            "id", is_fraud.alias("y"), double_array(features).alias("inputs")
        )
        inputs = plan_bins(labelled, total, has_missing, bins)
        max_partitions, min_partitions = (
            math.ceil(total / size) for size in _PARTITION_ROWS
        )
        rows = (
            labelled.select(
                "id", "y", encode_bins(F.col("inputs"), inputs).alias("codes")
            )
            .repartition(
                max(
                    2,
                    min(_MAX_PARTITIONS_TO_COALESCE // fits, max_partitions),
                    min_partitions,
                ),
                "id",
            )
            .sortWithinPartitions("id", "y", "codes")
        )
        weights = [total / (2 * size) for size in (total - frauds, frauds)]
        return cls(features, inputs, total, weights, checkpoint(pack_blocks(rows)))

    def fit(self, settings: BoostingSettings) -> TreeModel:
        """Fit a model with up to `max_rounds` boosting rounds."""
        with closing(self.grow(settings)) as trees:
            return TreeModel(self.features, list(islice(trees, settings.max_rounds)))

    def fit_throwaway(self, settings: BoostingSettings) -> TreeModel:
        """Fit `max_rounds` trees like `GBTClassifier`: one gradient step per tree and no leaf regularisation."""
        if self.size > get_single_slice_max_rows(self.blocks.sparkSession):
            return TreeModel(self.features, list(self._gradient_steps(settings)))
        rows = unpack_blocks(self.blocks, self.inputs).select(
            F.col("y").alias("label"),
            F.get(double_array_lit(self.weights), F.col("y").cast("int")).alias(
                "weight"
            ),
            array_to_vector(F.col("bins")).alias("features"),
        )
        model = GBTClassifier(
            weightCol="weight",
            maxIter=settings.max_rounds,
            stepSize=settings.learning_rate,
            featureSubsetStrategy=str(float(settings.feature_share)),
            **_tree_params(self.inputs, settings),
        ).fit(rows)
        # MLlib's margin is half of the log odds.
        nodes = iter(_NODE_PATTERN.findall(model.toDebugString))
        return TreeModel(
            self.features,
            [
                _parse_tree(nodes, self.inputs, 2 * weight)
                for weight in model.treeWeights
            ],
        )

    def grow(self, settings: BoostingSettings) -> Generator[Tree, None, None]:
        """Lazily fit and yield trees until no split reduces the loss. Close the generator to release its cache."""
        all_features = range(len(self.features))
        rng = random.Random(settings.seed)
        with closing(_MarginCache(self, WeightedLogLoss(self.weights))) as margins:

            def try_grow_tree(features: Sequence[int]) -> Node | None:
                candidates = [
                    binned for binned in self.inputs if binned.feature in features
                ]
                root = grow_tree(
                    margins.histograms,
                    candidates,
                    settings.depth,
                    settings.min_leaf_rows,
                )
                return root if root.children else None

            for round_no in count(1):
                sampled_features = rng.sample(
                    all_features, math.ceil(settings.feature_share * len(all_features))
                )
                if not (
                    root := try_grow_tree(sampled_features)
                    or try_grow_tree(all_features)
                ):
                    if round_no == 1:
                        yield ZERO_MARGIN_TREE
                    return
                leaf_values = [
                    round(step, _LEAF_DECIMALS)
                    for step in root.steps(settings.learning_rate, settings.l2)
                ]
                yield root.stored(leaf_values)
                margins.add(root.coded(leaf_values))

    def _gradient_steps(self, settings: BoostingSettings) -> Iterator[Tree]:
        """Yield trees using MLlib's update rule.

        Features are sampled per node, the first tree has no shrinkage, and the learning rate applies to half of the
        log odds.
        """
        input_indices = range(len(self.inputs))
        rng = random.Random(settings.seed)

        def sample_inputs() -> list[int]:
            return sorted(
                rng.sample(
                    input_indices,
                    math.ceil(settings.feature_share * len(input_indices)),
                )
            )

        with closing(
            _MarginCache(self, WeightedLogLoss(self.weights, is_curved=False))
        ) as margins:
            for tree_index in range(settings.max_rounds):
                root = grow_tree(
                    margins.histograms,
                    self.inputs,
                    settings.depth,
                    settings.min_leaf_rows,
                    sample_inputs,
                )
                leaf_values = root.steps(
                    2 * settings.learning_rate if tree_index else 1.0, l2=0.0
                )
                yield root.stored(leaf_values)
                margins.add(root.coded(leaf_values))


class _MarginCache:
    """Cached rows and margins for one fit. If an executor is lost, they are recomputed from the last checkpoint.

    Margin updates use the DataFrame. Histograms use its RDD, which is also cached: a DataFrame query would be
    replanned, and its rows converted for Python again, at every level of every tree.
    """

    def __init__(self, rows: TrainingSet, loss: WeightedLogLoss) -> None:
        self._loss = loss
        self._width = max(len(binned.edges) for binned in rows.inputs) + 2
        self._rounds = 0
        self._pending = []
        self._cached = []
        # Make the query plan unique, or fits that share a training set would unpersist each other's cache.
        self._cache(
            _coalesce_to_cores(rows.blocks).withColumn("fit", F.lit(uuid.uuid4().hex))
        )

    def close(self) -> None:
        """Unpersist all remaining cached data."""
        self._free(keep=0)

    def histograms(
        self, features: Sequence[int], tree: EncodedTree | None, leaves: Sequence[int]
    ) -> np.ndarray:
        """Compute `leaf_histograms` at the current margins, including all trees added so far."""
        _, blocks = self._cached[-1]
        result = leaf_histograms(
            blocks, self._pending, self._loss, self._width, features, tree, leaves
        )
        self._free(keep=1)
        return result

    def add(self, tree: EncodedTree) -> None:
        """Add a tree's predictions to the margins."""
        self._rounds, self._pending = self._rounds + 1, [*self._pending, tree]
        should_checkpoint = self._rounds % _ROUNDS_PER_CHECKPOINT == 0
        if should_checkpoint or len(self._pending) == _ROUNDS_PER_CACHE:
            df, _ = self._cached[-1]
            df, self._pending = update_margins(df, self._pending), []
            self._cache(checkpoint(df) if should_checkpoint else df)

    def _cache(self, df: DataFrame) -> None:
        # Binary DataFrame columns reach Python as text, which takes longer to decode than to aggregate. Bytes
        # returned from Python do not, so cache the mapped RDD.
        blocks = df.persist().rdd.map(Row.asDict)
        self._cached.append((df, blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)))

    def _free(self, keep: int) -> None:
        while len(self._cached) > keep:
            for dataset in self._cached.pop(0):
                dataset.unpersist()


def fit(
    train: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> TreeModel:
    """Fit a model with up to `max_rounds` boosting rounds on rows with `id`, `label` and `features`."""
    return TrainingSet.of(train, features, settings.bins).fit(settings)


def fit_throwaway(
    train: DataFrame, features: Sequence[str], settings: BoostingSettings, fits: int = 1
) -> TreeModel:
    """Run `TrainingSet.fit_throwaway` on rows with `id`, `label` and `features`, as one of `fits` concurrent fits."""
    return TrainingSet.of(train, features, settings.bins, fits).fit_throwaway(settings)


def fit_with_early_stopping(
    train: DataFrame,
    valid: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> EarlyStoppingResult:
    """Boost until ROC-AUC on `valid` has not improved for `patience` rounds, and keep the best round."""
    with closing(
        TrainingSet.of(train, features, settings.bins).grow(settings)
    ) as trees:
        return run_early_stopping(
            valid, features, islice(trees, settings.max_rounds), settings.patience
        )


def _coalesce_to_cores(blocks: DataFrame) -> DataFrame:
    """Coalesce a small number of partitions to fit the available cores, as launch overhead dominates short tasks."""
    partitions = blocks.rdd.getNumPartitions()
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    return (
        blocks.coalesce(math.ceil(partitions / math.ceil(partitions / cores)))
        if cores < partitions <= _MAX_PARTITIONS_TO_COALESCE
        else blocks
    )


def _tree_params(inputs: Sequence[BinnedInput], settings: BoostingSettings) -> dict:
    return {
        "maxDepth": settings.depth,
        "maxBins": max(len(binned.edges) for binned in inputs) + 1,
        "minInstancesPerNode": settings.min_leaf_rows,
        "minInfoGain": MIN_SPLIT_GAIN,
        "seed": settings.seed,
    }


def _parse_tree(
    nodes: Iterator[tuple[str, str, str]],
    inputs: Sequence[BinnedInput],
    scale: float = 1.0,
) -> Tree:
    """Parse one tree from MLlib's debug string, the only place where PySpark exposes tree nodes.

    Nodes are listed in preorder, which matches the leaf numbering.
    """
    splits, leaves = [], []

    def parse_node() -> int:
        input_index, threshold, prediction = next(nodes)
        if prediction:
            leaves.append(scale * float(prediction))
            return -len(leaves)
        split_index = len(splits)
        splits.append(list(inputs[int(input_index)].split(float(threshold))))
        splits[split_index].extend([parse_node(), parse_node()])
        return split_index

    if parse_node() < 0:
        return replace(ZERO_MARGIN_TREE, leaf_value=leaves * 2)
    return Tree(*map(list, zip(*splits)), leaves)
