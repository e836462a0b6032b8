"""Early stopping: track validation metrics per boosting round and stop once ROC-AUC no longer improves."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from cardrisk.models.rounds import ValidationSet
from cardrisk.models.trees import Tree, TreeModel
from cardrisk.runtime import create_small_dataframe

EARLY_STOPPING_ROUNDS = 50


@dataclass(frozen=True)
class RoundMetrics:
    """Metrics for trees 1..`tree_no`, the earliest best round so far, and whether early stopping triggered here."""

    tree_no: int
    roc_auc: float | None
    log_loss: float
    best_round: int
    stopped: bool


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The model truncated to its best round, plus the tree and metrics of every evaluated round."""

    model: TreeModel
    trees: Sequence[Tree]
    checkups: Sequence[RoundMetrics]

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the per-round validation metrics as a DataFrame."""
        schema = "tree_no int, roc_auc double, log_loss double, best_round int, stopped boolean"
        return create_small_dataframe(spark, map(asdict, self.checkups), schema)


def run_early_stopping(
    valid_df: DataFrame,
    features: Sequence[str],
    trees: Iterable[Tree],
    patience: int = EARLY_STOPPING_ROUNDS,
    batch: int = 1,
) -> EarlyStoppingResult:
    """Consume `trees` until ROC-AUC on `valid_df` has not improved for `patience` rounds, or they are exhausted.

    Stopping cannot trigger until `patience` rounds after the best one, so all rounds up to that point, rounded up to a
    multiple of `batch`, are evaluated in one job that resumes from the previous job's margins. If `valid_df` is
    missing a class, ROC-AUC is undefined and the first round remains the best.
    """
    tree_iter = iter(trees)
    consumed_trees = []
    history = []
    best_round, best_auc = 1, -math.inf
    validation_set = ValidationSet(valid_df, features)
    while (remaining_rounds := best_round + patience - len(consumed_trees)) > 0:
        if not (
            new_trees := list(
                islice(tree_iter, math.ceil(remaining_rounds / batch) * batch)
            )
        ):
            break
        for tree_no, (roc_auc, log_loss) in enumerate(
            validation_set.quality_after_each(new_trees), len(consumed_trees) + 1
        ):
            if roc_auc is not None and roc_auc > best_auc:
                best_round, best_auc = tree_no, roc_auc
            history.append(
                RoundMetrics(
                    tree_no,
                    roc_auc,
                    log_loss,
                    best_round,
                    tree_no - best_round >= patience,
                )
            )
            if history[-1].stopped:
                break
        consumed_trees += new_trees
    return EarlyStoppingResult(
        TreeModel(features, consumed_trees[:best_round]),
        consumed_trees[: len(history)],
        history,
    )
