"""Compute exact ROC-AUC and log loss after every boosting round without materialising a row per payment and round.

Tasks sort and range-partition each round's scores, then shuffle them as packed arrays of distinct scores and counts.
Pairs within a range are counted after the shuffle, and pairs across ranges are derived from per-range class counts.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardrisk.functions.confusion import MIN_PROBABILITY, is_fraud_label
from cardrisk.models.scoring import coalesce_batches, build_input_vector, predict_margin
from cardrisk.models.trees import Tree, TreeModel, to_feature_arrays, probability
from cardrisk.operators.slicing import choose_slice_count
from cardrisk.runtime import stage

_BATCH_ROWS = 50_000
_SAMPLES_PER_RANGE = 64
_SCORES_PER_TASK = 10_000_000
# With fewer pending trees, re-evaluating them is faster than staging the rows with updated margins.
_TREES_PER_COPY = 64
_SCORE_COUNTS_SCHEMA = (
    "round long, range long, is_fraud boolean, scores binary, counts binary"
)
_RANGE_STATS_SCHEMA = (
    "round long, range long, frauds long, legits long, half_wins long, loss double"
)


class ValidationSet:
    """Validation rows with a `label` and `features`, whose margins carry over between batches of trees.

    Range boundaries are estimated from a sample, which affects only the partitioning and never the result.
    """

    def __init__(self, valid: DataFrame, features: Sequence[str]) -> None:
        inputs = build_input_vector(valid, TreeModel(features, [])).alias("inputs")
        df = valid.select(
            is_fraud_label().alias("is_fraud"), inputs, F.lit(0.0).alias("margin")
        )
        self._rows = df.dropna(subset="is_fraud")
        self._pending = []
        self._size = self._rows.count()
        self._ranges = choose_slice_count(valid.sparkSession, self._size)
        self._sample = np.zeros((len(features), 0))
        if self._ranges > 1:
            sampled = self._rows.sample(
                min(1.0, _SAMPLES_PER_RANGE * self._ranges / self._size), seed=0
            ).toArrow()
            self._sample = (
                to_feature_arrays(sampled["inputs"].combine_chunks())
                if len(sampled)
                else self._sample
            )
        self._sample_margins = np.zeros(self._sample.shape[1])

    def quality_after_each(
        self, trees: Sequence[Tree]
    ) -> list[tuple[float | None, float]]:
        """Append the trees to the ensemble and return ROC-AUC and log loss after each. Empty if there are no rows."""
        if len(self._pending) >= _TREES_PER_COPY:
            margin = predict_margin(self._pending, F.col("inputs"), F.col("margin"))
            self._rows, self._pending = (
                stage(self._rows.withColumn("margin", margin)),
                [],
            )
        previous_trees = self._pending
        boundaries = [self._cuts_after(tree) for tree in trees]
        self._pending = [*previous_trees, *trees]

        def build_sorted_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(_BATCH_ROWS, batches):
                inputs = to_feature_arrays(batch["inputs"])
                margins = sum(
                    (tree.outputs(inputs) for tree in previous_trees),
                    batch["margin"].to_numpy(),
                )
                is_fraud = batch["is_fraud"].to_numpy(zero_copy_only=False)
                for i, tree in enumerate(trees):
                    margins = margins + tree.outputs(inputs)
                    yield pa.RecordBatch.from_pylist(
                        list(
                            _count_scores_by_range(
                                i, probability(margins), is_fraud, boundaries[i]
                            )
                        )
                    )

        n_partitions = max(
            self._ranges, math.ceil(self._size * len(trees) / _SCORES_PER_TASK)
        )
        runs_df = self._rows.mapInArrow(
            build_sorted_runs, _SCORE_COUNTS_SCHEMA
        ).repartition(n_partitions, "round", "range")
        range_stats = sorted(
            runs_df.groupBy("round", "range")
            .applyInArrow(_compute_range_stats, _RANGE_STATS_SCHEMA)
            .collect()
        )
        return [
            _compute_auc_and_log_loss(round_stats)
            for _, round_stats in groupby(range_stats, lambda row: row.round)
        ]

    def _cuts_after(self, tree: Tree) -> np.ndarray:
        self._sample_margins += tree.outputs(self._sample)
        return np.unique(
            np.sort(probability(self._sample_margins))[
                _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
            ]
        )


def _count_scores_by_range(
    place: int, scores: np.ndarray, is_fraud: np.ndarray, boundaries: np.ndarray
) -> Iterator[dict]:
    """Yield one batch's distinct scores and their counts by class and range, for the round at index `place`."""
    for label in (False, True):
        distinct, counts = np.unique(scores[is_fraud == label], return_counts=True)
        for range_id, (start, end) in enumerate(
            pairwise([0, *np.searchsorted(distinct, boundaries), len(distinct)])
        ):
            if start < end:
                run = {
                    "scores": distinct[start:end].tobytes(),
                    "counts": counts[start:end].astype(np.int32).tobytes(),
                }
                yield {"round": place, "range": range_id, "is_fraud": label} | run


def _compute_range_stats(runs: pa.Table) -> pa.Table:
    """Compute one range's class counts, total log loss and `half_wins` (2 * concordant pairs + tied pairs)."""
    rows = runs.to_pylist()

    def concat_runs(label: bool, column: str, dtype: type) -> np.ndarray:
        return np.frombuffer(
            b"".join(run[column] for run in rows if run["is_fraud"] == label), dtype
        )

    fraud_scores, legit_scores = (
        concat_runs(label, "scores", np.float64) for label in (True, False)
    )
    fraud_counts, legit_counts = (
        concat_runs(label, "counts", np.int32).astype(np.int64)
        for label in (True, False)
    )
    distinct, inverse = np.unique(fraud_scores, return_inverse=True)
    frauds_at_or_above = fraud_counts.sum() - np.cumsum(
        np.bincount(inverse + 1, fraud_counts, 1)
    ).astype(np.int64)
    half_wins = sum(
        legit_counts @ frauds_at_or_above[np.searchsorted(distinct, legit_scores, side)]
        for side in ("left", "right")
    )
    counts_and_probs = ((fraud_counts, fraud_scores), (legit_counts, 1 - legit_scores))
    loss = -sum(
        np.sum(counts * np.log(np.maximum(probs, MIN_PROBABILITY)))
        for counts, probs in counts_and_probs
    )
    stats = {
        "frauds": fraud_counts.sum(),
        "legits": legit_counts.sum(),
        "half_wins": half_wins,
        "loss": loss,
    }
    return pa.Table.from_pylist(
        [{"round": rows[0]["round"], "range": rows[0]["range"]} | stats]
    )


def _compute_auc_and_log_loss(range_stats: Iterator[Row]) -> tuple[float | None, float]:
    """Compute ROC-AUC and log loss from one round's range statistics, which must be in ascending range order."""
    n_fraud = n_legit = half_wins = loss = 0
    for row in range_stats:
        half_wins += row.half_wins + 2 * row.frauds * n_legit
        n_fraud = n_fraud + row.frauds
        n_legit = n_legit + row.legits
        loss = loss + row.loss
    return (
        half_wins / (2 * n_fraud * n_legit) if n_fraud and n_legit else None
    ), loss / (n_fraud + n_legit)
