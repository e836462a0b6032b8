"""Test that validation curves are exact and computed without materializing a value per payment and boosting round."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cardrisk.models import rounds
from cardrisk.models.stopping import run_early_stopping
from cardrisk.models.trees import Tree, TreeModel
from tests.fitting import make_feature_table
from tests.support import pairwise_auc

INPUT_FEATURES = ["v1", "v2"]
# The first tree gives every row the same score, and the last saturates the scores to exactly 0 and 1.
LEAF_VALUES = [0.0, 0.5, 0.25, 0.125, 0.75, 0.375, 1.0, 900.0]
TREES = [
    Tree([i % 2], [0.2 + i / 12], [True], [-1], [-2], [-step, step])
    for i, step in enumerate(LEAF_VALUES)
]


def test_per_round_metrics_are_exact_with_ties_and_unlabelled_rows(any_spark):
    validation_df = make_feature_table(any_spark, 400).withColumn(
        "label", F.when(F.col("id") % 7 > 0, F.col("label"))
    )
    y, *feature_values = np.array(
        validation_df.dropna(subset="label").select("label", *INPUT_FEATURES).collect()
    ).T
    eval_history = run_early_stopping(
        validation_df, INPUT_FEATURES, TREES, patience=4
    ).checkups
    assert [metrics.tree_no for metrics in eval_history] == list(range(1, 9))
    for metrics in eval_history:
        scores = TreeModel(INPUT_FEATURES, TREES[: metrics.tree_no]).scores(
            feature_values
        )
        scored_rows = [
            {"label": label, "score": score} for label, score in zip(y, scores)
        ]
        assert metrics.roc_auc == pytest.approx(pairwise_auc(scored_rows), abs=1e-14)
        assert metrics.log_loss == pytest.approx(
            -np.log(np.where(y, scores, 1 - scores).clip(1e-15)).mean(), rel=1e-12
        )


def test_single_tree_batch_is_validated_without_staging_rows(spark, monkeypatch):
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *_: pytest.fail("rows were written")
    )
    assert len(
        run_early_stopping(make_feature_table(spark), INPUT_FEATURES, TREES).checkups
    ) == len(TREES)


def test_small_tree_batches_stage_rows_once_and_match_single_batch_curve(
    spark, monkeypatch
):
    original_stage = rounds.stage
    staged_dfs = []
    trees = TREES[1:7] * 14
    monkeypatch.setattr(
        rounds, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    unbatched_set, batched_set = (
        rounds.ValidationSet(make_feature_table(spark, 400), INPUT_FEATURES)
        for _ in range(2)
    )
    curve = [
        metrics
        for start in range(0, 84, 16)
        for metrics in batched_set.quality_after_each(trees[start : start + 16])
    ]
    (aucs, losses), (expected_aucs, expected_losses) = zip(*curve), zip(
        *unbatched_set.quality_after_each(trees)
    )
    assert (
        aucs == expected_aucs
        and losses == pytest.approx(expected_losses, rel=1e-12)
        and len(staged_dfs) == 1
    )
