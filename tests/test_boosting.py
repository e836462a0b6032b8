"""Test that each tree is one gradient boosting step and that training is deterministic for the same input rows."""

import math
from contextlib import closing
from dataclasses import fields, replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier

from cardrisk.jobs import training
from cardrisk.models import boosting
from cardrisk.models.boosting import BoostingSettings, TrainingSet
from cardrisk.models.scoring import with_score
from cardrisk.models.trees import Tree
from cardrisk.schemas import FEATURES, DataError
from cardrisk.sources.folder import BASELINE_TABLE, DataFolder
from cardrisk.sources.model_store import ModelStore
from tests.support import pairwise_auc, collect_rows, find_leaf_index

STUMP_SETTINGS = BoostingSettings(max_rounds=5, max_leaves=2, min_leaf_rows=5)


def reference_gradients(
    y: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weight = len(y) / (2 * np.where(y, y.sum(), (~y).sum()))
    p = 1 / (1 + np.exp(-margins))
    return weight * (p - y), weight * p * (1 - p)


def test_published_trees_are_regularised_newton_steps_on_cumulative_margins(
    spark, sample_dir, tmp_path
):
    data = DataFolder(spark, sample_dir)
    settings = BoostingSettings(max_rounds=25, patience=4)
    rounds = collect_rows(
        training.publish(
            spark, data.path(BASELINE_TABLE), str(tmp_path), "next", settings
        ),
        "tree_no",
    )
    trees = [Tree(*(row[field.name] for field in fields(Tree))) for row in rounds]
    rows = collect_rows(data.baseline(), "ts", "id")
    n_train, margins = len(rows) * 4 // 5, np.zeros(len(rows))
    for tree, round_row in zip(trees, rounds):
        leaf_indices = np.array(
            [find_leaf_index(tree, [row[name] for name in FEATURES]) for row in rows]
        )
        grad, hess = reference_gradients(
            np.array([row["label"] == 1 for row in rows[:n_train]]), margins[:n_train]
        )
        assert (
            np.bincount(leaf_indices[:n_train]).min() >= 20
            and len(tree.leaf_value) <= 64
        )
        expected = (
            -0.05
            * np.bincount(leaf_indices[:n_train], grad)
            / (np.bincount(leaf_indices[:n_train], hess) + 1)
        )
        assert tree.leaf_value == pytest.approx(expected, abs=1e-9)
        margins += np.take(tree.leaf_value, leaf_indices)
        validation_rows = [
            row | {"score": margin}
            for row, margin in zip(rows[n_train:], margins[n_train:])
        ]
        assert round_row["valid_auc"] == pytest.approx(pairwise_auc(validation_rows))

    best_round = np.argmax([row["valid_auc"] for row in rounds]) + 1
    assert [row["kept"] for row in rounds] == [
        round_no <= best_round for round_no in range(1, min(best_round + 4, 25) + 1)
    ]
    assert (
        ModelStore(spark, str(tmp_path)).deployment("next").model.trees
        == trees[:best_round]
    )
    with pytest.raises(DataError, match="already exists"):
        training.publish(spark, data.path(BASELINE_TABLE), str(tmp_path), "next")


def test_each_split_maximises_gain_on_current_residuals(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 9, (600, 3)).astype(float)
    y = rng.random(600) < 0.15 + 0.2 * (x[:, 0] > 5) + 0.2 * (x[:, 1] > 2) + 0.2 * (
        x[:, 2] < 4
    )
    df = spark.createDataFrame(
        [(i, int(y[i]), *x[i].tolist()) for i in range(600)],
        ["id", "label", "a", "b", "c"],
    )
    trees = boosting.fit(
        df,
        ["a", "b", "c"],
        replace(STUMP_SETTINGS, learning_rate=0.5, feature_share=1.0),
    ).trees
    margins = np.zeros(600)
    for tree in trees:
        grad, hess = reference_gradients(y, margins)
        left_masks = {(f, float(v)): x[:, f] <= v for f in range(3) for v in range(8)}
        gains = {
            split: sum(
                grad[mask].sum() ** 2 / hess[mask].sum() for mask in (left, ~left)
            )
            for split, left in left_masks.items()
        }
        assert (tree.split_feature[0], tree.split_value[0]) == max(gains, key=gains.get)
        margins += tree.outputs(x.T)
    assert len({tree.split_feature[0] for tree in trees}) == 3


@pytest.mark.parametrize("frauds", ["x < 3", "x > 6"])
def test_missing_values_follow_branch_with_matching_labels(spark, frauds):
    df = spark.range(600).selectExpr("id", "double(nullif(id % 11, 10)) AS x")
    labelled_df = df.selectExpr("*", f"int(x IS NULL OR {frauds}) AS label")
    (tree,) = boosting.fit(
        labelled_df, ["x"], replace(STUMP_SETTINGS, max_rounds=1)
    ).trees
    assert (tree.split_value, tree.missing_left) == (
        ([2], [True]) if frauds == "x < 3" else ([6], [False])
    )
    assert tree.leaf_value[find_leaf_index(tree, [math.nan])] > 0


def test_exported_trees_match_mllib_predictions(spark, awkward_dir, monkeypatch):
    df = DataFolder(spark, awkward_dir).baseline()
    original_fit = GBTClassifier.fit
    fit_calls = []
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *args: fit_calls.append((original_fit(*args), args[1]))
        or fit_calls[0][0],
    )
    model = boosting.fit_throwaway(df, FEATURES, replace(STUMP_SETTINGS, max_leaves=8))
    ((mllib_model, vectors_df),) = fit_calls
    expected = sorted(
        row.probability[1] for row in mllib_model.transform(vectors_df).collect()
    )
    assert sorted(
        row.score for row in with_score(df, model).collect()
    ) == pytest.approx(expected, abs=1e-12)


def test_fit_is_independent_of_row_order_and_parallelism(
    spark, awkward_dir, monkeypatch
):
    df = DataFolder(spark, awkward_dir).baseline()
    settings = replace(STUMP_SETTINGS, max_leaves=16)
    model = boosting.fit(df, FEATURES, settings)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    assert (
        boosting.fit(df.repartition(5), FEATURES, settings) == model
        and len(model.trees) == 5
    )


def test_checkpointing_preserves_model_and_caches_are_released(
    spark, awkward_dir, monkeypatch
):
    baseline_df = DataFolder(spark, awkward_dir).baseline()
    training_set = TrainingSet.of(baseline_df, FEATURES)
    original_persist = type(baseline_df).persist
    cached_dfs = []
    monkeypatch.setattr(
        type(baseline_df),
        "persist",
        lambda df: cached_dfs.append(df) or original_persist(df),
    )
    model = training_set.fit(STUMP_SETTINGS)
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CHECKPOINT", 2)
    assert training_set.fit(STUMP_SETTINGS) == model
    assert cached_dfs and not any(df.storageLevel.useMemory for df in cached_dfs)


def test_fit_recovers_from_eviction_of_cached_margins(spark, awkward_dir):
    training_set = TrainingSet.of(DataFolder(spark, awkward_dir).baseline(), FEATURES)
    reference_model = training_set.fit(STUMP_SETTINGS)
    with closing(training_set.grow(STUMP_SETTINGS)) as trees:
        for expected in reference_model.trees:
            assert next(trees) == expected
            spark.catalog.clearCache()


def test_early_stopping_keeps_first_round_with_single_class_validation_set(
    spark, awkward_dir
):
    df = DataFolder(spark, awkward_dir).baseline()
    result = boosting.fit_with_early_stopping(
        df, df.filter("label = 1"), FEATURES, replace(STUMP_SETTINGS, patience=2)
    )
    assert (len(result.model.trees), len(result.trees)) == (1, 3)
