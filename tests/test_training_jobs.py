"""Tests for the model training jobs: holdout accuracy, stored artifacts and data leakage."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.jobs import experiments, lifecycle
from cardrisk.jobs import training as training_job
from cardrisk.models.scoring import with_score
from cardrisk.models.trees import Tree, TreeModel
from cardrisk.operators.drift import DriftRules
from cardrisk.operators.splits import find_holdout_cutoff
from cardrisk.plans import drift, training
from cardrisk.plans.sql import load_sql
from cardrisk.schemas import (
    PCA_COLUMNS,
    FEATURES,
    POLICY_SCHEMA,
    VELOCITY_FEATURES,
    DataError,
)
from cardrisk.sources.folder import BASELINE_TABLE, PAYMENTS_TABLE, DataFolder
from cardrisk.sources.model_store import ModelStore
from cardrisk.sources.tables import read_table
from tests.support import (
    find_min_cost_threshold,
    run_duckdb_query,
    pairwise_auc,
    collect_rows,
)

FAST_SETTINGS = replace(experiments.FIXED_ROUND_SETTINGS, max_rounds=10)

# Scale factor at which each query's test set has enough fraud cases for evaluation.
SCALE_FACTORS = {
    "train_fraud_model": "sf0.1",
    "walk_forward_retrain": "sf0.1",
    "retrain_on_drift": "sf0.1",
    "search_model_settings": "sf0.01",
    "csv_to_decisions": "sf0.1",
    "retrain_and_tune": "sf0.1",
    "velocity_ablation": "sf0.1",
    "drift_classifier": "sf0.1",
}


@pytest.fixture(scope="module")
def runs(request, spark, data_root, tmp_path_factory):
    """Run the selected tests' queries concurrently and yield their futures, keyed by query name."""

    def run_query(name: str, output_dir: str):
        data_dir = str(data_root / SCALE_FACTORS[name])
        return (
            collect_rows(getattr(training, name)(spark, data_dir, output_dir)),
            data_dir,
            output_dir,
        )

    selected_queries = [
        name
        for name in SCALE_FACTORS
        if any(item.name == f"test_{name}" for item in request.session.items)
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, str(tmp_path_factory.mktemp(name)))
            for name in selected_queries
        }


@pytest.fixture
def outcome(request, runs):
    """Return the rows, data directory and output directory of the query that the test is named after."""
    return runs[request.node.name.removeprefix("test_")].result()


def group_rows_by(rows: list[dict], *columns: str) -> dict:
    def get_key(row: dict) -> tuple:
        return tuple(row[column] for column in columns)

    return {
        key: list(group) for key, group in groupby(sorted(rows, key=get_key), get_key)
    }


def assert_predictions_match_threshold(rows: list[dict]) -> None:
    assert {row["threshold"] for row in rows} == {find_min_cost_threshold(rows)}
    assert all(
        row["is_fraud"] == (row["score"] >= row["threshold"]) and 0 <= row["score"] <= 1
        for row in rows
    )


def assert_is_holdout(rows: list[dict], data_dir: str) -> None:
    expected = run_duckdb_query(
        data_dir,
        f"SELECT id FROM ({load_sql('temporal_holdout')}) WHERE split = 'holdout' ORDER BY id",
    )
    assert sorted(row["id"] for row in rows) == expected["id"].to_pylist()


def test_train_fraud_model(spark, outcome):
    rows, data_dir, output_dir = outcome
    store = ModelStore(spark, output_dir)
    model = store.model()
    auc = pairwise_auc(group_rows_by(rows, "split")["test",])
    assert auc > 0.9
    assert store.report("v1", "test_quality").read().first().roc_auc == pytest.approx(
        auc
    )
    assert store.report("v1", "test_classes").read().count() == 5
    assert (
        model.features == list(FEATURES)
        and max(len(tree.leaf_value) for tree in model.trees) <= 64
    )

    validation_aucs = [
        row["roc_auc"]
        for row in collect_rows(
            store.report("v1", "validation_curve").read(), "tree_no"
        )
    ]
    assert (
        {row["rounds"] for row in rows}
        == {len(model.trees)}
        == {np.argmax(validation_aucs) + 1}
        == {len(validation_aucs) - 50}
    )
    assert max(validation_aucs) == pytest.approx(
        pairwise_auc(group_rows_by(rows, "split")["valid",])
    )
    rescored_df = with_score(DataFolder(spark, data_dir).baseline(), model).select(
        "id", "score"
    )
    assert dict(rescored_df.collect()) == {row["id"]: row["score"] for row in rows}


def test_retrain_and_tune(spark, outcome):
    rows, data_dir, output_dir = outcome
    assert_is_holdout(rows, data_dir)
    assert_predictions_match_threshold(rows)
    assert pairwise_auc(rows) > 0.9
    assert (
        ModelStore(spark, output_dir).deployment("v3").threshold == rows[0]["threshold"]
    )


def test_csv_to_decisions(spark, outcome):
    rows, _, output_dir = outcome
    run_folder = DataFolder(spark, output_dir)
    payments = collect_rows(run_folder.payments(), "ts", "id")
    assert {row["id"] for row in rows} == {
        row["id"] for row in payments[len(payments) * 4 // 5 :]
    }
    assert_predictions_match_threshold(rows)
    assert pairwise_auc(rows) > 0.85
    assert run_folder.decisions().count() == len(rows)


def test_walk_forward_retrain(outcome):
    rows, data_dir, _ = outcome
    sql = "SELECT date_trunc('week', ts)::DATE AS week, count(*) AS n FROM transactions_raw GROUP BY ALL ORDER BY week"
    first_week, *later_weeks = run_duckdb_query(data_dir, sql).to_pylist()
    rows_by_week = group_rows_by(rows, "week_start", "n_train")
    n_train = first_week["n"]
    for week in later_weeks:
        scored_rows = rows_by_week.pop((week["week"], n_train))
        assert len(scored_rows) == week["n"] and pairwise_auc(scored_rows) > 0.8
        n_train += week["n"]
    assert not rows_by_week


def test_search_model_settings(spark, outcome):
    rows, _, output_dir = outcome
    rows_by_params = group_rows_by(rows, "max_leaves", "learning_rate")
    mean_auc = {
        key: np.mean(
            [
                pairwise_auc(fold)
                for fold in group_rows_by(rows_by_params[key], "fold").values()
            ]
        )
        for key in rows_by_params
    }
    best_params = max(mean_auc, key=mean_auc.get)
    assert (
        list(rows_by_params) == [(16, 0.05), (16, 0.1), (64, 0.05), (64, 0.1)]
        and mean_auc[best_params] > 0.85
    )
    assert all(
        row["is_best"] == ((row["max_leaves"], row["learning_rate"]) == best_params)
        for row in rows
    )
    assert len({(row["id"], row["fold"]) for row in rows}) * 4 == len(rows)
    assert read_table(spark, f"{output_dir}/setting_search.parquet").count() == 12


def test_velocity_ablation(spark, outcome):
    rows, data_dir, output_dir = outcome
    assert_is_holdout(rows, data_dir)
    for metrics in collect_rows(
        read_table(spark, f"{output_dir}/velocity_ablation.parquet")
    ):
        assert (
            0.9
            < metrics["roc_auc"]
            == pytest.approx(pairwise_auc(rows, metrics["model"]))
        )


def test_drift_classifier(spark, outcome):
    rows, _, output_dir = outcome
    for side_rows in group_rows_by(rows, "side").values():
        assert abs(sum(row["is_test"] for row in side_rows) - len(side_rows) / 5) < 1
    auc = pairwise_auc(
        [
            row | {"label": int(row["side"] == "current")}
            for row in rows
            if row["is_test"]
        ]
    )
    assert (
        0.6
        < read_table(spark, f"{output_dir}/joint_drift.parquet").first().roc_auc
        == pytest.approx(auc)
    )


def test_retrain_on_drift(spark, outcome):
    (champion,), data_dir, _ = outcome
    report = drift.drift_report(spark, data_dir).first()
    assert (champion["drift_share"], champion["dataset_drift"]) == (
        report.drift_share,
        report.dataset_drift,
    )


@pytest.mark.parametrize(
    ("champion_sees_fraud", "winner"), [(False, "v2"), (True, "v1")]
)
def test_drift_promotes_challenger_only_if_cost_is_lower(
    spark, tiny_dir, tmp_path, champion_sees_fraud, winner
):
    data = DataFolder(spark, tiny_dir)
    payments_path = str(tmp_path / "payments")
    store = ModelStore(spark, str(tmp_path))
    # Column v1 carries the fraud signal. If champion_sees_fraud, it does so only for the newest
    # payments, and column v2 carries the signal for the rest.
    is_fraud = F.col("id") % 3 == 0
    is_newest = find_holdout_cutoff(data.payments(), Fraction(9, 10)).is_newer
    signal_in_v1 = is_newest if champion_sees_fraud else F.lit(True)
    overrides = {
        "label": is_fraud.cast("int"),
        "v1": (is_fraud & signal_in_v1).cast("double"),
    }
    overrides |= {"v2": (is_fraud & ~signal_in_v1).cast("double")} | {
        name: F.col(name) + 50 for name in PCA_COLUMNS[2:]
    }
    data.payments().withColumns(overrides).write.parquet(payments_path)
    stump = Tree(
        [FEATURES.index("v1")],
        [0.5],
        [True],
        [-1],
        [-2],
        [-5.0, 5.0 if champion_sees_fraud else -5.0],
    )
    store.save(
        "v1",
        TreeModel(FEATURES, [stump]),
        dict.fromkeys(POLICY_SCHEMA.names, 0) | {"best_threshold": 0.5},
    )

    evaluation_df = lifecycle.retrain_if_drifted(
        spark,
        data.path(BASELINE_TABLE),
        payments_path,
        store.folder,
        store.folder,
        settings=FAST_SETTINGS,
    )
    champion, challenger = collect_rows(evaluation_df, "model_version")
    assert (
        champion["dataset_drift"]
        and not champion["promoted"]
        and champion["cost"] != challenger["cost"]
    )
    assert (
        challenger["promoted"]
        == (challenger["cost"] < champion["cost"])
        == (winner == "v2")
    )
    assert store.champion() == winner


def test_skips_retraining_without_drift(spark, tiny_dir, tmp_path):
    data = DataFolder(spark, tiny_dir)
    evaluation_df = lifecycle.retrain_if_drifted(
        spark,
        data.path(BASELINE_TABLE),
        data.path(PAYMENTS_TABLE),
        tiny_dir,
        str(tmp_path),
        DriftRules(dataset_share=1.0),
    )
    assert [(row["role"], row["promoted"]) for row in collect_rows(evaluation_df)] == [
        ("champion", False)
    ]
    assert not ModelStore(spark, str(tmp_path)).feature_lists()


def test_holdout_labels_and_velocity_features_do_not_leak_into_ablated_model(
    spark, sample_dir
):
    baseline_df = DataFolder(spark, sample_dir).baseline()
    flipped_label = F.when(
        find_holdout_cutoff(baseline_df).is_newer, 1 - baseline_df.label
    ).otherwise(baseline_df.label)
    perturbed_df = baseline_df.withColumns(
        {"label": flipped_label, **dict.fromkeys(VELOCITY_FEATURES, F.lit(7.0))}
    )
    baseline_scores, perturbed_scores = (
        dict(
            experiments.ablate_velocity(df, FAST_SETTINGS)
            .scores.select("id", "score_without_velocity")
            .collect()
        )
        for df in (baseline_df, perturbed_df)
    )
    assert baseline_scores == perturbed_scores


def test_cross_validation_requires_both_classes_in_every_fold(spark):
    with pytest.raises(DataError, match="both classes"):
        experiments.cross_validate(
            spark.range(30).selectExpr("id", "int(id < 2) AS label")
        )


def test_offline_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    csv_path = tmp_path / "payments.csv"
    run_dir = tmp_path / "run"
    csv_path.write_text(
        "Time,Amount,Class\n"
        + "".join(f"{i},{i % 5},{int(i % 5 == 4)}\n" for i in range(200))
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training_job, "fit_and_tune", raise_interrupted)
        lifecycle.run_offline_pipeline(spark, str(csv_path), str(run_dir))
    existing_commits = set(run_dir.glob("*/commit=*"))

    csv_path.write_text("no longer needed")
    for _ in range(2):
        decisions = collect_rows(
            lifecycle.run_offline_pipeline(
                spark, str(csv_path), str(run_dir), settings=FAST_SETTINGS
            ),
            "id",
        )
        assert [(row["id"], row["is_fraud"]) for row in decisions] == [
            (id, id % 5 == 0) for id in range(161, 201)
        ]
    written_tables = sorted(
        commit.parent.stem
        for commit in set(run_dir.glob("*/commit=*")) - existing_commits
    )
    assert written_tables == ["model_bundles", "model_trees", "transactions_scored"]
