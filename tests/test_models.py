import json
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.types import StructType

from cardrisk.jobs import training
from cardrisk.models import boosting
from cardrisk.models.calibration import fit_calibration, with_probability
from cardrisk.models.refit import refit_leaves
from cardrisk.models.scoring import with_score
from cardrisk.models.trees import Tree, TreeModel
from cardrisk.operators.splits import with_folds, with_random_split
from cardrisk.plans.evaluation import expected_unlabelled_cost
from cardrisk.plans.sql import load_sql
from cardrisk.plans.training import (
    calibrate_scores,
    refit_leaf_values,
    stratified_split,
    tune_threshold,
)
from cardrisk.schemas import DataError
from cardrisk.sources.folder import DataFolder
from cardrisk.sources.model_store import ModelStore
from cardrisk.sources.policies import (
    read_policy,
    extract_threshold,
    read_threshold_or_default,
)
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    make_df,
    pairwise_auc,
    collect_rows,
    find_leaf_index,
)

FAST_SETTINGS = boosting.BoostingSettings(max_rounds=10, max_leaves=16)


@pytest.mark.parametrize("splits", [1, 127, 128, 1500])
def test_leaf_lookup_matches_reference_at_any_depth(splits):
    right = [*range(1, splits), -splits - 1]
    tree = Tree(
        [0] * splits,
        range(splits),
        [False] * splits,
        range(-1, -splits - 1, -1),
        right,
        range(splits + 1),
    )
    values = np.array([-1, 0, 0.5, 126, 127, 128, 1e9, math.nan])
    assert list(tree.leaves([values])) == [
        find_leaf_index(tree, [value]) for value in values
    ]


def test_training_learns_synthetic_rule_despite_missing_and_extreme_values(
    spark, tmp_path
):
    noise_expr = "element_at(array(NULL, double('nan'), double('inf'), -1e308, 0D), int(id % 5) + 1)"
    df = spark.range(3000).selectExpr(
        "id",
        "double(id % 7) AS a",
        "double(id % 11) AS `b.c`",
        f"{noise_expr} AS noise",
    )
    df.selectExpr("*", "int(a > 4 AND `b.c` < 3) AS label").write.parquet(
        str(tmp_path / "features")
    )
    settings = replace(FAST_SETTINGS, patience=3)
    run = training.train(
        spark, str(tmp_path / "features"), str(tmp_path / "models"), settings=settings
    )
    assert run.scores.count() == 3000
    assert pairwise_auc(collect_rows(run.scores.filter("split = 'test'"))) == 1


def test_uninformative_features_score_near_one_half(spark):
    df = spark.range(4000).selectExpr(
        "id", "int(id % 4 = 0) AS label", "1D AS flat", "double(NULL) AS `all missing`"
    )
    model = boosting.fit(df, ["flat", "all missing"], FAST_SETTINGS)
    assert with_score(df, model).first().score == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize(
    ("column", "message"),
    [("0 AS label", "two classes"), ("0 AS other", "no column label")],
)
def test_training_and_tuning_require_two_label_classes(
    spark, tiny_dir, tmp_path, column, message
):
    path = str(tmp_path / "features")
    spark.range(9).selectExpr("id", column).write.parquet(path)
    with pytest.raises(DataError, match=message):
        training.train(spark, path, str(tmp_path / "models"))
    with pytest.raises(DataError, match=message):
        training.tune(spark, path, tiny_dir, str(tmp_path / "policy.json"))


def test_scoring_requires_all_model_features(spark, tiny_dir):
    data = DataFolder(spark, tiny_dir)
    with pytest.raises(DataError, match="no column v3"):
        with_score(data.baseline().drop("v3"), data.models().model())


def test_saved_model_version_round_trips_and_cannot_be_overwritten(
    spark, tiny_dir, tmp_path
):
    source = ModelStore(spark, tiny_dir)
    store = ModelStore(spark, str(tmp_path))
    model = source.model("v2")
    assert (store.next_version(), store.next_version(source), store.champion()) == (
        "v1",
        "v3",
        "v1",
    )
    store.save("v3", model)
    assert store.deployment("v3", fallback_threshold=0.5).threshold == 0.5

    policy = training.tune(
        spark, f"{tiny_dir}/features_baseline.parquet", store.folder, version="v3"
    ).first()
    store.promote("v3")
    reopened = ModelStore(spark, store.folder)
    deployment = reopened.deployment(reopened.champion())
    assert (deployment.version, deployment.model, deployment.threshold) == (
        "v3",
        model,
        policy.best_threshold,
    )
    with pytest.raises(DataError, match="already exists"):
        reopened.save("v3", model)


def test_policy_file_round_trips(spark, tiny_dir, tmp_path):
    policy = tune_threshold(spark, tiny_dir, str(tmp_path)).first().asDict()
    path = tmp_path / "policy.json"
    assert read_policy(spark, str(path)) == policy
    assert list(json.loads(path.read_text())["confusion_at_best"]) == [
        "tn",
        "fp",
        "fn",
        "tp",
    ]

    # A synthetic, truncated policy file.
    (tmp_path / "cut.json").write_text('{"best_threshold": 0.7, "best')
    assert [
        read_threshold_or_default(spark, str(tmp_path / name), 0.5)
        for name in ("cut.json", "absent.json")
    ] == [0.5, 0.5]


def test_candidate_thresholds_round_trip_through_policy_json(spark):
    grid = [step * 0.01 + 0.01 for step in range(99)]
    rows = [{"text": json.dumps({"best_threshold": threshold})} for threshold in grid]
    parsed = (
        make_df(spark, rows, StructType().add("text", "string"))
        .select(extract_threshold("text"))
        .collect()
    )
    assert [threshold for (threshold,) in parsed] == grid


def test_random_splits_are_stratified_and_independent_of_partitioning(
    spark, sliced_spark, sample_dir
):
    rows = collect_rows(stratified_split(spark, sample_dir), "id")
    class_counts = Counter(row["label"] for row in rows)
    split_counts = Counter((row["label"], row["split"]) for row in rows)
    for label, size in class_counts.items():
        for split, fraction in (("train", 0.8), ("valid", 0.1), ("test", 0.1)):
            assert abs(split_counts[label, split] - fraction * size) < 1
    assert (
        0.75
        < np.mean([row["split"] == "train" for row in rows[: len(rows) // 2]])
        < 0.85
    )

    repartitioned_df = (
        DataFolder(sliced_spark, sample_dir)
        .baseline()
        .select("id", "label")
        .repartition(3)
    )
    assert collect_rows(with_random_split(repartitioned_df), "id") == rows
    fold_counts = Counter(
        (row["label"], row["fold"])
        for row in collect_rows(with_folds(repartitioned_df, 3))
    )
    assert all(
        abs(fold_counts[label, fold] - size / 3) < 1
        for label, size in class_counts.items()
        for fold in (1, 2, 3)
    )


def reference_refit(rows: list[dict], model: TreeModel) -> list[dict]:
    y = np.array([row["label"] == 1 for row in rows])
    weight = len(y) / (2 * np.where(y, y.sum(), (~y).sum()))
    margin = np.zeros(len(y))
    leaves = []
    vectors = [[row[name] for name in model.features] for row in rows]
    for tree_no, tree in enumerate(model.trees, 1):
        leaf_indices = np.array([find_leaf_index(tree, vector) for vector in vectors])
        p = 1 / (1 + np.exp(-margin))
        for leaf_no in range(len(tree.leaf_value)):
            in_leaf = leaf_indices == leaf_no
            value = float(
                -0.05
                * (weight * (p - y))[in_leaf].sum()
                / ((weight * p * (1 - p))[in_leaf].sum() + 1)
            )
            margin[in_leaf] += value
            leaves.append(
                {
                    "tree_no": tree_no,
                    "leaf_no": leaf_no,
                    "n_rows": int(in_leaf.sum()),
                    "leaf_value": value,
                }
            )
    return leaves


def test_refitted_leaves_match_reference_and_are_saved(spark, tiny_dir, tmp_path):
    actual = collect_rows(
        refit_leaf_values(spark, tiny_dir, str(tmp_path)), "tree_no", "leaf_no"
    )
    features = run_duckdb_query(tiny_dir, load_sql("build_features")).to_pylist()
    assert_same_rows(
        actual, reference_refit(features, ModelStore(spark, tiny_dir).model())
    )
    saved_model = ModelStore(spark, str(tmp_path)).model("v3")
    assert [value for tree in saved_model.trees for value in tree.leaf_value] == [
        row["leaf_value"] for row in actual
    ]


def test_refit_handles_single_class_edge_case_data(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    df = data.baseline().filter("label != 1")
    model = data.models().model()
    actual = [
        value
        for tree in refit_leaves(df, model).model.trees
        for value in tree.leaf_value
    ]
    assert actual == pytest.approx(
        [leaf["leaf_value"] for leaf in reference_refit(collect_rows(df), model)]
    )


def assert_is_minimum(fit: dict, scores: list[float], labels: list[bool]) -> None:
    clipped = np.clip(scores, 0.000001, 0.999999)
    y = np.array(labels)
    x = np.column_stack([np.log(clipped / (1 - clipped)), np.ones(len(y))])
    theta = np.array([fit["slope"], fit["intercept"]])
    z = x @ theta
    assert fit["n_rows"] == len(y)
    assert x.T @ (1 / (1 + np.exp(-z)) - y) + theta == pytest.approx([0, 0], abs=1e-7)
    assert fit["objective"] == pytest.approx(
        np.sum(np.logaddexp(0, z) - y * z) + theta @ theta / 2, rel=1e-10
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_calibration_minimizes_objective_for_each_model_version(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"SELECT model_version, list(score) AS s, list(fraud) AS y FROM ({load_sql('shared/labelled')}) GROUP BY ALL"
    groups = {
        row["model_version"]: (row["s"], row["y"])
        for row in run_duckdb_query(data_dir, sql).to_pylist()
    }
    for fit in collect_rows(calibrate_scores(spark, data_dir)):
        assert_is_minimum(fit, *groups.pop(fit["model_version"]))
    assert not groups


def test_calibrated_probabilities_use_fit_of_matching_version(spark):
    fits_df = spark.sql(
        "SELECT * FROM VALUES ('v1', 2D, 0D), (NULL, 1D, ln(3)) AS t(version, slope, intercept)"
    )
    scored_df = spark.sql(
        "SELECT * FROM VALUES (1, 'v1', 0.75D), (2, NULL, 0.5D), (3, 'v9', 0D) AS t(id, version, score)"
    )
    rows = collect_rows(with_probability(scored_df, fits_df, ["version"]), "id")
    assert [row["probability"] for row in rows] == pytest.approx([0.9, 0.75, None])


def test_expected_cost_sums_calibrated_scores_of_unlabelled_decisions(
    spark, awkward_dir
):
    fits = {
        fit["model_version"]: fit
        for fit in collect_rows(calibrate_scores(spark, awkward_dir))
    }
    sql = """SELECT ts::DATE AS day, model_version, list(score) AS scores, list(is_fraud) AS flags
        FROM transactions_scored WHERE id NOT IN (SELECT decision_id FROM decision_labels WHERE label IS NOT NULL)
        GROUP BY ALL"""
    expected = run_duckdb_query(awkward_dir, sql).to_pylist()
    for group in expected:
        scores = np.clip(group.pop("scores"), 0.000001, 0.999999)
        flags = np.array(group.pop("flags"))
        fit = fits[group["model_version"]]
        p = 1 / (
            1 + np.exp(-fit["slope"] * np.log(scores / (1 - scores)) - fit["intercept"])
        )
        fp = float((1 - p)[flags].sum())
        fn = float(p[~flags].sum())
        group |= {
            "n_unlabelled": len(p),
            "expected_fp": fp,
            "expected_fn": fn,
            "expected_cost": 5 * fp + 200 * fn,
        }
    assert_same_rows(
        collect_rows(expected_unlabelled_cost(spark, awkward_dir)), expected
    )


def test_calibration_handles_single_class_and_separable_data(spark):
    groups = {
        "lone": ([1.0], [False]),
        "pure": ([0.0] * 50, [True] * 50),
        "apart": ([0.0, 1.0] * 99, [False, True] * 99),
    }
    rows = [
        {"name": name, "score": s, "label": int(y)}
        for name, group in groups.items()
        for s, y in zip(*group)
    ]
    schema = (
        StructType()
        .add("name", "string")
        .add("score", "double")
        .add("label", "integer")
    )
    for fit in collect_rows(fit_calibration(make_df(spark, rows, schema), ["name"])):
        assert_is_minimum(fit, *groups[fit["name"]])
    assert fit_calibration(make_df(spark, [], schema), ["name"]).isEmpty()
