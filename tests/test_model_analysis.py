"""Test feature impact and flag reasons against row-by-row tree traversal on synthetic data with edge-case values."""

import math
from collections import defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from cardrisk.models.reasons import explain_flagged_rows
from cardrisk.models.trees import TreeModel
from cardrisk.plans.scoring import explain_flagged_payments, feature_default_impact
from cardrisk.sources.folder import DataFolder
from tests.support import (
    assert_same_rows,
    trace_decision_path,
    collect_rows,
    find_leaf_index,
)


@pytest.fixture(scope="module")
def data(spark, awkward_dir) -> DataFolder:
    return DataFolder(spark, awkward_dir)


def get_feature_values(row: dict, model: TreeModel) -> list:
    return [row[name] for name in model.features]


def reference_margin(row: dict, model: TreeModel) -> float:
    return sum(
        tree.leaf_value[find_leaf_index(tree, get_feature_values(row, model))]
        for tree in model.trees
    )


def score(row: dict, model: TreeModel) -> float:
    return 1 / (1 + math.exp(-reference_margin(row, model)))


def reference_attributions(rows: list[dict], model: TreeModel) -> dict:
    attributions = {row["id"]: dict.fromkeys(model.features, 0.0) for row in rows}
    for tree in model.trees:
        paths = {
            row["id"]: trace_decision_path(tree, get_feature_values(row, model))
            for row in rows
        }
        leaf_values_by_node = defaultdict(list)
        for path in paths.values():
            for node in path:
                leaf_values_by_node[node].append(tree.leaf_value[-path[-1] - 1])
        for id, path in paths.items():
            for node, child in pairwise(path):
                feature = model.features[tree.split_feature[node]]
                attributions[id][feature] += fmean(leaf_values_by_node[child]) - fmean(
                    leaf_values_by_node[node]
                )
    return attributions


def test_feature_impact_matches_rescoring_with_each_feature_zeroed(spark, data):
    rows = collect_rows(data.baseline())
    deployment = data.models().deployment()
    model = deployment.model
    threshold = deployment.threshold

    def total_cost(scores: list[float]) -> float:
        return sum(
            200.0 * (s < threshold) if r["label"] == 1 else 5.0 * (s >= threshold)
            for r, s in zip(rows, scores)
        )

    original_scores = [score(row, model) for row in rows]
    expected = []
    for feature in model.features:
        ablated_scores = [score(row | {feature: 0.0}, model) for row in rows]
        expected.append(
            {
                "feature": feature,
                "newly_flagged": sum(
                    old < threshold <= new
                    for old, new in zip(original_scores, ablated_scores)
                ),
                "newly_passed": sum(
                    new < threshold <= old
                    for old, new in zip(original_scores, ablated_scores)
                ),
                "cost_change": total_cost(ablated_scores) - total_cost(original_scores),
                "mean_abs_score_change": fmean(
                    abs(new - old) for old, new in zip(original_scores, ablated_scores)
                ),
            }
        )
    assert any(row["newly_flagged"] for row in expected) and any(
        row["newly_passed"] for row in expected
    )
    assert_same_rows(collect_rows(feature_default_impact(spark, data.folder)), expected)


def test_contributions_match_path_attributions_and_sum_to_margin(data):
    rows = collect_rows(data.baseline())
    deployment = data.models().deployment()
    model = deployment.model
    actual = defaultdict(dict)
    for reason in collect_rows(
        explain_flagged_rows(data.baseline(), deployment, top=len(model.features))
    ):
        actual[reason["id"]][reason["feature"]] = reason["contribution"]

    flagged_rows = [row for row in rows if score(row, model) >= deployment.threshold]
    expected = reference_attributions(rows, model)
    mean_margin = fmean(reference_margin(row, model) for row in rows)
    assert flagged_rows and set(actual) == {row["id"] for row in flagged_rows}
    for row in flagged_rows:
        assert actual[row["id"]] == pytest.approx(expected[row["id"]])
        assert mean_margin + sum(actual[row["id"]].values()) == pytest.approx(
            reference_margin(row, model)
        )


def test_returns_top_three_reasons_with_feature_values(spark, data):
    rows_by_id = {row["id"]: row for row in collect_rows(data.baseline())}
    attributions = reference_attributions(
        list(rows_by_id.values()), data.models().model()
    )
    reasons = collect_rows(
        explain_flagged_payments(spark, data.folder), "id", "reason_rank"
    )
    assert reasons and [reason["reason_rank"] for reason in reasons] == [1, 2, 3] * (
        len(reasons) // 3
    )
    for reason in reasons:
        ranked_contributions = sorted(attributions[reason["id"]].values(), reverse=True)
        assert reason["contribution"] == pytest.approx(
            ranked_contributions[reason["reason_rank"] - 1]
        )
        assert repr(reason["value"]) == repr(
            rows_by_id[reason["id"]][reason["feature"]]
        )


def test_empty_table_has_zero_impact_and_no_reasons(spark, empty_dir):
    impact = collect_rows(feature_default_impact(spark, empty_dir).drop("feature"))
    assert len(impact) == 35 and {
        value for row in impact for value in row.values()
    } == {0}
    assert explain_flagged_payments(spark, empty_dir).isEmpty()
