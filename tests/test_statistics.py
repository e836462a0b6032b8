"""Test statistical operators against hand-computed expected values."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardrisk.functions.confusion import Costs
from cardrisk.functions.tails import chi_square_tail, normal_two_sided_tail
from cardrisk.operators import distances
from cardrisk.operators.alerts import (
    AlertRules,
    alert_states,
    find_alert_episodes,
    generate_ticks,
)
from cardrisk.operators.drift import DriftRules, compute_paired_counts
from cardrisk.operators.drift_report import DatasetComparison
from cardrisk.operators.evaluation import compute_ranking_metrics
from cardrisk.operators.log_analysis import compare_p95_latency
from cardrisk.operators.metrics import compute_tick_counts
from cardrisk.operators.thresholds import ThresholdGrid, find_best_policy
from cardrisk.schemas import DECISIONS_SCHEMA
from tests.support import timestamp_at, make_decision, make_df, collect_rows

SCORES_SCHEMA = StructType().add("score", "double").add("label", "integer")
COLUMN_NAME_KEY = ["column_name"]


@pytest.fixture
def scored(any_spark):
    pairs = zip(
        (0.905, 0.805, 0.605, 0.605, 0.305, 0.205, 0.105, 0.055),
        (1, 0, 1, 0, 0, 1, 0, 0),
    )
    return make_df(
        any_spark,
        [{"score": score, "label": label} for score, label in pairs],
        SCORES_SCHEMA,
    )


def counts_of(spark, baseline, current):
    dfs = (
        make_df(spark, [{"score": float(x)} for x in values], SCORES_SCHEMA)
        for values in (baseline, current)
    )
    return compute_paired_counts(*dfs, ["score"])


def test_ranking_metrics_with_tied_scores(scored):
    metrics = compute_ranking_metrics(scored).first()
    assert (metrics.roc_auc, metrics.average_precision) == pytest.approx((0.7, 2 / 3))


def test_best_policy_breaks_cost_ties_by_lowest_threshold(scored):
    policy = find_best_policy(scored).first()
    assert (policy.best_threshold, policy.best_cost, policy.fp, policy.fn) == (
        0.11,
        15,
        3,
        0,
    )
    assert find_best_policy(
        scored, Costs(200, 5)
    ).first().best_threshold == pytest.approx(0.81)


def test_threshold_grid_is_exact_at_floating_point_boundaries(spark):
    grid = [step * 0.01 + 0.01 for step in range(99)]
    scores = [
        0.0,
        1.0,
        *grid,
        *(
            math.nextafter(threshold, direction)
            for threshold in grid
            for direction in (0, 1)
        ),
    ]
    df = make_df(spark, [{"score": score} for score in scores], SCORES_SCHEMA)
    for score, thresholds_met in df.select(
        "score", ThresholdGrid().reached(F.col("score"))
    ).collect():
        assert thresholds_met == sum(score >= threshold for threshold in grid)


def test_cost_ignores_amounts(spark):
    assert spark.range(1).select(Costs().of(F.lit(741), F.lit(36))).first()[0] == 10_905


def test_wasserstein_and_ks_on_shifted_ranges(any_spark):
    counts_df = counts_of(any_spark, range(1, 7), range(4, 10))
    wasserstein = distances.wasserstein_distance(counts_df, COLUMN_NAME_KEY).first()
    ks = distances.ks_test(counts_df, COLUMN_NAME_KEY).first()
    assert (wasserstein.distance, wasserstein.drift_score) == pytest.approx(
        (3, 1.756620)
    )
    assert (ks.statistic, ks.p_value) == pytest.approx((0.5, 0.441306), abs=1e-6)


def test_categorical_drift_statistics(spark):
    counts_df = counts_of(
        spark, [1] * 50 + [2] * 30 + [3] * 20, [1] * 30 + [2] * 30 + [3] * 40
    )
    chi_square = distances.chi_square_test(counts_df, COLUMN_NAME_KEY).first()
    assert (chi_square.statistic, chi_square.dof, chi_square.p_value) == pytest.approx(
        (28, 2, math.exp(-14))
    )
    assert distances.jensen_shannon(
        counts_df, COLUMN_NAME_KEY
    ).first().drift_score == pytest.approx(0.172115, abs=1e-6)
    z_test = distances.binary_z_test(
        counts_of(spark, [1] * 10 + [0] * 90, [1] * 25 + [0] * 75), COLUMN_NAME_KEY
    ).first()
    assert (z_test.z, z_test.p_value) == pytest.approx((2.791453, 0.005247), abs=1e-6)


def test_tail_probabilities_match_closed_forms(spark):
    for z, tail in (
        spark.range(70)
        .selectExpr("id / 10 AS z")
        .select("z", normal_two_sided_tail(F.col("z")))
        .collect()
    ):
        assert tail == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-10, abs=0)

    cases_df = spark.sql(
        "SELECT explode(array(2, 10, 1400, 200000)) AS dof"
    ).selectExpr(
        "dof",
        "explode(transform(sequence(-1, 6), sigmas -> dof + 1 + sigmas * sqrt(2 * dof))) AS x",
    )
    for dof, x, tail in cases_df.select(
        "*", chi_square_tail(F.col("x"), F.col("dof"))
    ).collect():
        poisson_cdf = math.fsum(
            math.exp(k * math.log(x / 2) - x / 2 - math.lgamma(k + 1))
            for k in range(dof // 2)
        )
        assert tail == pytest.approx(poisson_cdf, rel=1e-8, abs=0)


@pytest.mark.parametrize("small_baseline_rows", [0, 1000])
def test_identical_data_shows_no_drift(spark, tiny_dir, small_baseline_rows):
    df = spark.read.parquet(f"{tiny_dir}/features_baseline.parquet")
    requested_columns = ["ts", "card_id", "label", "v1", "v1", "v2", "unknown"]
    rules = DriftRules(small_baseline_rows=small_baseline_rows)
    drift_results = collect_rows(
        DatasetComparison(df, df.drop("v2"), requested_columns, rules).verdicts()
    )
    assert sorted(row["column_name"] for row in drift_results) == [
        "card_id",
        "label",
        "v1",
    ]
    assert not any(row["drifted"] or row["dataset_drift"] for row in drift_results)


@pytest.mark.parametrize("column", ["card_id", "amount"])
def test_drift_report_with_single_column_type(spark, tiny_dir, column):
    df = spark.read.parquet(f"{tiny_dir}/features_baseline.parquet")
    assert [
        row["column_name"]
        for row in collect_rows(DatasetComparison(df, df, [column]).verdicts())
    ] == [column]


def test_p95_is_interpolated_within_histogram_bucket(spark):
    log_df = make_df(
        spark,
        [
            make_decision(id, 1, latency_ms=80.0 if id < 90 else 400.0)
            for id in range(100)
        ],
        DECISIONS_SCHEMA,
    )
    assert {
        (row["p95_bucket_ms"], row["p95_exact_ms"])
        for row in collect_rows(compare_p95_latency(log_df))
    } == {(375, 400)}


@pytest.mark.parametrize(
    ("rules", "states"),
    [
        (AlertRules(), "ipfffi"),
        (AlertRules(hold_minutes=0), "iffffi"),
        (AlertRules(hold_minutes=3), "ipppfi"),
        (AlertRules(range_minutes=1), "pffff"),
        (AlertRules(fraud_per_second_limit=3), "iiiiii"),
    ],
)
def test_alert_state_transitions_during_sustained_fraud_spike(spark, rules, states):
    log_df = make_df(
        spark,
        [make_decision(id, id // 3 + 1, is_fraud=True) for id in range(900)],
        DECISIONS_SCHEMA,
    )
    counts_df = compute_tick_counts(log_df, range_minutes=rules.range_minutes)
    actual = collect_rows(
        alert_states(counts_df, generate_ticks(log_df, rules), rules).filter(
            "alert = 'FraudSpike'"
        ),
        "tick",
    )
    assert "".join(row["state"][0] for row in actual) == states
    expected_fired_at = (
        [timestamp_at(60 * (states.index("f") + 1))] if "f" in states else []
    )
    assert [
        row["fired_at"] for row in collect_rows(find_alert_episodes(counts_df, rules))
    ] == expected_fired_at
