"""Queries that evaluate logged decisions against labels from later fraud reports."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.functions import clock
from cardrisk.models.calibration import estimate_unlabelled_outcomes
from cardrisk.operators.evaluation import (
    build_classification_report,
    compute_curve_points,
    compute_decision_costs,
    compute_ranking_metrics,
    compute_calibration_curve,
    approx_roc_auc,
)
from cardrisk.operators.labels import join_decision_labels, compute_label_coverage
from cardrisk.operators.thresholds import (
    evaluate_cost_scenarios,
    run_nightly_backtest,
    build_sweep_table,
)
from cardrisk.sources.folder import DataFolder


def _load_labelled_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    data_folder = DataFolder(spark, data_dir)
    return join_decision_labels(
        data_folder.decisions(), data_folder.reports()
    ).withColumn("day", clock.day("ts"))


def daily_decision_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily misclassification cost.

    Returns one row per day and model version, with the confusion counts and cost of the labelled decisions.
    """
    return compute_decision_costs(
        _load_labelled_decisions(spark, data_dir), ["day", "model_version"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each candidate threshold on the labelled decisions.

    Always returns 99 rows, for thresholds 0.01 to 0.99, with confusion counts and cost. `is_best` marks the
    minimum-cost threshold, with ties broken by the lowest threshold.
    """
    return build_sweep_table(_load_labelled_decisions(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of each model version's production scores.

    Returns one row per version, based on its labelled decisions. Tied scores count as 0.5, and the AUC is null unless
    both classes are present.
    """
    metrics_df = compute_ranking_metrics(
        _load_labelled_decisions(spark, data_dir), ["model_version"]
    )
    return metrics_df.select("model_version", "n_fraud", "n_legit", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's average precision, which is more informative than ROC-AUC when fraud is rare.

    Returns one row per version, with the exact step-wise area under the precision-recall curve of its labelled
    decisions.
    """
    metrics_df = compute_ranking_metrics(
        _load_labelled_decisions(spark, data_dir), ["model_version"]
    )
    return metrics_df.select("model_version", "n_rows", "n_fraud", "average_precision")


def score_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points for plotting ROC, precision-recall and cost curves.

    Returns one row per distinct score in the labelled decisions, with the metrics for flagging at or above that score.
    """
    return compute_curve_points(_load_labelled_decisions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a standard classification report for the labelled decisions at a threshold of 0.5.

    Returns five rows of precision, recall, F1 and support: classes '0' and '1', 'accuracy', 'macro avg' and
    'weighted avg'.
    """
    return build_classification_report(_load_labelled_decisions(spark, data_dir))


def threshold_cost_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the optimal threshold to the cost assumptions.

    Returns one row per model version and pair of unit costs (1, 5 or 25 per false positive; 50, 200 or 1,000 per false
    negative), with the minimum-cost threshold and its metrics.
    """
    return evaluate_cost_scenarios(
        _load_labelled_decisions(spark, data_dir),
        ["model_version"],
        (1, 5, 25),
        (50, 200, 1000),
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly threshold retuning against the logged decisions.

    Returns one row per day, with the threshold tuned on the labels available at the start of the day, the day's final
    cost at that threshold, and the cost of the logged decisions.
    """
    data_folder = DataFolder(spark, data_dir)
    return run_nightly_backtest(data_folder.decisions(), data_folder.reports())


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a calibration curve to check whether scores can be interpreted as probabilities.

    Returns one row per model version and score bin of width 0.1, with the mean score and the observed fraud rate.
    """
    return compute_calibration_curve(
        _load_labelled_decisions(spark, data_dir), ["model_version"]
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label coverage of the decision log, which all quality metrics depend on.

    Returns one row per day and outcome, with the fraction of decisions that are labelled and the mean label delay.
    """
    data_folder = DataFolder(spark, data_dir)
    return compute_label_coverage(data_folder.decisions(), data_folder.reports())


def expected_unlabelled_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of unlabelled decisions, which `daily_decision_cost` excludes.

    Returns one row per day and model version, with the expected false positives, false negatives and cost based on
    calibrated scores. False negatives are overestimated if frauds are more likely to be reported than legitimate
    payments.
    """
    data_folder = DataFolder(spark, data_dir)
    return estimate_unlabelled_outcomes(data_folder.decisions(), data_folder.reports())


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the daily ROC-AUC for dashboards without sorting a large decision log.

    Returns one row per day and model version, with exact class counts and a ROC-AUC within 0.003 of the exact value.
    """
    return approx_roc_auc(
        _load_labelled_decisions(spark, data_dir), ["day", "model_version"]
    )
