"""Monitoring jobs: drift and quality reports comparing recent payments with the training baseline, and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.columns import quoted
from cardrisk.functions.confusion import CONFUSION_CELLS, accuracy, class_metrics
from cardrisk.models.scoring import with_score
from cardrisk.operators.alerts import AlertRules, alert_states, generate_ticks
from cardrisk.operators.drift import DriftRules
from cardrisk.operators.drift_report import DatasetComparison
from cardrisk.operators.evaluation import DEFAULT_THRESHOLD, compute_ranking_metrics
from cardrisk.operators.features import (
    CURRENT_WINDOW_ROWS,
    build_cold_start_window,
    find_current_window_cutoff,
    build_warm_start_window,
)
from cardrisk.operators.frames import create_values_df
from cardrisk.operators.metrics import eval_ts, compute_tick_counts
from cardrisk.runtime import cleans_up, stage
from cardrisk.schemas import DECISIONS_SCHEMA, conform_to_schema
from cardrisk.sources.model_store import DEFAULT_VERSION, ModelStore
from cardrisk.sources.tables import Table, read_table


@cleans_up
def drift(
    spark: SparkSession,
    baseline_path: str,
    payments_path: str,
    models_path: str,
    report_path: str,
    limit: int = CURRENT_WINDOW_ROWS,
    warm: bool = False,
    version: str = DEFAULT_VERSION,
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Test the newest `limit` payments for drift, write the `columns` and `summary` tables, and return `columns`.

    Labels in the current window are set to 0, since most are not known yet. Velocity features are recomputed from
    that window alone, or from the full history if `warm` is set, which avoids spurious drift from truncated history.
    """
    monitored_columns = [
        "label",
        "card_id",
        *ModelStore(spark, models_path).features(version),
    ]
    baseline = read_table(spark, baseline_path, spread=True)
    payments = read_table(spark, payments_path)
    cutoff = find_current_window_cutoff(payments, limit)
    window_df = (
        build_warm_start_window(payments, cutoff)
        if warm
        else build_cold_start_window(payments, cutoff)
    )
    current = stage(window_df.withColumn("label", F.lit(0)))
    column_report = Table(spark, f"{report_path}/columns").replace(
        DatasetComparison(baseline, current, monitored_columns, rules).verdicts()
    )
    summary = column_report.agg(
        F.lit(cutoff.newer_rows).cast("long").alias("current_rows"),
        F.count("*").alias("n_columns"),
        F.count_if("drifted").alias("n_drifted"),
        F.max("drift_share").alias("drift_share"),
        F.max("dataset_drift").alias("dataset_drift"),
    )
    Table(spark, f"{report_path}/summary").replace(summary)
    return column_report


@cleans_up
def quality(
    spark: SparkSession,
    baseline_path: str,
    payments_path: str,
    models_path: str,
    report_path: str,
    limit: int = CURRENT_WINDOW_ROWS,
    version: str = DEFAULT_VERSION,
    policy_path: str | None = None,
) -> DataFrame:
    """Write and return a model's quality metrics on the labelled rows of the baseline and the newest `limit` payments.

    Uses the threshold from `policy_path` if given, otherwise the stored one. Falls back to 0.5 if it cannot be read.
    """
    deployment = ModelStore(spark, models_path).deployment(
        version, DEFAULT_THRESHOLD, policy_path
    )
    payments = read_table(spark, payments_path)
    datasets = {
        "baseline": read_table(spark, baseline_path, spread=True),
        "current": build_cold_start_window(
            payments, find_current_window_cutoff(payments, limit)
        ),
    }
    columns = ["label", *map(quoted, dict.fromkeys(deployment.model.features))]
    baseline, current = (
        df.select(F.lit(side).alias("side"), *columns) for side, df in datasets.items()
    )
    scored_df = with_score(
        baseline.union(current).filter(F.isnotnull("label")), deployment.model
    )
    threshold = F.lit(deployment.threshold)
    metrics_df = compute_ranking_metrics(scored_df, ["side"], threshold)
    report = (
        create_values_df(spark, "side", datasets)
        .join(F.broadcast(metrics_df), "side", "left")
        .fillna(0, ["n_rows", *CONFUSION_CELLS])
        .withColumns(
            {"threshold": threshold, "accuracy": accuracy(), **class_metrics()}
        )
        .select(
            "side",
            "threshold",
            "n_rows",
            *CONFUSION_CELLS,
            "accuracy",
            "precision",
            "recall",
            "f1",
            "roc_auc",
            "log_loss",
        )
    )
    return Table(spark, report_path).replace(report)


def write_alerts(
    spark: SparkSession,
    log_path: str,
    alerts_path: str,
    rules: AlertRules = AlertRules(),
) -> DataFrame:
    """Write and return the state of both alerts for every minute of a decision log."""
    decisions = conform_to_schema(
        read_table(spark, log_path), DECISIONS_SCHEMA, log_path
    )
    counts = compute_tick_counts(decisions, range_minutes=rules.range_minutes)
    states = alert_states(counts, generate_ticks(decisions, rules), rules)
    columns = ("alert", eval_ts(), "value", "state", "severity", "summary")
    return Table(spark, alerts_path).replace(states.select(*columns))
