"""End-to-end jobs: the offline pipeline from CSV files to decisions, and drift-triggered retraining."""

import logging
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from cardrisk.functions.confusion import Costs
from cardrisk.jobs import features, ingest, reports, training
from cardrisk.jobs.scoring import with_latency
from cardrisk.models.boosting import BoostingSettings
from cardrisk.models.scoring import with_decision, with_decisions_per_model
from cardrisk.models.trees import Deployment
from cardrisk.operators.drift import DriftRules
from cardrisk.operators.evaluation import compute_decision_costs
from cardrisk.operators.health import require_two_classes
from cardrisk.operators.ingest import Cards
from cardrisk.operators.splits import split_by_time
from cardrisk.operators.velocity import with_velocity
from cardrisk.runtime import cleans_up, create_small_dataframe, stage
from cardrisk.schemas import FEATURE_TABLE_SCHEMA, PAYMENTS_SCHEMA, conform_to_schema
from cardrisk.sources import folder
from cardrisk.sources.folder import DataFolder
from cardrisk.sources.merging import open_decision_log, log_decisions
from cardrisk.sources.model_store import DEFAULT_VERSION, ModelStore
from cardrisk.sources.tables import Table, read_table

_log = logging.getLogger(__name__)

_HOLDOUT_LOAD = "holdout"
_PROMOTION_SCHEMA = (
    "model_version string, role string, drift_share double, dataset_drift boolean, threshold double, "
    "tn long, fp long, fn long, tp long, cost double, promoted boolean"
)


def run_offline_pipeline(
    spark: SparkSession,
    source_path: str,
    run_path: str,
    card_config: Cards = Cards(),
    settings: BoostingSettings = BoostingSettings(),
    costs: Costs = Costs(),
) -> DataFrame:
    """Load CSV files, build features, fit and tune a model, and return labelled decisions for the newest 20% of rows.

    Each stage writes its table to `run_path` under its standard name and is skipped if that output already exists.
    Reuse a folder to resume an interrupted run, or pass a new folder to start from scratch.
    """
    run_folder = DataFolder(spark, run_path)
    payments_path = run_folder.path(folder.PAYMENTS_TABLE)
    features_path = run_folder.path(folder.BASELINE_TABLE)
    decision_log = open_decision_log(spark, run_folder.path(folder.DECISIONS_TABLE))
    store = run_folder.models()

    if not Table(spark, payments_path).exists() or run_folder.payments().isEmpty():
        ingest.load_csv(
            spark,
            source_path,
            payments_path,
            run_folder.path("quarantine"),
            decision_log.path,
            card_config,
        )
    if not Table(spark, features_path).exists():
        features.build(spark, payments_path, features_path)
    features_df = run_folder.baseline()
    train_df, holdout_df = split_by_time(features_df)
    if DEFAULT_VERSION not in store:
        require_two_classes(features_df, source_path)
        training.fit_and_tune(
            train_df, holdout_df, store, DEFAULT_VERSION, settings, costs
        )
    decisions = log_decisions(
        decision_log,
        with_latency(with_decision(holdout_df, store.deployment())),
        _HOLDOUT_LOAD,
    )
    return decisions.join(holdout_df.select("id", "label"), "id")


@cleans_up
def retrain_if_drifted(
    spark: SparkSession,
    baseline_path: str,
    payments_path: str,
    models_path: str,
    output_path: str,
    rules: DriftRules = DriftRules(),
    settings: BoostingSettings = BoostingSettings(),
    costs: Costs = Costs(),
) -> DataFrame:
    """If drift is detected, fit a challenger on the labelled payments and promote it if it beats the champion.

    The oldest 80% of rows are used for training, the next 10% for threshold tuning, and the newest 10% as a held-out
    test set to compare the two models. The challenger, reports and promotion are written to the model store at
    `output_path`, which may equal `models_path`. Returns one row per model. Without drift, only the champion's row is
    returned, with no evaluation metrics.
    """
    source_store = ModelStore(spark, models_path)
    target_store = ModelStore(spark, output_path)
    champion = source_store.deployment(source_store.champion())
    drift_result = reports.drift(
        spark,
        baseline_path,
        payments_path,
        models_path,
        f"{output_path}/drift",
        version=champion.version,
        rules=rules,
    ).first()

    candidates, metrics = {"champion": champion}, {}
    if drift_result.dataset_drift:
        payments = conform_to_schema(
            read_table(spark, payments_path), PAYMENTS_SCHEMA, payments_path
        )
        labelled_df = stage(
            with_velocity(payments)
            .dropna(subset="label")
            .select(*FEATURE_TABLE_SCHEMA.names)
        )
        train_df, holdout_df = split_by_time(labelled_df)
        tuning_df, test_df = split_by_time(holdout_df, Fraction(1, 2))
        version = target_store.next_version(source_store)
        training.fit_and_tune(
            train_df, tuning_df, target_store, version, settings, costs
        )
        candidates["challenger"] = target_store.deployment(version)
        metrics = _evaluate_models(test_df, list(candidates.values()), costs)

    winner = (
        min(
            candidates.values(),
            key=lambda candidate: metrics[candidate.version]["cost"],
        )
        if metrics
        else champion
    )
    if winner is not champion:
        target_store.promote(winner.version)
    _log.info(
        "%.0f%% of the columns drifted; %s is the champion",
        100 * drift_result.drift_share,
        winner.version,
    )

    rows = (
        {
            "model_version": candidate.version,
            "role": role,
            "threshold": candidate.threshold,
            **metrics.get(candidate.version, {}),
        }
        | {
            "drift_share": drift_result.drift_share,
            "dataset_drift": drift_result.dataset_drift,
        }
        | {"promoted": candidate is winner and candidate is not champion}
        for role, candidate in candidates.items()
    )
    return Table(spark, f"{output_path}/promotion").replace(
        create_small_dataframe(spark, rows, _PROMOTION_SCHEMA)
    )


def _evaluate_models(
    test_df: DataFrame, deployments: list[Deployment], costs: Costs
) -> dict[str, dict]:
    """Return confusion matrix counts and cost, keyed by model version."""
    metrics_df = compute_decision_costs(
        with_decisions_per_model(test_df, deployments, ["label"]),
        ["model_version"],
        costs,
    )
    return {row.model_version: row.asDict() for row in metrics_df.collect()}
