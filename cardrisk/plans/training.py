"""Queries for dataset splitting, model training, tuning and retraining."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.jobs import experiments, lifecycle, training
from cardrisk.models.calibration import fit_calibration
from cardrisk.models.refit import refit_leaves
from cardrisk.models.scoring import with_decision
from cardrisk.models.stopping import EARLY_STOPPING_ROUNDS, run_early_stopping
from cardrisk.operators.drift import DriftRules
from cardrisk.operators.features import build_feature_table
from cardrisk.operators.health import require_two_classes
from cardrisk.operators.labels import join_decision_labels
from cardrisk.operators.splits import (
    split_by_time,
    with_class_weights,
    with_random_split,
    with_time_split,
)
from cardrisk.plans.output import resolve_output_folder, publish_table
from cardrisk.runtime import run_concurrently
from cardrisk.sources.folder import (
    BASELINE_TABLE,
    CSV_LINES_TABLE,
    PAYMENTS_TABLE,
    DataFolder,
)


def temporal_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the newest 20% of the feature table for out-of-time evaluation.

    Returns one row per feature row, with its `time_position` by time and id, and its `split`: 'train' or 'holdout'.
    """
    return with_time_split(
        DataFolder(spark, data_dir).baseline().select("id", "ts", "label")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature table into training, validation and test sets, stratified by label.

    Returns one row per feature row. Each class is split 80/10/10 to within one row. The assignment is seeded and
    depends on the ids, not on row order.
    """
    return with_random_split(
        DataFolder(spark, data_dir).baseline().select("id", "label")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights to offset the imbalance between fraudulent and legitimate payments.

    Returns one row per feature row. Every label gets the same total `weight`, and the weights sum to the row count.
    """
    return with_class_weights(
        DataFolder(spark, data_dir).baseline().select("id", "label")
    )


def train_fraud_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train the fraud model with early stopping, then evaluate and save it.

    Boosted trees are fitted on 80% of each class with balanced weights. A 10% validation set selects the best round by
    ROC-AUC with a patience of 50, and the remaining 10% is used only for testing. The model is saved with its feature
    list, validation curve and test reports. Returns each row's split and its score from the reloaded model.
    """
    run = training.train(
        spark,
        DataFolder(spark, data_dir).path(BASELINE_TABLE),
        resolve_output_folder(spark, out).folder,
    )
    return run.scores.withColumn("rounds", F.lit(run.rounds))


def publish_boosted_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train a model with out-of-time validation and publish it as a deployable version.

    The trees are fitted on the oldest 80% of the feature table, and the rest is used for early stopping and threshold
    tuning. Returns one row per round: the serialized tree, the validation ROC-AUC after that round, and whether the
    tree was `kept`.
    """
    features_path = DataFolder(spark, data_dir).path(BASELINE_TABLE)
    output_store = resolve_output_folder(spark, out).models()
    return training.publish(
        spark,
        features_path,
        output_store.folder,
        output_store.next_version(DataFolder(spark, data_dir).models()),
    )


def tune_threshold(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find the threshold that minimizes the default model's business cost and write it to `policy.json`.

    The 99 candidates are evaluated on the newest 20% of the feature table. Returns the reloaded policy: one row with
    the threshold, its cost and confusion counts, and both unit costs.
    """
    policy_path = f"{resolve_output_folder(spark, out).folder}/policy.json"
    return training.tune(
        spark, DataFolder(spark, data_dir).path(BASELINE_TABLE), data_dir, policy_path
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute early stopping curves to show whether the stored models have more trees than they need.

    Returns one row per version and round, with ROC-AUC and log loss on the feature table and the best round so far. A
    curve ends 50 rounds after its best round, marked `stopped`, or otherwise at the last tree.
    """
    data = DataFolder(spark, data_dir)
    store = data.models()
    validation_df = data.baseline(spread=True)

    def compute_curve(version: str) -> DataFrame:
        model = store.model(version)
        curve_df = run_early_stopping(
            validation_df, model.features, model.trees, batch=EARLY_STOPPING_ROUNDS
        ).curve(spark)
        return curve_df.select(F.lit(version).alias("model_version"), "*").filter(
            F.isnotnull("roc_auc")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(compute_curve, v) for v in store.versions_with_trees()]
        ),
    )


def retrain_and_tune(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train a new model version and tune its threshold on a holdout set.

    The model is fitted on the oldest 80% of the feature table and tuned on the rest. The model, feature list and policy
    are saved together. Returns the holdout set with scores and decisions from the reloaded version.
    """
    data = DataFolder(spark, data_dir)
    features_df = data.baseline()
    require_two_classes(features_df, BASELINE_TABLE)
    store = resolve_output_folder(spark, out).models()
    version = store.next_version(data.models())
    train_df, holdout_df = split_by_time(features_df)
    training.fit_and_tune(train_df, holdout_df, store, version)
    return with_decision(holdout_df, store.deployment(version)).select(
        "id", "label", "score", "threshold", "is_fraud"
    )


def csv_to_decisions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from raw CSV files to a trained model and its first decisions.

    The stages load payments, build features, train, tune and score. Each writes its table to `out` and is skipped if
    that table exists, so an interrupted run can resume. Returns the decisions on the newest 20% of the payments.
    """
    source_path = DataFolder(spark, data_dir).path(CSV_LINES_TABLE)
    decisions = lifecycle.run_offline_pipeline(
        spark, source_path, resolve_output_folder(spark, out).folder
    )
    return decisions.select(
        "id", "ts", "amount", "label", "score", "threshold", "is_fraud"
    )


def walk_forward_retrain(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run a walk-forward backtest that retrains the model every Monday.

    Each week is scored by a model fitted on the `n_train` payments before it. Returns one row per payment, excluding
    the initial weeks whose training data does not yet contain both classes.
    """
    return publish_table(
        experiments.walk_forward(
            build_feature_table(DataFolder(spark, data_dir).payments())
        ),
        out,
        "walk_forward",
    )


def search_model_settings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run a hyperparameter search over tree size and learning rate with three-fold cross-validation.

    Returns each feature row's out-of-fold score for each of four configurations, with `is_best` marking the one with
    the highest mean ROC-AUC. Per-fold metrics are written to `setting_search`.
    """
    result = experiments.cross_validate(DataFolder(spark, data_dir).baseline())
    publish_table(result.findings, out, "setting_search")
    return result.scores


def velocity_ablation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run an ablation study to measure how much the velocity features improve the model.

    Two models are fitted on the oldest 80% of the feature table, with and without those features. Returns both scores
    for each holdout row. Each model's ROC-AUC and average precision are written to `velocity_ablation`.
    """
    result = experiments.ablate_velocity(DataFolder(spark, data_dir).baseline())
    publish_table(result.findings, out, "velocity_ablation")
    return result.scores


def drift_classifier(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Detect multivariate drift using adversarial validation.

    A classifier is trained to distinguish stored payments from baseline rows by amount and PCA components, with 20% of
    each dataset held out for testing. Returns each row's probability of belonging to the current data. The test ROC-AUC
    is written to `joint_drift`; 0.5 means no drift.
    """
    data = DataFolder(spark, data_dir)
    result = experiments.run_adversarial_validation(data.baseline(), data.payments())
    publish_table(result.findings, out, "joint_drift")
    return result.scores


def refit_leaf_values(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refit the default model's leaf values on current payments, which is cheaper and safer than training new trees.

    The splits are unchanged, and the leaf values are recomputed by boosting, one tree at a time. The result is saved as
    a new version. Returns one row per leaf with its row count and new value.
    """
    data = DataFolder(spark, data_dir)
    source_store = data.models()
    output_store = resolve_output_folder(spark, out).models()
    refit = refit_leaves(build_feature_table(data.payments()), source_store.model())
    output_store.save(output_store.next_version(source_store), refit.model)
    return refit.leaf_table(spark)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling to convert scores inflated by class weighting into calibrated probabilities.

    Returns one row per model version with labelled decisions: the `slope` and `intercept` to apply to a score's log
    odds, and the resulting regularized log loss.
    """
    data = DataFolder(spark, data_dir)
    return fit_calibration(
        join_decision_labels(data.decisions(), data.reports()), ["model_version"]
    )


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    drift_share: float = DriftRules.dataset_share,
) -> DataFrame:
    """Retrain when the data has drifted, and promote the challenger only if its cost is lower than the champion's.

    If drift is detected, a challenger is fitted on the oldest 80% of the labelled payments and tuned on the next 10%.
    Returns one row per model with its cost on the newest 10% and whether it was `promoted`. Without drift, only the
    champion's row is returned, with the drift metrics and no cost.
    """
    data = DataFolder(spark, data_dir)
    rules = DriftRules(dataset_share=drift_share)
    output_dir = resolve_output_folder(spark, out).folder
    return lifecycle.retrain_if_drifted(
        spark,
        data.path(BASELINE_TABLE),
        data.path(PAYMENTS_TABLE),
        data_dir,
        output_dir,
        rules,
    )
