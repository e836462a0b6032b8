"""Experiments that fit several temporary models. Each fit is distributed, and the fits run concurrently."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.confusion import is_fraud_label
from cardrisk.models.boosting import BoostingSettings, TrainingSet, fit_throwaway
from cardrisk.models.scoring import with_score
from cardrisk.operators.evaluation import compute_ranking_metrics
from cardrisk.operators.splits import (
    split_by_time,
    with_folds,
    with_random_split_by_cutoffs,
)
from cardrisk.runtime import run_concurrently, stage
from cardrisk.schemas import FEATURES, MEASURE_COLUMNS, DataError

# Models that are only compared with each other train for the same number of rounds, so they need no validation set.
FIXED_ROUND_SETTINGS = BoostingSettings(max_rounds=60, learning_rate=0.1, max_leaves=16)


@dataclass(frozen=True)
class ExperimentResult:
    """Per-row scores and summary metrics (`findings`) of an experiment."""

    scores: DataFrame
    findings: DataFrame


def walk_forward(
    features: DataFrame, settings: BoostingSettings = FIXED_ROUND_SETTINGS
) -> DataFrame:
    """Score each week with a model fitted on all earlier weeks, once those contain both classes."""
    df = stage(features.withColumn("week_start", clock.week_start("ts")))
    week_start = F.col("week_start")
    weekly_counts = sorted(
        df.groupBy(week_start).agg(F.count("*"), F.count_if(is_fraud_label())).collect()
    )

    def select_output(scored: DataFrame, n_train: int) -> DataFrame:
        return scored.select(
            "id",
            week_start,
            "label",
            F.lit(n_train).cast("long").alias("n_train"),
            "score",
        )

    def score_week(week: datetime.date, n_train: int) -> DataFrame:
        model = fit_throwaway(
            df.filter(week_start < week), FEATURES, settings, len(fit_tasks)
        )
        return select_output(with_score(df.filter(week_start == week), model), n_train)

    fit_tasks, n_prior_rows, n_prior_frauds = [], 0, 0
    for week, n_rows, n_frauds in weekly_counts:
        if 0 < n_prior_frauds < n_prior_rows:
            fit_tasks.append(partial(score_week, week, n_prior_rows))
        n_prior_rows = n_prior_rows + n_rows
        n_prior_frauds = n_prior_frauds + n_frauds
    empty_df = select_output(df.limit(0).withColumn("score", F.lit(0.0)), 0)
    return reduce(
        DataFrame.union, run_concurrently(df.sparkSession, fit_tasks), empty_df
    )


def cross_validate(
    features: DataFrame,
    leaf_limits: Sequence[int] = (16, 64),
    learning_rates: Sequence[float] = (0.05, 0.1),
    n_folds: int = 3,
    settings: BoostingSettings = FIXED_ROUND_SETTINGS,
) -> ExperimentResult:
    """Compute out-of-fold scores for each hyperparameter combination. `findings` holds their ROC-AUC per fold.

    `is_best` marks the highest mean ROC-AUC; ties are broken by fewer leaves, then by lower learning rate.
    """
    df = stage(with_folds(features, n_folds, settings.seed))
    if df.select("fold", is_fraud_label()).distinct().count() < 2 * n_folds:
        raise DataError(f"each of the {n_folds} folds needs both classes")

    spark = df.sparkSession
    fold_ids = range(1, n_folds + 1)
    trials = list(product(leaf_limits, learning_rates, fold_ids))
    prepare = partial(
        TrainingSet.of, features=FEATURES, bins=settings.bins, fits=len(trials)
    )
    prepare_tasks = [
        partial(prepare, df.filter(F.col("fold") != fold)) for fold in fold_ids
    ]
    training_sets = dict(zip(fold_ids, run_concurrently(spark, prepare_tasks)))

    def score_fold(leaves: int, rate: float, fold: int) -> DataFrame:
        model = training_sets[fold].fit_throwaway(
            replace(settings, max_leaves=leaves, learning_rate=rate)
        )
        return with_score(df.filter(F.col("fold") == fold), model).select(
            "id",
            F.lit(leaves).alias("max_leaves"),
            F.lit(rate).alias("learning_rate"),
            "label",
            "fold",
            "score",
        )

    fit_tasks = [partial(score_fold, *trial) for trial in trials]
    scores = stage(reduce(DataFrame.union, run_concurrently(spark, fit_tasks)))
    param_cols = ["max_leaves", "learning_rate"]
    fold_metrics = stage(
        compute_ranking_metrics(scores, [*param_cols, "fold"]).select(
            *param_cols, "fold", "roc_auc"
        )
    )
    mean_auc = fold_metrics.groupBy(*param_cols).agg(F.avg("roc_auc").alias("merit"))
    best = mean_auc.orderBy(F.desc("merit"), *param_cols).first()
    is_best = (F.col("max_leaves") == best.max_leaves) & (
        F.col("learning_rate") == best.learning_rate
    )
    return ExperimentResult(
        scores.withColumn("is_best", is_best),
        fold_metrics.withColumn("is_best", is_best),
    )


def ablate_velocity(
    features: DataFrame, settings: BoostingSettings = FIXED_ROUND_SETTINGS
) -> ExperimentResult:
    """Score the holdout with and without velocity features. `findings` holds both models' ranking metrics."""
    train, holdout = split_by_time(features)
    feature_sets = {"score_full": FEATURES, "score_without_velocity": MEASURE_COLUMNS}
    fit_tasks = [
        partial(fit_throwaway, train, cols, settings, len(feature_sets))
        for cols in feature_sets.values()
    ]
    models = run_concurrently(features.sparkSession, fit_tasks)
    for score_col, model in zip(feature_sets, models):
        holdout = with_score(holdout, model, score_col)
    scores = stage(holdout.select("id", "label", *feature_sets))
    metrics = compute_ranking_metrics(
        scores.unpivot("label", list(feature_sets), "model", "score"), ["model"]
    )
    return ExperimentResult(
        scores, metrics.select("model", "roc_auc", "average_precision")
    )


def run_adversarial_validation(
    baseline: DataFrame,
    current: DataFrame,
    settings: BoostingSettings = FIXED_ROUND_SETTINGS,
) -> ExperimentResult:
    """Classify payments as baseline or current. `findings` holds the test ROC-AUC; 0.5 means no multivariate drift."""

    def label_by_source(df: DataFrame, side: str, label: int) -> DataFrame:
        return df.select(
            F.lit(side).alias("side"),
            F.lit(label).alias("label"),
            "id",
            *MEASURE_COLUMNS,
        )

    combined = label_by_source(baseline, "baseline", 0).union(
        label_by_source(current, "current", 1)
    )
    split_df = with_random_split_by_cutoffs(
        combined, {"train": 4, "test": 1}, seed=settings.seed
    )
    dataset = split_df.withColumn("is_test", F.col("split") == "test")
    model = fit_throwaway(dataset.filter(~F.col("is_test")), MEASURE_COLUMNS, settings)
    scores = stage(
        with_score(dataset, model).select("side", "label", "id", "is_test", "score")
    )
    metrics = compute_ranking_metrics(scores.filter("is_test")).select(
        "n_rows", "roc_auc"
    )
    return ExperimentResult(scores.select("side", "id", "is_test", "score"), metrics)
