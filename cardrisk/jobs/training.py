"""Train models, tune their thresholds and store both."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardrisk.functions.confusion import Costs
from cardrisk.models import boosting
from cardrisk.models.boosting import BoostingSettings
from cardrisk.models.scoring import with_score
from cardrisk.operators.evaluation import (
    build_classification_report,
    compute_ranking_metrics,
)
from cardrisk.operators.health import require_two_classes
from cardrisk.operators.splits import (
    split_by_time,
    with_random_split,
    with_random_split_by_cutoffs,
)
from cardrisk.operators.thresholds import find_best_policy
from cardrisk.runtime import cleans_up, run_concurrently, create_small_dataframe, stage
from cardrisk.schemas import (
    MODEL_TREES_SCHEMA,
    NON_FEATURE_COLUMNS,
    POLICY_SCHEMA,
    DataError,
)
from cardrisk.sources.model_store import DEFAULT_VERSION, ModelStore
from cardrisk.sources.policies import read_policy, write_policy
from cardrisk.sources.tables import read_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The saved version, its number of trees, and each row's `id`, `label`, `split` and `score`."""

    version: str
    rounds: int
    scores: DataFrame


def get_feature_columns(features: DataFrame) -> list[str]:
    """Return the feature table columns that can be used as model inputs."""
    return [name for name in features.columns if name not in NON_FEATURE_COLUMNS]


def _resolve_version(store: ModelStore, version: str | None) -> str:
    if version in store:
        raise DataError(f"model {version} already exists in {store.folder}")
    return version or store.next_version()


def _split_train_valid(rows: DataFrame) -> list[DataFrame]:
    return [rows.filter(F.col("split") == name) for name in ("train", "valid")]


@cleans_up
def train(
    spark: SparkSession,
    features_path: str,
    models_path: str,
    version: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> TrainingResult:
    """Fit a model with early stopping on a stratified 80/10/10 train/validation/test split and save a new version.

    The reports `validation_curve`, `test_quality`, `test_classes` and `scores` are stored with the version. Scores
    are computed with the reloaded model, so they match the scores produced in serving.
    """
    features = read_table(spark, features_path)
    require_two_classes(features, features_path)
    store = ModelStore(spark, models_path)
    version = _resolve_version(store, version)

    split_df = stage(with_random_split(features, seed=settings.seed))
    fit_result = boosting.fit_with_early_stopping(
        *_split_train_valid(split_df), get_feature_columns(features), settings
    )
    store.save(version, fit_result.model)

    scored_df = with_score(split_df, store.model(version)).select(
        "id", "label", "split", "score"
    )
    scores = store.report(version, "scores").replace(scored_df)
    test_df = scores.filter(F.col("split") == "test")
    test_metrics, _, _ = run_concurrently(
        spark,
        [
            lambda: store.report(version, "test_quality")
            .replace(compute_ranking_metrics(test_df))
            .first(),
            lambda: store.report(version, "test_classes").replace(
                build_classification_report(test_df)
            ),
            lambda: store.report(version, "validation_curve").replace(
                fit_result.curve(spark)
            ),
        ],
    )
    rounds = len(fit_result.model.trees)
    _log.info(
        "saved %s with %d trees; test ROC-AUC %s, average precision %s",
        version,
        rounds,
        test_metrics.roc_auc,
        test_metrics.average_precision,
    )
    return TrainingResult(version, rounds, scores)


@cleans_up
def publish(
    spark: SparkSession,
    features_path: str,
    models_path: str,
    version: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    costs: Costs = Costs(),
) -> DataFrame:
    """Fit on the oldest 80% of rows, use the rest for early stopping and threshold tuning, and save a version to serve.

    Stores and returns the `rounds` report: every trained tree, its `valid_auc`, and whether it was `kept`.
    """
    features = read_table(spark, features_path)
    require_two_classes(features, features_path)
    store = ModelStore(spark, models_path)
    version = _resolve_version(store, version)

    train_df, valid_df = split_by_time(features)
    fit_result = boosting.fit_with_early_stopping(
        train_df, valid_df, get_feature_columns(features), settings
    )
    store.save(
        version,
        fit_result.model,
        find_best_policy(with_score(valid_df, fit_result.model), costs)
        .first()
        .asDict(),
    )

    best_round = len(fit_result.model.trees)
    rounds = (
        asdict(tree)
        | {
            "tree_no": metrics.tree_no,
            "valid_auc": metrics.roc_auc,
            "kept": metrics.tree_no <= best_round,
        }
        for tree, metrics in zip(fit_result.trees, fit_result.checkups)
    )
    schema = (
        StructType(MODEL_TREES_SCHEMA.fields[1:])
        .add("valid_auc", "double")
        .add("kept", "boolean")
    )
    return store.report(version, "rounds").replace(
        create_small_dataframe(spark, rounds, schema).fillna({"valid_auc": 0.5})
    )


def tune(
    spark: SparkSession,
    features_path: str,
    models_path: str,
    policy_path: str | None = None,
    version: str = DEFAULT_VERSION,
    costs: Costs = Costs(),
) -> DataFrame:
    """Find a version's lowest-cost threshold on the newest 20% of the feature table and return it as a one-row policy.

    If `policy_path` is given, the policy is written to that JSON file and read back. Otherwise it is saved as the
    version's stored policy.
    """
    features = read_table(spark, features_path)
    require_two_classes(features, features_path)
    store = ModelStore(spark, models_path)
    _, holdout_df = split_by_time(features)
    policy = (
        find_best_policy(with_score(holdout_df, store.model(version)), costs)
        .first()
        .asDict()
    )
    if policy_path:
        write_policy(spark, policy_path, policy)
        policy = read_policy(spark, policy_path)
    else:
        store.set_policy(version, policy)
    return create_small_dataframe(spark, [policy], POLICY_SCHEMA)


def fit_and_tune(
    train_df: DataFrame,
    holdout_df: DataFrame,
    store: ModelStore,
    version: str,
    settings: BoostingSettings = BoostingSettings(),
    costs: Costs = Costs(),
) -> None:
    """Fit a model on `train_df`, tune its threshold on the unseen `holdout_df`, and save both as one version.

    A stratified random 20% of `train_df` is used as the validation set for early stopping.
    """
    split_df = with_random_split_by_cutoffs(
        train_df, {"train": 4, "valid": 1}, seed=settings.seed
    )
    model = boosting.fit_with_early_stopping(
        *_split_train_valid(split_df), get_feature_columns(train_df), settings
    ).model
    store.save(
        version,
        model,
        find_best_policy(with_score(holdout_df, model), costs).first().asDict(),
    )
