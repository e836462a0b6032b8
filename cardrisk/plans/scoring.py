"""Batch scoring and evaluation queries that use the stored models."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.jobs import rollout, scoring
from cardrisk.models.comparisons import (
    compare_decisions,
    rescore_with_history,
    compute_weekly_quality,
    compute_feature_ablation,
)
from cardrisk.models.errors import compute_errors_by_band
from cardrisk.models.reasons import explain_flagged_rows
from cardrisk.models.scoring import with_decision
from cardrisk.operators.requests import get_valid_requests
from cardrisk.operators.thresholds import compute_policy_changes
from cardrisk.operators.velocity import with_velocity
from cardrisk.plans.output import resolve_output_folder, publish_table
from cardrisk.runtime import stage
from cardrisk.schemas import FEATURES
from cardrisk.sources.folder import (
    BASELINE_TABLE,
    REQUESTS_TABLE,
    DECISIONS_TABLE,
    PAYMENTS_TABLE,
    LABEL_REPORTS_TABLE,
    DataFolder,
)
from cardrisk.sources.model_store import DEFAULT_VERSION


def score_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score a table of captured requests as the scoring service would.

    Each valid request is scored by the default model and logged exactly once, even across reruns. Invalid requests are
    written to `rejected_requests` with their error. Returns the decision log.
    """
    output = resolve_output_folder(spark, out)
    requests_path = DataFolder(spark, data_dir).path(REQUESTS_TABLE)
    log_path = output.path(DECISIONS_TABLE)
    rejects_path = output.path("rejected_requests")
    return scoring.score(
        spark, requests_path, data_dir, log_path, rejects_path, DEFAULT_VERSION
    )


def deploy_tuned_policy(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deploy a retuned threshold without changing the model.

    The default model's minimum-cost threshold is published as `policy.json`, and the requests are scored using that
    file and logged. Returns each decision with its `change` relative to the threshold stored with the model.
    """
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, out)
    output_paths = (
        f"{output.folder}/policy.json",
        output.path(DECISIONS_TABLE),
        output.path("rejected_requests"),
    )
    decisions = rollout.deploy_policy(
        spark,
        data.path(BASELINE_TABLE),
        data.path(REQUESTS_TABLE),
        data_dir,
        *output_paths,
    )
    return decisions.select("id", "ts", "score", "threshold", "is_fraud", "change")


def shadow_test_models(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Shadow-test each stored model against live traffic before rollout.

    Each valid request is joined to its logged decision and rescored by every model. Returns one row per day, live
    version and shadow version, with the disagreements and each version's cost on labelled decisions.
    """
    data = DataFolder(spark, data_dir)
    output_dir = f"{resolve_output_folder(spark, out).folder}/shadow_test"
    return rollout.shadow_test(
        spark,
        data.path(REQUESTS_TABLE),
        data.path(DECISIONS_TABLE),
        data.path(LABEL_REPORTS_TABLE),
        data_dir,
        output_dir,
    )


def locate_model_errors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find the feature ranges where the default model's errors are concentrated, and whether they have shifted.

    Writes and returns confusion counts and cost, with one row per feature and baseline decile bin for both the baseline
    and the current labelled payments.
    """
    data = DataFolder(spark, data_dir)
    datasets = {
        "baseline": data.baseline(spread=True),
        "current": with_velocity(data.payments()),
    }
    return publish_table(
        compute_errors_by_band(
            datasets, datasets["baseline"], FEATURES, data.models().deployment()
        ),
        out,
        "model_errors",
    )


def score_feature_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score the feature table with the default model, for analysis or labelling.

    Writes and returns each row's score and whether it meets the stored threshold. Missing values are not imputed; they
    follow each split's default direction.
    """
    data = DataFolder(spark, data_dir)
    scored_df = with_decision(data.baseline(spread=True), data.models().deployment())
    return publish_table(
        scored_df.select("id", "ts", "card_id", "label", "score", "is_fraud"),
        out,
        "scored_features",
    )


def explain_flagged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each flagged row of the feature table by its top feature contributions.

    Returns three rows per flagged payment: the features that increased its log odds most under the default model, each
    with its value and `contribution`.
    """
    data = DataFolder(spark, data_dir)
    return explain_flagged_rows(data.baseline(spread=True), data.models().deployment())


def backfill_transaction_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill scores for every stored payment with every model version that still has trees.

    Returns the score table, with one row per payment and version. A rerun recomputes only the weeks that are
    incomplete or whose model, threshold or payments have changed.
    """
    payments_path = DataFolder(spark, data_dir).path(PAYMENTS_TABLE)
    return scoring.backfill(
        spark,
        payments_path,
        data_dir,
        resolve_output_folder(spark, out).path("transaction_scores"),
    )


def rescore_requests_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incorrect decisions caused by inaccurate client-supplied velocity features.

    Returns one row per valid request with two scores and decisions: as `served`, and `rebuilt` with velocity features
    recomputed from the stored payments.
    """
    data = DataFolder(spark, data_dir)
    return rescore_with_history(
        stage(get_valid_requests(data.calls())),
        data.payments(),
        data.models().deployment(),
    )


def compare_model_versions(
    spark: SparkSession, data_dir: str, versions: tuple[str, ...] = ("v1", "v2")
) -> DataFrame:
    """Compare the decisions of the default model and its challenger against the feature table's labels.

    Returns one row per label and pair of decisions, with the row count and each version's mean score and cost.
    """
    data = DataFolder(spark, data_dir)
    store = data.models()
    return compare_decisions(
        data.baseline(spread=True), [store.deployment(version) for version in versions]
    )


def feature_default_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of omitting each feature from a request, in which case the service defaults it to zero.

    Returns one row per feature of the default model: the number of decisions on the feature table that flip in each
    direction when it is zeroed, the change in cost, and the mean change in score.
    """
    data = DataFolder(spark, data_dir)
    return compute_feature_ablation(
        data.baseline(spread=True), data.models().deployment()
    )


def weekly_model_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each stored model's performance degrades over time.

    Returns one row per version and week of labelled payments, with exact ROC-AUC and average precision, and the errors
    and cost at the version's threshold.
    """
    data = DataFolder(spark, data_dir)
    return compute_weekly_quality(
        with_velocity(data.payments()), data.models().deployments()
    )


def replay_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the stored policies would change the logged decisions.

    Returns one row per decision, marked 'same', 'newly_flagged' or 'newly_passed'. A version without a readable policy
    falls back to a threshold of 0.5 and is marked `used_default`.
    """
    data = DataFolder(spark, data_dir)
    return compute_policy_changes(data.decisions(), data.models().bundles())
