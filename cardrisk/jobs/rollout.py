"""Shadow-test models against live decisions, and deploy retuned thresholds."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.confusion import Costs, decision_change, flagged
from cardrisk.jobs import scoring, training
from cardrisk.models.scoring import with_score
from cardrisk.operators.joins import join_lookup_table
from cardrisk.operators.labels import verdicts, with_live_decision
from cardrisk.operators.requests import build_request_vector, get_valid_requests
from cardrisk.runtime import cleans_up, stage
from cardrisk.schemas import (
    DECISIONS_SCHEMA,
    LABEL_REPORTS_SCHEMA,
    REQUESTS_SCHEMA,
    conform_to_schema,
)
from cardrisk.sources.model_store import DEFAULT_VERSION, ModelStore
from cardrisk.sources.tables import Table, read_table

_log = logging.getLogger(__name__)


def deploy_policy(
    spark: SparkSession,
    features_path: str,
    requests_path: str,
    models_path: str,
    policy_path: str,
    log_path: str,
    rejects_path: str,
    version: str = DEFAULT_VERSION,
    costs: Costs = Costs(),
) -> DataFrame:
    """Tune a model version's threshold, write it to `policy_path`, and score the requests using that policy file.

    The model store is not modified. Returns the decision log with a `change` column that compares each decision with
    the outcome at the version's stored threshold.
    """
    stored_threshold = ModelStore(spark, models_path).deployment(version).threshold
    training.tune(spark, features_path, models_path, policy_path, version, costs)
    decisions = scoring.score(
        spark, requests_path, models_path, log_path, rejects_path, version, policy_path
    )
    return decisions.withColumn(
        "change", decision_change(flagged("score", stored_threshold), F.col("is_fraud"))
    )


@cleans_up
def shadow_test(
    spark: SparkSession,
    requests_path: str,
    log_path: str,
    reports_path: str,
    models_path: str,
    output_path: str,
    versions: Sequence[str] = (),
    costs: Costs = Costs(),
) -> DataFrame:
    """Score captured requests with each of `versions` (all by default) and compare with the live decisions.

    Writes three tables to `output_path`: the shadow `decisions`, each with its live decision's id and verdict;
    `coverage`, which counts the requests that have no live decision; and the daily `comparison`, which is returned.
    """
    store = ModelStore(spark, models_path)
    deployments = [
        store.deployment(version) for version in versions
    ] or store.deployments()
    requests = get_valid_requests(
        conform_to_schema(
            read_table(spark, requests_path, spread=True),
            REQUESTS_SCHEMA,
            requests_path,
        )
    )
    predictions = []
    for i, deployment in enumerate(deployments):
        requests = with_score(
            requests,
            deployment.model,
            f"_score_{i}",
            build_request_vector(deployment.model.features),
        )
        fields = (
            F.lit(deployment.version),
            F.col(f"_score_{i}"),
            flagged(f"_score_{i}", deployment.threshold),
        )
        predictions.append(
            F.struct(*fields).cast(
                "struct<shadow_version: string, score: double, is_fraud: boolean>"
            )
        )
    scored_df = stage(
        requests.select(
            "request_id",
            "ts",
            "card_id",
            "amount",
            F.array(*predictions).alias("answers"),
        )
    )
    joined_df = stage(
        with_live_decision(
            scored_df,
            conform_to_schema(read_table(spark, log_path), DECISIONS_SCHEMA, log_path),
        )
    )

    counts = joined_df.agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.isnull("live")).alias("n_without_decision"),
    )
    n_requests, n_unmatched = (
        Table(spark, f"{output_path}/coverage").replace(counts).first()
    )
    _log.info("%d of %d valid requests have no live decision", n_unmatched, n_requests)

    labels = stage(
        verdicts(
            conform_to_schema(
                read_table(spark, reports_path), LABEL_REPORTS_SCHEMA, reports_path
            )
        ).select("id", "label")
    )
    matched_df = joined_df.filter(F.isnotnull("live")).withColumn(
        "id", F.col("live.id")
    )
    decisions = Table(spark, f"{output_path}/decisions").replace(
        join_lookup_table(matched_df, labels, ["id"], "left").select(
            "request_id",
            "ts",
            F.col("id").alias("live_id"),
            F.col("live.model_version").alias("live_version"),
            F.col("live.is_fraud").alias("live_is_fraud"),
            F.col("label").alias("verdict"),
            F.inline("answers"),
        )
    )
    return Table(spark, f"{output_path}/comparison").replace(
        _build_daily_comparison(decisions, costs)
    )


def _build_daily_comparison(decisions: DataFrame, costs: Costs) -> DataFrame:
    live_flagged = F.col("live_is_fraud")
    shadow_flagged = F.col("is_fraud")
    return (
        decisions.withColumnRenamed("verdict", "label")
        .groupBy(clock.day("ts").alias("day"), "live_version", "shadow_version")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(shadow_flagged & ~live_flagged).alias("newly_flagged"),
            F.count_if(live_flagged & ~shadow_flagged).alias("newly_passed"),
            F.count("label").alias("n_labelled"),
            costs.of_decisions(live_flagged).alias("cost_live"),
            costs.of_decisions(shadow_flagged).alias("cost_shadow"),
        )
    )
