"""Score requests and backfill scores for stored payments."""

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardrisk.functions import clock
from cardrisk.models.scoring import with_decision
from cardrisk.models.trees import Deployment
from cardrisk.operators.features import build_feature_table
from cardrisk.operators.requests import (
    parse_payloads,
    build_request_vector,
    filter_scoring_calls,
)
from cardrisk.operators.velocity import MAX_LOOKBACK_MICROS
from cardrisk.runtime import cleans_up, run_concurrently, stage
from cardrisk.schemas import (
    DECISIONS_SCHEMA,
    PAYMENTS_SCHEMA,
    REQUESTS_SCHEMA,
    conform_to_schema,
)
from cardrisk.sources.merging import (
    append_new_rows,
    content_digest,
    open_decision_log,
    log_decisions,
)
from cardrisk.sources.model_store import ModelStore
from cardrisk.sources.tables import Table, read_table

_SCORES_SCHEMA = StructType(
    [
        DECISIONS_SCHEMA[name]
        for name in "id model_version ts card_id score threshold is_fraud".split()
    ]
)


def with_latency(decisions: DataFrame) -> DataFrame:
    """Add `latency_ms`, the time since `arrived_at`. It is null for stored rows, which have no `arrived_at` column."""
    if "arrived_at" not in decisions.columns:
        return decisions.withColumn("latency_ms", F.lit(None).cast("double"))
    # `current_timestamp()` is fixed when the batch is planned, so it would exclude the processing time.
    now_ms = F.java_method(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast(
        "double"
    )
    return decisions.withColumn(
        "latency_ms", F.greatest(F.lit(0.0), now_ms - F.unix_millis("arrived_at"))
    )


def score_requests(requests: DataFrame, deployment: Deployment) -> DataFrame:
    """Validate and score every scoring request in a batch or streaming DataFrame, without a shuffle.

    Invalid requests keep their `error` and `payload`; their decision columns should be ignored.
    """
    parsed_df = parse_payloads(filter_scoring_calls(requests)).withColumnRenamed(
        "request_id", "id"
    )
    scored_df = with_latency(
        with_decision(
            parsed_df, deployment, build_request_vector(deployment.model.features)
        )
    )
    return scored_df.select(
        *DECISIONS_SCHEMA.names,
        "error",
        F.when(F.isnotnull("error"), F.col("payload")).alias("payload"),
    )


def log_responses(
    responses: DataFrame, log_path: str, rejects_path: str, load_id: str | None = None
) -> DataFrame:
    """Append valid responses to the decision log and invalid ones to the rejects table.

    `responses` must already be staged. Returns the newly logged decisions.
    """
    spark = responses.sparkSession
    valid_df = responses.filter(F.isnull("error"))
    rejected_df = responses.filter(F.isnotnull("error")).select(
        F.col("id").alias("request_id"), "ts", "error", "payload"
    )
    logged_df, _ = run_concurrently(
        spark,
        [
            lambda: log_decisions(
                open_decision_log(spark, log_path), valid_df, load_id, repeats=True
            ),
            lambda: append_new_rows(
                Table(spark, rejects_path),
                rejected_df,
                "request_id",
                load_id,
                repeats=True,
            ),
        ],
    )
    return logged_df


@cleans_up
def score(
    spark: SparkSession,
    requests_path: str,
    models_path: str,
    log_path: str,
    rejects_path: str,
    version: str | None = None,
    policy_path: str | None = None,
) -> DataFrame:
    """Score a table of requests and return the decision log, which is deduplicated by id.

    Defaults to the champion model and its stored threshold. An unreadable policy fails the job before any write.
    """
    store = ModelStore(spark, models_path)
    deployment = store.deployment(version or store.champion(), policy_path=policy_path)
    requests = conform_to_schema(
        read_table(spark, requests_path, spread=True), REQUESTS_SCHEMA, requests_path
    )
    log_responses(stage(score_requests(requests, deployment)), log_path, rejects_path)
    return open_decision_log(spark, log_path).read()


@cleans_up
def backfill(
    spark: SparkSession,
    payments_path: str,
    models_path: str,
    scores_path: str,
    part_days: int = 7,
) -> DataFrame:
    """Incrementally score every payment with every stored model, and return the score table.

    The table has one partition per model version and `part_days`-day period. Each partition records a digest of its
    model, threshold and input payments (including the feature lookback), and is overwritten when that digest changes.
    An interrupted run therefore loses at most one partition, a new payment invalidates only the partitions that
    depend on it, and no merge is needed on read.
    """
    payments = conform_to_schema(
        read_table(spark, payments_path), PAYMENTS_SCHEMA, payments_path
    )
    day_col = F.unix_date(clock.day("ts"))
    scores = Table(spark, scores_path)
    daily_digests = dict(
        payments.groupBy(day_col)
        .agg(content_digest(payments.drop("label").columns))
        .collect()
    )
    scores.create(_SCORES_SCHEMA)
    stored_digests = scores.parts()

    def get_input_days(start_day: int) -> range:
        return range(
            start_day - math.ceil(MAX_LOOKBACK_MICROS / clock.DAY),
            start_day + part_days,
        )

    start_days = {day - day % part_days for day in daily_digests} | {
        int(part.split()[0]) for part in stored_digests
    }
    stale_parts = []
    for deployment in ModelStore(spark, models_path).deployments():
        model_digest = _digest(deployment)
        for start_day in sorted(start_days):
            part_digest = _digest(
                (
                    model_digest,
                    [daily_digests.get(day) for day in get_input_days(start_day)],
                )
            )
            if stored_digests.get(f"{start_day} {deployment.version}") != part_digest:
                stale_parts.append((deployment, start_day, part_digest))

    if stale_parts:
        input_df = payments.filter(
            day_col.isin(
                sorted(
                    {
                        day
                        for _, start_day, _ in stale_parts
                        for day in get_input_days(start_day)
                    }
                )
            )
        )
        features = build_feature_table(input_df).withColumn(
            "first", clock.floor_to(day_col, part_days)
        )
        features = stage(features.sortWithinPartitions("first"))
        for deployment, start_day, part_digest in stale_parts:
            scored_df = with_decision(
                features.filter(F.col("first") == start_day), deployment
            )
            scores.replace_part(
                scored_df.select(*_SCORES_SCHEMA.names),
                f"{start_day} {deployment.version}",
                part_digest,
            )
    return scores.read()


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:32]
