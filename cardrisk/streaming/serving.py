"""Streaming jobs over requests to the scoring service."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrisk.jobs.scoring import score_requests, log_responses
from cardrisk.models.trees import Deployment
from cardrisk.operators.alerts import FRAUD_SPIKE, HIGH_LATENCY, AlertRules
from cardrisk.operators.metrics import (
    compute_request_counters,
    compute_tick_counts,
    compute_tick_metrics,
)
from cardrisk.operators.requests import filter_counted_deliveries
from cardrisk.sources.folder import DECISIONS_TABLE, DataFolder
from cardrisk.sources.merging import (
    merge_increments,
    append_new_rows,
    open_summary_table,
)
from cardrisk.sources.tables import Table
from cardrisk.streaming.batches import Run
from cardrisk.streaming.monitoring import AlertBoard


def score_calls(
    requests: DataFrame,
    config: Run,
    deployment: Deployment,
    log_path: str,
    rejects_path: str,
) -> StreamingQuery:
    """Score each valid request and log it exactly once; quarantine invalid requests with their rejection reason.

    To roll out a new model, stop the job and restart it with the new deployment and the same checkpoint.
    """
    return config.start(
        score_requests(requests, deployment),
        lambda batch, load_id: log_responses(batch, log_path, rejects_path, load_id),
    )


def count_requests(
    requests: DataFrame, config: Run, seen_path: str, counters_path: str
) -> StreamingQuery:
    """Update the request counter per endpoint, deduplicating against the counted requests stored in `seen_path`."""
    spark = requests.sparkSession
    seen = Table(spark, seen_path)
    counters = open_summary_table(spark, counters_path, "endpoint")

    def process_batch(batch: DataFrame, load_id: str) -> None:
        new_requests = append_new_rows(seen, batch, "request_id", load_id, repeats=True)
        merge_increments(
            counters,
            compute_request_counters(new_requests),
            load_id,
            {"last_ts": F.max("last_ts")},
        )

    return config.start(filter_counted_deliveries(requests), process_batch)


class ScoringService:
    """Online scoring with the decision log, rejected requests, per-minute counts and alert states in one folder."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: AlertRules = AlertRules()
    ) -> None:
        self.log_path = DataFolder(spark, folder).path(DECISIONS_TABLE)
        self.rejects_path = f"{folder}/rejected_requests"
        self.board = AlertBoard(spark, folder, rules)

    def start(
        self, requests: DataFrame, config: Run, deployment: Deployment
    ) -> StreamingQuery:
        """Score `requests`, and derive metrics and alerts from each micro-batch of decisions as persisted in the log."""

        def process_batch(responses: DataFrame, load_id: str) -> None:
            logged_decisions = log_responses(
                responses, self.log_path, self.rejects_path, load_id
            )
            counts = compute_tick_counts(
                logged_decisions, range_minutes=self.board.rules.range_minutes
            )
            self.board.revise(
                merge_increments(self.board.counts, counts, load_id), load_id
            )

        return config.start(score_requests(requests, deployment), process_batch)

    def dashboard(self) -> DataFrame:
        """Return the decision count, fraud rate, p95 latency and both alert states per minute.

        Only minutes with decisions or an alert state transition are included.
        """

        def alert_state_agg(alert: str) -> Column:
            return F.max(F.when(F.col("alert") == alert, F.col("state")))

        states = (
            self.board.states.read()
            .groupBy("eval_ts")
            .agg(
                alert_state_agg(FRAUD_SPIKE).alias("fraud_spike"),
                alert_state_agg(HIGH_LATENCY).alias("high_latency"),
                F.bool_or(F.col("state") != F.col("previous_state")).alias(
                    "has_changed"
                ),
            )
        )
        return (
            compute_tick_metrics(
                self.board.counts.read(), self.board.rules.range_minutes
            )
            .join(states, "eval_ts", "right")
            .filter(F.isnotnull("n_decisions") | F.col("has_changed"))
            .fillna(0, ["n_decisions", "fraud_per_second"])
            .drop("has_changed")
        )
