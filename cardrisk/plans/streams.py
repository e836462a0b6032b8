"""Streaming jobs replayed over stored tables in several batches, with a stop and restart after each batch.

Each query returns the final state of the job's output table. A replay starts from scratch, so `out` should be a new
folder.
"""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators.alerts import AlertRules
from cardrisk.operators.drift_over_time import BaselineBins
from cardrisk.operators.ordering import lowest_keys_predicate
from cardrisk.plans.output import resolve_output_folder
from cardrisk.runtime import stage
from cardrisk.schemas import MEASURE_COLUMNS, PAYMENT_COLUMNS
from cardrisk.sources.folder import DECISIONS_TABLE, PAYMENTS_TABLE, DataFolder
from cardrisk.sources.tables import read_table
from cardrisk.streaming import monitoring, payments, serving
from cardrisk.streaming.replay import (
    land_batches,
    land_csv_batches,
    land_batches_in_order,
    replay,
    replay_live,
)


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest CSV files as they land, so that payments are available without waiting for a nightly job.

    Each file is parsed with its own header and appended exactly once. Invalid lines are written to `quarantine`.
    Returns the payments with their source file and line number.
    """
    output = resolve_output_folder(spark, out)
    replay(
        spark,
        land_csv_batches(DataFolder(spark, data_dir).lines()),
        lambda lines, run: payments.ingest_files(
            lines, run, output.path(PAYMENTS_TABLE), output.path("quarantine")
        ),
    )
    return read_table(spark, output.path(PAYMENTS_TABLE))


def stream_card_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update velocity features incrementally as payments arrive.

    A late payment gets its own features and triggers an update of the stored rows that follow it in event time.
    Returns the final table, which matches a batch build.
    """
    features_path = resolve_output_folder(spark, out).path("features")
    replay(
        spark,
        land_batches_in_order(
            DataFolder(spark, data_dir).payments().select(*PAYMENT_COLUMNS)
        ),
        lambda stream, run: payments.maintain_features(stream, run, features_path),
    )
    return read_table(spark, features_path)


def stream_score_transactions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score payments as they arrive, without relying on client-supplied velocity features.

    Each payment's features are computed from earlier arrivals only, and its decision is never updated. Returns the
    decision log with those features.
    """
    data = DataFolder(spark, data_dir)
    log_path = resolve_output_folder(spark, out).path("payment_decisions")
    replay(
        spark,
        land_batches_in_order(data.payments(spread=True)),
        lambda stream, run: payments.score_payments(
            stream, run, data.models().deployment(), log_path
        ),
    )
    return read_table(spark, log_path).drop("threshold", "model_version")


def stream_daily_drift(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update daily drift metrics as payments arrive, so that drift is detected on the same day.

    Returns one row per day and numeric column, with the Jensen-Shannon distance between the daily and baseline
    distributions over the baseline decile bins. Late payments update the results for their event date.
    """
    data = DataFolder(spark, data_dir)
    drift_path = resolve_output_folder(spark, out).path("daily_drift")
    baseline_bins = BaselineBins.of(data.baseline(spread=True), MEASURE_COLUMNS)
    replay(
        spark,
        land_batches_in_order(data.payments(spread=True)),
        lambda stream, run: payments.monitor_drift(
            stream, run, baseline_bins, drift_path
        ),
    )
    return read_table(spark, drift_path)


def stream_score_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score a stream of requests with the default model.

    Each valid request is logged exactly once, even if it is late or redelivered, with its arrival-to-decision latency.
    Invalid requests are written to `rejected_requests`. Returns the decision log.
    """
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, out)
    log_path = output.path(DECISIONS_TABLE)
    rejects_path = output.path("rejected_requests")
    replay(
        spark,
        land_batches_in_order(data.calls(), "request_id"),
        lambda requests, run: serving.score_calls(
            requests, run, data.models().deployment(), log_path, rejects_path
        ),
    )
    return read_table(spark, log_path)


def stream_model_rollover(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Switch the scoring stream from model v1 to v2 without dropping a request or scoring one twice.

    The job stops after the lower half of the request ids and restarts from the same checkpoint with the new version
    and its policy. Returns the decision log.
    """
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, out)
    log_path = output.path(DECISIONS_TABLE)
    rejects_path = output.path("rejected_requests")
    requests = data.calls()
    versions = iter(("v1", "v2"))
    is_first_half = lowest_keys_predicate(
        stage(requests.select("request_id").distinct()),
        "request_id",
        lambda count: count // 2,
    )
    replay(
        spark,
        land_batches(requests, [is_first_half, ~is_first_half]),
        lambda stream, run: serving.score_calls(
            stream,
            run,
            data.models().deployment(next(versions)),
            log_path,
            rejects_path,
        ),
    )
    return read_table(spark, log_path).select(
        "id", "ts", "model_version", "score", "threshold", "is_fraud"
    )


def stream_request_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the service's request counters incrementally.

    Returns one row each for valid scoring requests and metric scrapes, with the total count and latest timestamp.
    Redelivered requests are deduplicated, including across batches.
    """
    output = resolve_output_folder(spark, out)
    counters_path = output.path("request_counters")
    replay(
        spark,
        land_batches_in_order(DataFolder(spark, data_dir).calls(), "request_id"),
        lambda requests, run: serving.count_requests(
            requests, run, output.path("counted_requests"), counters_path
        ),
    )
    return read_table(spark, counters_path)


def serve_and_monitor(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    latency_limit_ms: float = 5000.0,
) -> DataFrame:
    """Run scoring, metrics and alerting as one online pipeline.

    Each batch of decisions is logged with its measured latency, and metrics and alerts are updated from the log. The
    default latency limit allows for micro-batches, which take seconds. Returns the dashboard table: one row per minute
    that has decisions or in which an alert resolves, with the fraud rate, p95 latency and the state of both alerts.
    """
    data = DataFolder(spark, data_dir)
    service = serving.ScoringService(
        spark, resolve_output_folder(spark, out).folder, AlertRules(latency_limit_ms)
    )
    replay_live(
        data.calls(),
        "request_id",
        lambda requests, run: service.start(requests, run, data.models().deployment()),
    )
    return service.dashboard()


def stream_decision_counters(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update each model version's decision counters incrementally.

    Returns one row per version, with its fraud and legitimate totals and its latest decision by event time, which a
    late row does not overwrite.
    """
    counters_path = resolve_output_folder(spark, out).path("decision_counters")
    replay(
        spark,
        land_batches_in_order(DataFolder(spark, data_dir).decisions()),
        lambda decisions, run: monitoring.count_decisions(
            decisions, run, counters_path
        ),
    )
    return read_table(spark, counters_path)


def stream_latency_histogram(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update each model version's latency histogram incrementally.

    Returns 15 cumulative buckets per version, along with the version's latency count and sum.
    """
    histogram_path = resolve_output_folder(spark, out).path("latency_histogram")
    replay(
        spark,
        land_batches_in_order(DataFolder(spark, data_dir).decisions()),
        lambda decisions, run: monitoring.count_latencies(
            decisions, run, histogram_path
        ),
    )
    return read_table(spark, histogram_path)


def stream_window_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the sliding-window metrics for the per-minute dashboard incrementally.

    Returns one row per minute, over a trailing two-minute window: decision count, fraud decisions per second and p95
    latency. Late decisions update the windows they fall in.
    """
    metrics_path = resolve_output_folder(spark, out).path("window_metrics")
    replay(
        spark,
        land_batches_in_order(DataFolder(spark, data_dir).decisions()),
        lambda decisions, run: monitoring.track_minute_metrics(
            decisions, run, metrics_path
        ),
    )
    return read_table(spark, metrics_path)


def stream_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Alert on high latency and fraud spikes as decisions arrive.

    Returns every alert state transition to 'pending', 'firing' or 'inactive'. Late decisions update this history, and
    active alerts persist across restarts.
    """
    alert_store = monitoring.AlertBoard(spark, resolve_output_folder(spark, out).folder)
    replay(
        spark,
        land_batches_in_order(DataFolder(spark, data_dir).decisions()),
        lambda decisions, run: monitoring.maintain_alerts(decisions, run, alert_store),
    )
    return alert_store.history()


def stream_live_quality(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update decision quality metrics as label reports arrive.

    A report may arrive before its decision, be duplicated, or correct an earlier report. Returns one row per hour of
    decisions, with confusion counts, precision, recall and cost based on the final labels.
    """
    data = DataFolder(spark, data_dir)
    output = resolve_output_folder(spark, out)
    quality_path = output.path("live_quality")
    replay(
        spark,
        zip(
            land_batches_in_order(data.decisions()),
            land_batches_in_order(data.reports(), "label_id"),
            strict=True,
        ),
        lambda streams, run: monitoring.track_quality(
            *streams, run, output.path("matched_decisions"), quality_path
        ),
    )
    return read_table(spark, quality_path)
