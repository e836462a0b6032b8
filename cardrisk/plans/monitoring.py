"""Traffic, latency and alerting queries over the scoring service's stored logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.jobs import reports
from cardrisk.operators import log_analysis, metrics
from cardrisk.operators.alerts import AlertRules, find_alert_episodes
from cardrisk.operators.requests import count_hourly_outcomes
from cardrisk.plans.output import resolve_output_folder, publish_table
from cardrisk.sources.folder import DECISIONS_TABLE, DataFolder


def service_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the snapshot of scoring service metrics that a scraper would collect.

    Writes and returns 22 rows of metric, tag and value: requests per endpoint, decisions per outcome, the latest
    outcome, and the cumulative latency histogram with its sum and count.
    """
    data = DataFolder(spark, data_dir)
    return publish_table(
        metrics.build_metric_snapshot(data.calls(), data.decisions()),
        out,
        "service_metrics",
    )


def evaluate_alerts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    rules: AlertRules = AlertRules(),
) -> DataFrame:
    """Evaluate the alert rules for every minute of the decision log.

    Writes and returns one row per minute and alert, including minutes with no traffic, with the measured value and the
    state: 'inactive', 'pending' or 'firing'. `rules` sets the thresholds, lookback window and pending duration.
    """
    log_path = DataFolder(spark, data_dir).path(DECISIONS_TABLE)
    return reports.write_alerts(
        spark, log_path, resolve_output_folder(spark, out).path("alerts"), rules
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the alert episodes in the decision log, for post-mortems.

    Returns one row per sequence of consecutive breaching minutes that lasted long enough to fire, with its pending,
    firing and resolution times and its peak value.
    """
    return find_alert_episodes(
        metrics.compute_tick_counts(DataFolder(spark, data_dir).decisions())
    )


def hourly_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly request outcomes to detect faulty clients, whose rejected requests the service counter omits.

    Returns one row per hour and endpoint, with deliveries, distinct requests, and the rejection count and rate.
    """
    return count_hourly_outcomes(DataFolder(spark, data_dir).calls())


def scrape_counter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monitoring time series from the decision log.

    Returns one row per five-second scrape interval with new decisions, with the cumulative decision and latency
    counters and the latest outcome.
    """
    return metrics.build_scrape_series(DataFolder(spark, data_dir).decisions())


def decision_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decision throughput and fraud decision rate per model version.

    Returns one row per minute and version with decisions in the trailing two minutes, as counts and per-second rates.
    """
    return metrics.compute_tick_rates(
        DataFolder(spark, data_dir).decisions(), ["model_version"]
    )


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latency alert's p95 estimate with the exact percentile.

    Returns one row per minute, over a trailing two-minute window: the p95 interpolated from histogram buckets and the
    exact p95.
    """
    return log_analysis.compare_p95_latency(DataFolder(spark, data_dir).decisions())


def fraud_spike_top_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether a spike in fraud decisions is concentrated in a few cards.

    For each day's two-minute window with the most fraud decisions, returns the ten most flagged cards and their shares.
    """
    top_cards = log_analysis.find_top_cards_at_peak(
        DataFolder(spark, data_dir).decisions()
    )
    return top_cards.withColumn(
        "breached", F.col("fraud_per_second") > AlertRules().fraud_per_second_limit
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail latency at a finer resolution than the histogram buckets allow.

    Returns one row per hour with p50, p95 and p99, each with a relative rank error of at most 1/4,000.
    """
    return log_analysis.approx_hourly_latency(DataFolder(spark, data_dir).decisions())


def distinct_cards_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards that the service scores and flags.

    Returns one row per day, with both counts for that day and for its trailing week. The standard error is 0.8%.
    """
    return log_analysis.approx_daily_distinct_cards(
        DataFolder(spark, data_dir).decisions()
    )
