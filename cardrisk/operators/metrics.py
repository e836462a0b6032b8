"""Compute the scoring service's metrics by aggregating its decisions.

A tick is an evaluation time on a whole minute, and its window covers the decisions in (tick - range, tick].
`compute_decision_counters`, `compute_latency_histogram` and `compute_tick_counts` are single aggregations, so they
accept both streaming and batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    struct_array,
)
from cardrisk.functions.latency import (
    BUCKET_COLUMNS,
    bucket_counts,
    bucket_quantile,
    latency_sum_seconds,
)
from cardrisk.functions.numbers import or_zero
from cardrisk.operators.ordering import accumulate
from cardrisk.operators.requests import (
    METRICS_ENDPOINT,
    SCORE_ENDPOINT,
    filter_counted_deliveries,
)
from cardrisk.operators.slicing import Slices
from cardrisk.runtime import stage

LOOKBACK_MINUTES = 2
SCRAPE_INTERVAL_SECONDS = 5


def eval_ts() -> Column:
    """Convert the `tick` column from microseconds to the timestamp `eval_ts`."""
    return clock.from_micros(F.col("tick")).alias("eval_ts")


def rate_per_second(
    count: ColumnOrName, range_minutes: int = LOOKBACK_MINUTES
) -> Column:
    """Convert a count over a tick's window to a per-second rate."""
    return as_column(count) / (60 * range_minutes)


def _latest_decision_agg() -> Column:
    """Return an aggregate for the latest decision by (ts, id)."""
    return F.max(F.struct("ts", "id", "is_fraud"))


def _latest_is_fraud_agg() -> Column:
    return _latest_decision_agg()["is_fraud"].cast("double")


def _outcome_count_aggs() -> dict[str, Column]:
    return {
        "fraud_total": F.count_if("is_fraud"),
        "legit_total": F.count_if(~F.col("is_fraud")),
    }


def compute_request_counters(counted_requests: DataFrame) -> DataFrame:
    """Return the request count and latest request time per endpoint."""
    return counted_requests.groupBy("endpoint").agg(
        F.count("*").alias("requests_total"), F.max("ts").alias("last_ts")
    )


def compute_decision_counters(
    decisions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the fraud and legitimate decision counts and the latest decision by (ts, id) per group."""
    return decisions.groupBy(*group_cols).agg(
        *alias_columns(_outcome_count_aggs()),
        _latest_decision_agg()["id"].alias("last_id"),
        _latest_decision_agg()["ts"].alias("last_ts"),
        _latest_is_fraud_agg().alias("last_is_fraud"),
    )


def compute_latency_histogram(
    decisions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and bucket with the cumulative count, plus the group's latency count and sum."""
    buckets = struct_array(
        "le_ms",
        {
            tag: {"bucket_count": F.col(column)}
            for tag, column in BUCKET_COLUMNS.items()
        },
    )
    return (
        decisions.filter(F.isnotnull("latency_ms"))
        .groupBy(*group_cols)
        .agg(
            *alias_columns(bucket_counts()),
            latency_sum_seconds().alias("latency_seconds_sum"),
        )
        .select(*group_cols, F.inline(buckets), "latency_count", "latency_seconds_sum")
    )


def build_metric_snapshot(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all counters, the gauge and the histogram as rows of `metric`, `tag` and `value`."""
    endpoints = (SCORE_ENDPOINT, METRICS_ENDPOINT)
    outcome_aggs = _outcome_count_aggs()
    bucket_aggs = bucket_counts()
    request_aggs = {
        ("requests_total", name): F.count_if(F.col("endpoint") == name)
        for name in endpoints
    }
    decision_aggs = {
        ("decisions_total", "true"): outcome_aggs["fraud_total"],
        ("decisions_total", "false"): outcome_aggs["legit_total"],
        ("last_is_fraud", ""): _latest_is_fraud_agg(),
        **{
            ("latency_bucket", tag): bucket_aggs[column]
            for tag, column in BUCKET_COLUMNS.items()
        },
        ("latency_seconds_sum", ""): latency_sum_seconds(),
        ("latency_count", ""): bucket_aggs["latency_count"],
    }
    return _aggregate_metric_samples(
        filter_counted_deliveries(requests).distinct(), request_aggs
    ).union(_aggregate_metric_samples(decisions, decision_aggs))


def _aggregate_metric_samples(
    df: DataFrame, aggregates: dict[tuple[str, str], Column]
) -> DataFrame:
    """Return one row per aggregate, keyed by metric and tag."""
    samples = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(tag).alias("tag"),
            value.cast("double").alias("value"),
        )
        for (metric, tag), value in aggregates.items()
    ]
    return (
        df.agg(F.array(*samples).alias("samples"))
        .select(F.inline("samples"))
        .withColumn("value", or_zero("value"))
    )


def build_scrape_series(
    decisions: DataFrame, interval_seconds: int = SCRAPE_INTERVAL_SECONDS
) -> DataFrame:
    """Return the cumulative counters and the gauge for each scrape interval that contains a decision."""
    counters = {
        **_outcome_count_aggs(),
        "latency_count": F.count("latency_ms"),
        "latency_seconds_sum": latency_sum_seconds(),
    }
    increments = [
        aggregate.alias(f"new_{name}") for name, aggregate in counters.items()
    ]
    scrapes = stage(
        decisions.withColumn("micros", clock.micros("ts"))
        .groupBy(
            clock.ceil_to("micros", interval_seconds * clock.SECOND).alias("scrape")
        )
        .agg(*increments, _latest_is_fraud_agg().alias("last_is_fraud"))
    )
    running_totals = accumulate(
        scrapes,
        Slices.plan(scrapes, (), ["scrape"]),
        sums={name: f"new_{name}" for name in counters},
    )
    return running_totals.select(
        clock.from_micros(F.col("scrape")).alias("scrape_ts"),
        *counters,
        "last_is_fraud",
    )


def explode_to_ticks(
    decisions: DataFrame, range_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Explode each decision into one row per `tick` (in microseconds) whose window contains it."""
    first_tick = clock.ceil_to("_micros", clock.MINUTE)
    ticks = F.array(
        *(first_tick + minute * clock.MINUTE for minute in range(range_minutes))
    )
    return (
        decisions.withColumn("_micros", clock.micros("ts"))
        .withColumn("tick", F.explode(ticks))
        .drop("_micros")
    )


def compute_tick_counts(
    decisions: DataFrame,
    group_cols: Sequence[str] = (),
    range_minutes: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Compute `n_decisions`, `n_fraud` and the latency buckets per non-empty tick and group. All are additive."""
    return (
        explode_to_ticks(decisions, range_minutes)
        .groupBy("tick", *group_cols)
        .agg(
            F.count("*").alias("n_decisions"),
            F.count_if("is_fraud").alias("n_fraud"),
            *alias_columns(bucket_counts()),
        )
    )


def compute_tick_metrics(
    tick_counts: DataFrame, range_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Derive the dashboard metrics, frauds per second and p95 latency, from `compute_tick_counts` output."""
    return tick_counts.select(
        eval_ts(),
        "n_decisions",
        rate_per_second("n_fraud", range_minutes).alias("fraud_per_second"),
        bucket_quantile(0.95).alias("p95_ms"),
    )


def compute_tick_rates(
    decisions: DataFrame,
    group_cols: Sequence[str],
    range_minutes: int = LOOKBACK_MINUTES,
) -> DataFrame:
    """Compute counts and per-second rates of all decisions and fraud decisions, per non-empty tick and group."""
    return compute_tick_counts(decisions, group_cols, range_minutes).select(
        eval_ts(),
        *group_cols,
        "n_decisions",
        "n_fraud",
        rate_per_second("n_decisions", range_minutes).alias("decisions_per_second"),
        rate_per_second("n_fraud", range_minutes).alias("fraud_per_second"),
    )
