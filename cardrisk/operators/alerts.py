"""Evaluate alert rules on the output of `compute_tick_counts`.

An alert is 'pending' from its first breaching tick and 'firing' once the breach has lasted for the hold time. A tick
with no breach or no data resets it to 'inactive'. Each state therefore depends on only a few preceding ticks, so no
task has to scan the whole timeline.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.columns import struct_array
from cardrisk.functions.latency import bucket_quantile
from cardrisk.operators.metrics import LOOKBACK_MINUTES, rate_per_second

FRAUD_SPIKE = "FraudSpike"
HIGH_LATENCY = "HighLatencyP95"

SEVERITIES = {FRAUD_SPIKE: "critical", HIGH_LATENCY: "warning"}
SUMMARIES = {
    FRAUD_SPIKE: "Payments are being flagged as fraud unusually fast",
    HIGH_LATENCY: "One decision in twenty takes longer than the latency limit",
}


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds, the lookback window of each tick, and how long a breach must last before firing."""

    latency_limit_ms: float = 300.0
    fraud_per_second_limit: float = 2.0
    range_minutes: int = LOOKBACK_MINUTES
    hold_minutes: int = 1

    def __post_init__(self) -> None:
        if self.range_minutes < 1 or self.hold_minutes < 0:
            raise ValueError(
                "the range must be at least one minute, and the hold time cannot be negative"
            )


def _evaluate_rules(tick_counts: DataFrame, rules: AlertRules) -> DataFrame:
    """Return the metric `value` and `breach` flag for each `alert` at every tick that has data."""
    rate, p95 = F.col("rate"), F.col("p95")
    rule_exprs = {
        FRAUD_SPIKE: {"value": rate, "breach": rate > rules.fraud_per_second_limit},
        # Round so that floating-point error from interpolation cannot push a p95 equal to the threshold above it.
        HIGH_LATENCY: {
            "value": p95,
            "breach": F.round(p95, 6) > rules.latency_limit_ms,
        },
    }
    metrics_df = tick_counts.withColumns(
        {
            "rate": rate_per_second("n_fraud", rules.range_minutes),
            "p95": bucket_quantile(0.95),
        }
    )
    return metrics_df.select("tick", F.inline(struct_array("alert", rule_exprs)))


def _lookup_by_alert(mapping: dict[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col("alert")
    ]


def generate_ticks(decisions: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Generate every tick from the first to the last whose lookback window has a decision, including empty ticks."""
    min_tick, max_tick = (
        clock.ceil_to(clock.micros(agg_fn("ts")), clock.MINUTE)
        for agg_fn in (F.min, F.max)
    )
    start, stop = decisions.agg(
        min_tick, max_tick + rules.range_minutes * clock.MINUTE
    ).first()
    return decisions.sparkSession.range(start or 0, stop or 0, clock.MINUTE).toDF(
        "tick"
    )


def alert_states(
    tick_counts: DataFrame, ticks: DataFrame, rules: AlertRules = AlertRules()
) -> DataFrame:
    """Compute each alert's `value`, `state`, `previous_state`, `severity` and `summary` at the given `ticks`.

    `tick_counts` must cover these ticks and the hold time plus one minute before them. Each breach is exploded, with
    its `age` in minutes, onto the later ticks whose state it affects, so one aggregation per tick determines the state.
    """
    hold_minutes = rules.hold_minutes
    age = F.col("age")
    breach = F.col("breach")
    evaluations = (
        _evaluate_rules(tick_counts, rules)
        .withColumn(
            "age",
            F.explode(
                F.sequence(F.lit(0), F.when(breach, hold_minutes + 1).otherwise(0))
            ),
        )
        .withColumn("tick", F.col("tick") + age.cast("long") * clock.MINUTE)
    )
    requested_ticks = ticks.select(
        "tick",
        F.explode(F.lit(list(SEVERITIES))).alias("alert"),
        F.lit(True).alias("wanted"),
    )

    def state_at(minutes_ago: int) -> Column:
        is_breached = F.count_if(breach & (age == minutes_ago)) > 0
        is_sustained = (
            F.count_if(breach & age.between(minutes_ago, minutes_ago + hold_minutes))
            > hold_minutes
        )
        return (
            F.when(~is_breached, "inactive")
            .when(is_sustained, "firing")
            .otherwise("pending")
        )

    # A tick with no data has a fraud rate of zero, but its latency is null.
    default_value = F.when(F.col("alert") == FRAUD_SPIKE, 0.0)
    return (
        evaluations.unionByName(requested_ticks, allowMissingColumns=True)
        .groupBy("alert", "tick")
        .agg(
            F.coalesce(F.max(F.when(age == 0, F.col("value"))), default_value).alias(
                "value"
            ),
            state_at(0).alias("state"),
            state_at(1).alias("previous_state"),
            F.bool_or("wanted").alias("wanted"),
        )
        .filter("wanted")
        .drop("wanted")
        .withColumns(
            {
                "severity": _lookup_by_alert(SEVERITIES),
                "summary": _lookup_by_alert(SUMMARIES),
            }
        )
    )


def find_alert_episodes(
    tick_counts: DataFrame, rules: AlertRules = AlertRules()
) -> DataFrame:
    """Return one row per run of breaching ticks that fired, with its pending, fired and resolved times and peak value."""
    first_tick = F.col("first")
    last_tick = F.col("last")
    firing_tick = first_tick + rules.hold_minutes * clock.MINUTE
    return (
        _evaluate_rules(tick_counts, rules)
        .filter("breach")
        # Consecutive ticks are 60 seconds apart and all others at least 120, so each session is one unbroken run.
        .groupBy("alert", F.session_window(F.timestamp_micros("tick"), "90 seconds"))
        .agg(
            F.min("tick").alias("first"),
            F.max("tick").alias("last"),
            F.max("value").alias("peak_value"),
        )
        .filter(last_tick >= firing_tick)
        .select(
            "alert",
            clock.from_micros(first_tick).alias("pending_at"),
            clock.from_micros(firing_tick).alias("fired_at"),
            clock.from_micros(last_tick + clock.MINUTE).alias("resolved_at"),
            "peak_value",
        )
    )
