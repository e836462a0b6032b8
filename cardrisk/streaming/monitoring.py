"""Streaming jobs over decisions: counters, per-minute metrics, alerts and live model quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrisk.functions import clock
from cardrisk.functions.confusion import (
    CONFUSION_CELLS,
    Costs,
    class_metrics,
    confusion_counts,
)
from cardrisk.operators.alerts import AlertRules, alert_states
from cardrisk.operators.labels import latest_report_agg
from cardrisk.operators.metrics import (
    LOOKBACK_MINUTES,
    compute_decision_counters,
    eval_ts,
    compute_latency_histogram,
    compute_tick_counts,
    compute_tick_metrics,
)
from cardrisk.sources.merging import (
    merge_increments,
    build_semi_join_filter,
    build_range_predicate,
    open_summary_table,
)
from cardrisk.sources.tables import Table
from cardrisk.streaming.batches import Run


def count_decisions(
    decisions: DataFrame, config: Run, counters_path: str
) -> StreamingQuery:
    """Publish the decision counters and last-decision gauge per model version after every micro-batch."""
    table = Table(decisions.sparkSession, counters_path)
    return config.start(
        compute_decision_counters(decisions, ["model_version"]),
        lambda df, _: table.replace(df),
        "complete",
    )


def count_latencies(
    decisions: DataFrame, config: Run, histogram_path: str
) -> StreamingQuery:
    """Publish the cumulative latency histogram per model version after every micro-batch."""
    table = Table(decisions.sparkSession, histogram_path)
    return config.start(
        compute_latency_histogram(decisions, ["model_version"]),
        lambda df, _: table.replace(df),
        "complete",
    )


def track_minute_metrics(
    decisions: DataFrame,
    config: Run,
    metrics_path: str,
    range_minutes: int = LOOKBACK_MINUTES,
) -> StreamingQuery:
    """Upsert the per-minute fraud rate and p95 latency. State is one row per minute, so no watermark is needed."""
    table = open_summary_table(decisions.sparkSession, metrics_path, "eval_ts")
    metrics = compute_tick_metrics(
        compute_tick_counts(decisions, range_minutes=range_minutes), range_minutes
    )
    return config.start(metrics, table.append, "update")


class AlertBoard:
    """Stores the per-tick `counts` table and the alert `states` table derived from it in one folder."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: AlertRules = AlertRules()
    ) -> None:
        self.counts = open_summary_table(spark, f"{folder}/tick_counts", "tick")
        self.states = open_summary_table(
            spark, f"{folder}/alert_states", "alert", "eval_ts"
        )
        self.rules = rules

    def revise(self, changed_counts: DataFrame, load_id: str) -> None:
        """Recompute the alert states for every tick that `changed_counts` can affect."""
        tick = F.col("tick")
        horizon = (self.rules.hold_minutes + 1) * clock.MINUTE
        affected_ticks = changed_counts.select(
            F.explode(F.sequence(tick, tick + horizon, F.lit(clock.MINUTE))).alias(
                "tick"
            )
        )
        predicate = build_range_predicate(
            changed_counts.select(
                F.explode(F.array(tick - horizon, tick + horizon)).alias("tick")
            ),
            tick="tick",
        )
        states = alert_states(self.counts.read(predicate), affected_ticks, self.rules)
        self.states.append(
            states.select(
                "alert", eval_ts(), "value", "state", "previous_state", "severity"
            ),
            load_id,
        )

    def history(self) -> DataFrame:
        """Return all alert state transitions."""
        transitions = self.states.read().filter(
            F.col("state") != F.col("previous_state")
        )
        return transitions.select("alert", "eval_ts", "state", "severity")


def maintain_alerts(
    decisions: DataFrame, config: Run, store: AlertBoard
) -> StreamingQuery:
    """Update an alert store incrementally. A late-arriving decision recomputes the states around its ticks."""
    counts = compute_tick_counts(decisions, range_minutes=store.rules.range_minutes)
    return config.start(
        counts,
        lambda batch, load_id: store.revise(
            store.counts.append(batch, load_id), load_id
        ),
        "update",
    )


def track_quality(
    decisions: DataFrame,
    reports: DataFrame,
    config: Run,
    matches_path: str,
    quality_path: str,
    costs: Costs = Costs(),
) -> StreamingQuery:
    """Join decisions to their label reports, in either arrival order, and update hourly quality and cost metrics.

    A stream-stream join would keep both sides in state indefinitely and could not retract a label that is later
    corrected. Instead, `matches_path` stores one row per decision id, and each micro-batch adjusts the confusion counts
    only for the decisions it affects.
    """
    spark = decisions.sparkSession
    matches = Table(spark, matches_path, key=["id"])
    quality = open_summary_table(spark, quality_path, "hour_start")
    labeled_reports = reports.filter(F.isnotnull("label")).withColumnRenamed(
        "decision_id", "id"
    )
    events = decisions.select("id", "ts", "is_fraud").unionByName(
        labeled_reports.select("id", "reported_at", "label_id", "label"),
        allowMissingColumns=True,
    )
    tp, fp, fn = F.sum("tp"), F.sum("fp"), F.sum("fn")
    metrics = class_metrics(tp, fp, fn)
    derived_columns = {
        "precision": metrics["precision"],
        "recall": metrics["recall"],
        "cost": costs.of(fp, fn),
    }

    def process_batch(batch: DataFrame, load_id: str) -> None:
        deltas = _compute_hourly_confusion_deltas(
            _upsert_matches(matches, batch, load_id)
        )
        merge_increments(
            quality,
            deltas.withColumns(dict.fromkeys(derived_columns, F.lit(0.0))),
            load_id,
            derived_columns,
        )

    return config.start(events, process_batch)


def _upsert_matches(matches: Table, events: DataFrame, load_id: str) -> DataFrame:
    """Upsert and return one row per id in `events`, with its latest `report` and previous label (`counted_as`)."""
    updates = events.groupBy("id").agg(
        F.max("ts").alias("ts"),
        F.max("is_fraud").alias("is_fraud"),
        latest_report_agg().alias("report"),
    )
    matches.create(updates.withColumn("counted_as", F.col("report.label")).schema)
    existing = matches.read(build_semi_join_filter(events, "id", "id"), before=load_id)
    merged = updates.join(
        existing.select("id", F.struct("ts", "is_fraud", "report").alias("old")),
        "id",
        "left",
    ).select(
        "id",
        F.coalesce("old.ts", "ts").alias("ts"),
        F.coalesce("old.is_fraud", "is_fraud").alias("is_fraud"),
        F.greatest("old.report", "report").alias("report"),
        F.when(F.isnotnull("old.ts"), F.col("old.report.label")).alias("counted_as"),
    )
    return matches.append(merged, load_id)


def _compute_hourly_confusion_deltas(matched: DataFrame) -> DataFrame:
    """Compute the hourly change in each confusion count when these decisions are recounted with their current label."""
    current = confusion_counts(label="report.label")
    previous = confusion_counts(label="counted_as")
    return (
        matched.filter(F.isnotnull("ts") & F.isnotnull("report"))
        .groupBy(clock.hour_start("ts").alias("hour_start"))
        .agg(
            *((current[cell] - previous[cell]).alias(cell) for cell in CONFUSION_CELLS)
        )
    )
