"""Choose decision thresholds by business cost.

Rows are aggregated once, bucketed by the number of candidate thresholds their score meets. Everything else is derived
from those counts. Each group has at most one more bucket than there are candidates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.confusion import (
    CONFUSION_CELLS,
    Costs,
    class_counts,
    decision_change,
    flagged,
    is_fraud_label,
)
from cardrisk.functions.numbers import clamp, is_true
from cardrisk.operators.evaluation import DEFAULT_THRESHOLD
from cardrisk.operators.joins import join_lookup_table
from cardrisk.operators.labels import join_decision_labels, latest_report_agg
from cardrisk.runtime import stage


@dataclass(frozen=True)
class ThresholdGrid:
    """Evenly spaced candidate thresholds."""

    start: float = 0.01
    spacing: float = 0.01
    points: int = 99

    def threshold(self, step: Column) -> Column:
        """Return the threshold at the 0-based `step`. Floating-point error can make it differ from the decimal literal."""
        return step * self.spacing + self.start

    def reached(self, score: Column) -> Column:
        """Count the thresholds that `score` meets. Division finds the nearest; only that one needs an exact comparison."""
        nearest_step = F.rint((score - self.start) / self.spacing).cast("int")
        return clamp(
            nearest_step + (score >= self.threshold(nearest_step)).cast("int"),
            0,
            self.points,
        )


def sweep_thresholds(
    scored_df: DataFrame, by: Sequence[str] = (), grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Return a `sweep` array per group, with the step, threshold and confusion counts of every candidate."""
    return _build_sweeps(_count_by_threshold_bucket(scored_df, by, grid), by, grid)


def _count_by_threshold_bucket(
    scored_df: DataFrame, by: Sequence[str], grid: ThresholdGrid, *extra_aggs: Column
) -> DataFrame:
    """Compute the `frauds` and `legits` counts and any `extra_aggs` per group and threshold bucket (`reached`)."""
    return scored_df.groupBy(*by, grid.reached(F.col("score")).alias("reached")).agg(
        *class_counts(), *extra_aggs
    )


def _build_sweeps(
    counts_df: DataFrame, by: Sequence[str], grid: ThresholdGrid, *extra_aggs: Column
) -> DataFrame:
    """Aggregate `_count_by_threshold_bucket` output into one row per group with its `sweep` and any `extra_aggs`."""

    def sum_field(buckets: Column, field: str) -> Column:
        return F.aggregate(
            buckets, F.lit(0).cast("long"), lambda acc, bucket: acc + bucket[field]
        )

    def build_sweep_point(step: Column) -> Column:
        passed_buckets = F.filter("bins", lambda bucket: bucket["reached"] <= step)
        flagged_buckets = F.filter("bins", lambda bucket: bucket["reached"] > step)
        return F.struct(
            step.alias("step"),
            grid.threshold(step).alias("threshold"),
            sum_field(passed_buckets, "legits").alias("tn"),
            sum_field(flagged_buckets, "legits").alias("fp"),
            sum_field(passed_buckets, "frauds").alias("fn"),
            sum_field(flagged_buckets, "frauds").alias("tp"),
        )

    return (
        counts_df.groupBy(*by)
        .agg(
            F.collect_list(F.struct("reached", "frauds", "legits")).alias("bins"),
            *extra_aggs,
        )
        .withColumn(
            "sweep",
            F.transform(
                F.sequence(F.lit(0), F.lit(grid.points - 1)), build_sweep_point
            ),
        )
        .drop("bins")
    )


def _min_cost_point(cost_fn: Callable[[Column, Column], Column]) -> Column:
    """Return the `sweep` point that minimises `cost_fn(fp, fn)`, breaking ties by the lowest threshold."""
    sweep = F.col("sweep")
    step_costs = F.transform(
        sweep,
        lambda p: F.struct(
            cost_fn(p["fp"], p["fn"]).alias("cost"), p["step"].alias("step")
        ),
    )
    return F.get(sweep, F.array_min(step_costs)["step"])


def build_sweep_table(
    scored_df: DataFrame, costs: Costs = Costs(), grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Return one row per candidate threshold with its confusion counts and cost; `is_best` marks the lowest cost."""
    return (
        sweep_thresholds(scored_df, grid=grid)
        .withColumn("best_step", _min_cost_point(costs.of)["step"])
        .select("best_step", F.inline("sweep"))
        .withColumns(
            {"cost": costs.of(), "is_best": F.col("step") == F.col("best_step")}
        )
        .drop("best_step")
    )


def find_best_policy(
    scored_df: DataFrame, costs: Costs = Costs(), grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Return one row with the minimum-cost threshold, its cost and confusion counts, and the unit costs."""
    return (
        build_sweep_table(scored_df, costs, grid)
        .filter("is_best")
        .select(
            F.col("threshold").alias("best_threshold"),
            F.col("cost").alias("best_cost"),
            *CONFUSION_CELLS,
            F.lit(float(costs.false_alarm)).alias("cost_fp"),
            F.lit(float(costs.missed_fraud)).alias("cost_fn"),
        )
    )


def evaluate_cost_scenarios(
    scored_df: DataFrame,
    by: Sequence[str],
    false_alarm_costs: Sequence[int],
    missed_fraud_costs: Sequence[int],
) -> DataFrame:
    """Find each group's minimum-cost threshold for every combination of the two unit costs."""

    def compute_cost(fp: Column, fn: Column) -> Column:
        return fp * F.col("cost_fp") + fn * F.col("cost_fn")

    return (
        sweep_thresholds(scored_df, by)
        .withColumn("cost_fp", F.explode(F.lit(list(false_alarm_costs))))
        .withColumn("cost_fn", F.explode(F.lit(list(missed_fraud_costs))))
        .withColumn("best", _min_cost_point(compute_cost))
        .select(
            *by,
            "cost_fp",
            "cost_fn",
            F.col("best.threshold").alias("best_threshold"),
            compute_cost(F.col("best.fp"), F.col("best.fn"))
            .cast("double")
            .alias("best_cost"),
            "best.fp",
            "best.fn",
        )
    )


def run_nightly_backtest(
    decisions: DataFrame,
    reports: DataFrame,
    costs: Costs = Costs(),
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Tune each day's threshold on the labels known at its start, and compare its cost with the logged decisions.

    Days with no previously labelled decisions use the default threshold.
    """
    final_counts_df = _count_by_threshold_bucket(
        join_decision_labels(decisions, reports).withColumn("day", clock.day("ts")),
        ["day"],
        grid,
        costs.of_decisions("is_fraud").alias("cost_logged"),
        costs.of_decisions(flagged("score", DEFAULT_THRESHOLD)).alias("cost_untuned"),
    )
    row_count = F.sum(F.col("frauds") + F.col("legits"))
    cost_aggs = [F.sum(name).alias(name) for name in ("cost_logged", "cost_untuned")]
    daily_sweeps_df = stage(
        _build_sweeps(
            final_counts_df, ["day"], grid, row_count.alias("n_rows"), *cost_aggs
        )
    )

    tuning_sweeps_df = _build_sweeps(
        _daily_point_in_time_counts(decisions, reports, daily_sweeps_df, grid),
        ["day"],
        grid,
        row_count.alias("n_tuning"),
    )
    best_steps_df = tuning_sweeps_df.select(
        "day", "n_tuning", _min_cost_point(costs.of)["step"].alias("step")
    )
    is_untuned = F.col("n_tuning") == 0
    outcome = F.get("sweep", "step")
    return daily_sweeps_df.join(best_steps_df, "day").select(
        "day",
        "n_tuning",
        F.when(is_untuned, DEFAULT_THRESHOLD)
        .otherwise(outcome["threshold"])
        .alias("threshold"),
        "n_rows",
        F.when(is_untuned, F.col("cost_untuned"))
        .otherwise(costs.of(outcome["fp"], outcome["fn"]))
        .alias("cost_tuned"),
        "cost_logged",
    )


def _daily_point_in_time_counts(
    decisions: DataFrame, reports: DataFrame, days_df: DataFrame, grid: ThresholdGrid
) -> DataFrame:
    """Compute threshold bucket counts for the earlier decisions that had a label at the start of each day.

    The daily tuning sets are never materialised. Each day's reports contribute +1 for a decision's new label and -1 for
    the label it replaces. The counts are running sums of these deltas, which avoids duplicating rows for every day.
    """
    is_fraud = F.col("is_bad")
    was_fraud = F.col("was_bad")
    deltas_df = (
        reports.filter(F.isnotnull("label"))
        .groupBy(
            F.col("decision_id").alias("id"),
            clock.day("reported_at").alias("reported_on"),
        )
        .agg(is_fraud_label(latest_report_agg()["label"]).alias("is_bad"))
        .withColumn(
            "was_bad",
            F.lag(is_fraud).over(Window.partitionBy("id").orderBy("reported_on")),
        )
        .join(decisions, "id")
        .select(
            F.date_add(F.greatest("reported_on", clock.day("ts")), 1).alias("day"),
            grid.reached(F.col("score")).alias("reached"),
            (is_fraud.cast("long") - is_true(was_fraud).cast("long")).alias("frauds"),
            ((~is_fraud).cast("long") - is_true(~was_fraud).cast("long")).alias(
                "legits"
            ),
        )
    )
    zero_counts_df = days_df.select(
        "day", F.explode(F.sequence(F.lit(0), F.lit(grid.points))), F.lit(0), F.lit(0)
    )
    cumulative_window = Window.partitionBy("reached").orderBy("day")
    return (
        deltas_df.union(zero_counts_df)
        .groupBy("day", "reached")
        .agg(
            *(
                F.sum(F.sum(name)).over(cumulative_window).alias(name)
                for name in ("frauds", "legits")
            )
        )
    )


def compute_policy_changes(decisions: DataFrame, policies: DataFrame) -> DataFrame:
    """Re-evaluate each logged score against its model version's `threshold` in `policies`, or the default if missing.

    `change` is 'same', 'newly_flagged' or 'newly_passed'.
    """
    thresholds_df = policies.select("model_version", F.col("threshold").alias("stored"))
    threshold = F.coalesce("stored", F.lit(DEFAULT_THRESHOLD))
    return join_lookup_table(
        decisions, thresholds_df, ["model_version"], "left"
    ).select(
        "id",
        "model_version",
        "score",
        threshold.alias("policy_threshold"),
        F.isnull("stored").alias("used_default"),
        decision_change(F.col("is_fraud"), flagged("score", threshold)).alias("change"),
    )
