"""Compute daily and weekly drift metrics."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.columns import double_array, double_array_lit, quoted
from cardrisk.functions.numbers import is_finite, or_zero
from cardrisk.operators import distances
from cardrisk.operators.condensing import (
    refine_at_baseline_quantiles,
    compute_condensed_counts,
    where_sides_may_cross,
)
from cardrisk.operators.drift import COLUMN_GROUP_KEYS, DriftRules
from cardrisk.operators.frames import create_values_df, with_column_evaluated_once
from cardrisk.operators.joins import join_lookup_table
from cardrisk.operators.quantiles import (
    midpoint_probabilities,
    quantile_rank,
    with_rank_ranges,
    approx_quantiles,
    value_at_rank,
)
from cardrisk.operators.slicing import Slices
from cardrisk.runtime import stage

# Each CDF has an error of at most 1 / (2 * points) + 1 / accuracy, which bounds the approximate KS error at 0.009.
_SKETCH_POINTS = 128
_SKETCH_ACCURACY = 2_000


def compute_weekly_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Compute each column's Wasserstein drift per week of `current`, with the first week to date in which it drifted."""
    weekly_df = stage(
        current.select(
            clock.week_start("ts").alias("week_start"), *map(quoted, columns)
        )
    )
    week_starts = [
        row.week_start.isoformat()
        for row in weekly_df.select("week_start").distinct().collect()
    ]
    weeks = F.lit(week_starts).cast("array<date>")
    indexed_df = weekly_df.withColumn(
        "period", F.array_position(weeks, F.col("week_start")).cast("int") - 1
    )
    counts = compute_condensed_counts(
        baseline, indexed_df, columns, where_sides_may_cross, periods=len(week_starts)
    )

    group_cols = ["column_name", "period"]
    cumulative_window = Window.partitionBy("column_name").orderBy("week_start")
    return (
        create_values_df(baseline.sparkSession, "column_name", columns)
        .select("column_name", F.posexplode(weeks).alias("period", "week_start"))
        .join(distances.wasserstein_distance(counts, group_cols), group_cols, "left")
        .select(
            "week_start",
            F.col("column_name").alias("feature"),
            or_zero("n_current").alias("n_current"),
            "drift_score",
            rules.too_far().alias("drifted"),
            F.min(F.when(rules.too_far(), F.col("week_start")))
            .over(cumulative_window)
            .alias("first_drift_week"),
        )
    )


def compute_daily_score_drift(
    decisions: DataFrame, rules: DriftRules = DriftRules()
) -> DataFrame:
    """Compute score drift per model version and day, using each version's first day as its baseline."""
    by_score = decisions.groupBy(
        "model_version", clock.day("ts").alias("day"), F.col("score").alias("value")
    )
    score_counts = stage(
        by_score.agg(
            F.count("*").alias("in_current"), F.count_if("is_fraud").alias("flagged")
        )
    )
    version_days = score_counts.groupBy("model_version").agg(
        F.min("day").alias("day"), F.collect_set("day").alias("all_days")
    )
    baseline_counts = join_lookup_table(
        score_counts, stage(version_days), ["model_version", "day"]
    ).select(
        "model_version",
        F.explode("all_days").alias("day"),
        "value",
        F.col("in_current").alias("in_baseline"),
    )
    drift_df = distances.wasserstein_distance(
        score_counts.unionByName(baseline_counts, allowMissingColumns=True).fillna(
            0, ["in_baseline", "in_current"]
        ),
        ["model_version", "day"],
        (F.sum(F.col("in_current") * F.col("value")) / F.sum("in_current")).alias(
            "mean_score"
        ),
        (F.sum("flagged") / F.sum("in_current")).alias("flagged_share"),
    )
    return drift_df.select(
        "model_version",
        "day",
        F.col("n_current").alias("n_decisions"),
        "mean_score",
        "flagged_share",
        "drift_score",
        rules.too_far().alias("drifted"),
    )


def approx_daily_ks(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Approximate the Kolmogorov-Smirnov statistic per day and column to within 0.01.

    Each table is scanned once, without sorting, and summarized by evenly spaced quantiles. The statistic is then
    computed exactly on those quantiles.
    """
    probabilities = midpoint_probabilities(_SKETCH_POINTS)
    daily_quantiles = approx_quantiles(
        current,
        [clock.day("ts").alias("day")],
        columns,
        probabilities,
        _SKETCH_ACCURACY,
    )
    baseline_quantiles = approx_quantiles(
        baseline, [], columns, probabilities, _SKETCH_ACCURACY
    )
    group_cols = ["day", "column_name", "n"]
    is_baseline = F.col("place") < _SKETCH_POINTS
    counts = (
        daily_quantiles.join(
            F.broadcast(
                baseline_quantiles.select(
                    "column_name", F.col("quantiles").alias("expected")
                )
            ),
            "column_name",
        )
        .select(
            *group_cols,
            F.posexplode_outer(F.concat("expected", "quantiles")).alias(
                "place", "value"
            ),
        )
        .groupBy(*group_cols, "value")
        .agg(
            F.count_if(is_baseline).alias("in_baseline"),
            F.count_if(~is_baseline).alias("in_current"),
        )
    )
    statistics = distances.ks_statistic(counts, Slices(group_cols, ["value"]))
    return statistics.selectExpr(
        "day", "column_name", "n AS n_current", "statistic AS ks_statistic"
    )


@dataclass(frozen=True)
class BaselineBins:
    """Equal-frequency bin edges for each baseline column, and the actual proportion of the baseline in each bin.

    A value's bin index is the number of edges below it. Bin counts are additive, so a streaming query can keep them
    as state. Columns with no baseline values are omitted from `edges` and `shares`.
    """

    columns: Sequence[str]
    bins: int
    edges: dict[str, list[float]]
    shares: dict[str, list[float]]

    @classmethod
    def of(
        cls, baseline: DataFrame, columns: Sequence[str], bins: int = 10
    ) -> "BaselineBins":
        """Compute exact quantile bin edges and bin proportions from `baseline`."""
        edge_ranks = [quantile_rank(k, bins) for k in range(1, bins)]
        cdf = F.col("last") / F.col("n")
        counts = compute_condensed_counts(
            baseline, baseline.limit(0), columns, refine_at_baseline_quantiles(bins)
        )
        edge_rows = (
            with_rank_ranges(
                counts.withColumnRenamed("in_baseline", "copies"), COLUMN_GROUP_KEYS
            )
            .groupBy("column_name")
            .agg(
                F.array(*(value_at_rank(rank) for rank in edge_ranks)).alias("edges"),
                F.array(*(value_at_rank(rank, cdf) for rank in edge_ranks)).alias(
                    "covered"
                ),
            )
            .collect()
        )
        proportions = {
            row.column_name: [
                high - low for low, high in pairwise([0, *row.covered, 1])
            ]
            for row in edge_rows
        }
        return cls(
            columns,
            bins,
            {row.column_name: row.edges for row in edge_rows},
            proportions,
        )

    def daily_drift(
        self, payments: DataFrame, rules: DriftRules = DriftRules()
    ) -> DataFrame:
        """Compute the Jensen-Shannon distance from the baseline bin proportions per day and column.

        Supports both batch and streaming DataFrames.
        """
        column_index = F.col("place")
        value = F.col("value")
        bin_index = F.col("bin")
        exploded_values = F.posexplode(double_array(self.columns)).alias(
            "place", "value"
        )
        unpivoted_df = payments.withColumn("day", clock.day("ts")).select(
            "day", exploded_values
        )
        bin_counts = F.array(
            *(F.count(F.when(bin_index == i, 1)) for i in range(self.bins))
        )

        current_proportions = F.transform(
            "per_bin", lambda count: F.try_divide(count, "n_current")
        )
        terms = F.zip_with(
            self._baseline_shares(column_index),
            current_proportions,
            distances.divergence_term,
        )
        divergence = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return (
            with_column_evaluated_once(
                unpivoted_df,
                "bin",
                F.when(is_finite(value), self._bin(column_index, value)),
            )
            .groupBy("day", column_index)
            .agg(F.count(bin_index).alias("n_current"), bin_counts.alias("per_bin"))
            .withColumn("drift_score", F.sqrt(F.abs(divergence)))
            .select(
                "day",
                F.get(F.lit(list(self.columns)), column_index).alias("column_name"),
                "n_current",
                "drift_score",
                rules.too_far().alias("drifted"),
            )
        )

    def _bin(self, column_index: Column, value: Column) -> Column:
        """Return the bin index of `value` for the column at `column_index`."""
        edges = [self.edges.get(name, [0.0] * (self.bins - 1)) for name in self.columns]
        return sum(
            (F.get(double_array_lit(kth_edges), column_index) < value).cast("int")
            for kth_edges in zip(*edges)
        )

    def _baseline_shares(self, column_index: Column) -> Column:
        proportions = (
            double_array_lit(self.shares[name]) if name in self.shares else F.lit(None)
            for name in self.columns
        )
        return F.get(F.array(*proportions).cast("array<array<double>>"), column_index)
