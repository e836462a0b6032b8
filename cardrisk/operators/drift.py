"""Detect per-column drift between a baseline and a current dataset. Null, NaN and infinite values are ignored."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import double_array, quoted
from cardrisk.functions.confusion import is_fraud_label
from cardrisk.functions.numbers import is_finite, is_missing, is_true, or_zero
from cardrisk.operators import distances
from cardrisk.operators.condensing import (
    compute_condensed_counts,
    where_gap_may_peak,
    where_sides_may_cross,
)
from cardrisk.operators.frames import aggregate_by_name, create_values_df
from cardrisk.operators.quantiles import value_counts
from cardrisk.runtime import stage

COLUMN_GROUP_KEYS = ("column_name",)


@dataclass(frozen=True)
class DriftRules:
    """Thresholds for choosing each column's test and for flagging column-level and dataset-level drift.

    With a large baseline any change is statistically significant, so large baselines use distances and only small
    ones use p-values.

    Attributes:
        distance_limit: The distance at or above which a column is flagged as drifted.
        alpha: The significance level. A column with a lower p-value is flagged as drifted.
        dataset_share: The minimum fraction of drifted columns for the dataset to be flagged as drifted.
        small_baseline_rows: The maximum baseline row count for which p-values are used.
        discrete_values: Numeric columns with at most this many distinct values are tested as categorical.
    """

    distance_limit: float = 0.1
    alpha: float = 0.05
    dataset_share: float = 0.5
    small_baseline_rows: int = 1000
    discrete_values: int = 5

    def too_far(self) -> Column:
        """Return whether `drift_score` is at or above the distance threshold."""
        return is_true(F.col("drift_score") >= self.distance_limit)

    def significant(self) -> Column:
        """Return whether `p_value` is below the significance level."""
        return is_true(F.col("p_value") < self.alpha)


def _union_datasets(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    quoted_columns = list(map(quoted, columns))
    return baseline.select(*quoted_columns, F.lit(False).alias("_is_current")).union(
        current.select(*quoted_columns, F.lit(True))
    )


def _dataset_count_aggs(prefix: str) -> list[Column]:
    is_current = F.col("_is_current")
    return [
        F.count_if(~is_current).alias(f"{prefix}_baseline"),
        F.count_if(is_current).alias(f"{prefix}_current"),
    ]


def compute_paired_counts(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    as_text: bool = False,
) -> DataFrame:
    """Compute the `value_counts` of both datasets as `in_baseline` and `in_current`."""
    return value_counts(
        _union_datasets(baseline, current, columns),
        columns,
        as_text,
        _dataset_count_aggs("in"),
    )


def add_missing_column_rows(results: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row with zero counts and null metrics for each column missing from `results`.

    `results` must have at most one row per column.
    """
    count_cols = [name for name, dtype in results.dtypes if dtype == "bigint"]
    all_columns_df = create_values_df(results.sparkSession, "column_name", columns)
    return all_columns_df.join(F.broadcast(results), "column_name", "left").fillna(
        0, count_cols
    )


def wasserstein_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Compute the exact Wasserstein `distance`, `drift_score` and `drifted` flag for each numeric column."""
    scores = distances.wasserstein_distance(
        compute_condensed_counts(baseline, current, columns, where_sides_may_cross),
        COLUMN_GROUP_KEYS,
    )
    return add_missing_column_rows(scores, columns).withColumn(
        "drifted", rules.too_far()
    )


def kolmogorov_smirnov_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Compute the exact two-sample KS `statistic`, `p_value` and `drifted` flag for each numeric column."""
    test_results = distances.ks_test(
        compute_condensed_counts(baseline, current, columns, where_gap_may_peak),
        COLUMN_GROUP_KEYS,
    )
    return add_missing_column_rows(test_results, columns).withColumn(
        "drifted", rules.significant()
    )


def jensen_shannon_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Compute the Jensen-Shannon distance (`drift_score`) and `drifted` flag for each categorical column."""
    counts = stage(compute_paired_counts(baseline, current, columns, as_text=True))
    scores = distances.jensen_shannon(counts, COLUMN_GROUP_KEYS, len(columns))
    return add_missing_column_rows(scores, columns).withColumn(
        "drifted", rules.too_far()
    )


def chi_square_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Compute the chi-square `statistic`, `p_value` and `drifted` flag for each categorical column."""
    counts = stage(compute_paired_counts(baseline, current, columns, as_text=True))
    test_results = distances.chi_square_test(counts, COLUMN_GROUP_KEYS, len(columns))
    return add_missing_column_rows(test_results, columns).withColumn(
        "drifted", rules.significant()
    )


def detect_rate_changes(
    baseline: DataFrame,
    current: DataFrame,
    components: Sequence[str],
    rules: DriftRules = DriftRules(),
) -> DataFrame:
    """Test for changes in the fraud rate of labelled rows and in each component's missing-value rate, in one pass."""
    conditions = {
        "label": is_fraud_label(),
        **{name: is_missing(quoted(name)) for name in components},
    }
    count_aggs = {
        name: {"n": F.count(condition), "hits": F.count_if(condition)}
        for name, condition in conditions.items()
    }

    def aggregate_counts(df: DataFrame, dataset: str) -> DataFrame:
        return aggregate_by_name(df, "column_name", count_aggs).toDF(
            "column_name", f"n_{dataset}", f"hits_{dataset}"
        )

    success_counts = aggregate_counts(baseline, "baseline").join(
        F.broadcast(aggregate_counts(current, "current")), "column_name"
    )
    return distances.z_test(success_counts).withColumn("drifted", rules.significant())


def histograms(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str], bins: int = 20
) -> DataFrame:
    """Count both datasets in equal-width bins between each column's minimum and maximum, including empty bins.

    Both broadcast tables are small: one has a row per column, the other a row per column and bin.
    """
    unpivoted_df = (
        _union_datasets(baseline, current, columns)
        .select(
            "_is_current", F.posexplode(double_array(columns)).alias("place", "value")
        )
        .filter(is_finite("value"))
    )
    ranges = stage(
        unpivoted_df.groupBy("place").agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    low = F.col("low")
    high = F.col("high")
    bin_index = F.col("bin")
    assigned_bin = F.when(high == low, 0).otherwise(
        F.least(F.lit(bins - 1), bins * (F.col("value") - low) / (high - low))
    )
    counts = (
        unpivoted_df.join(F.broadcast(ranges), "place")
        .groupBy("place", assigned_bin.cast("int").alias("bin"))
        .agg(*_dataset_count_aggs("n"))
    )
    return (
        ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(F.broadcast(counts), ["place", "bin"], "left")
        .select(
            F.get(F.lit(list(columns)), "place").alias("column_name"),
            bin_index,
            (low + (high - low) * bin_index / bins).alias("bin_start"),
            (low + (high - low) * (bin_index + 1) / bins).alias("bin_end"),
            or_zero("n_baseline").alias("n_baseline"),
            or_zero("n_current").alias("n_current"),
        )
    )
