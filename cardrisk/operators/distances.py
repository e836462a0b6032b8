"""Two-sample distances and hypothesis tests.

The statistics are computed from paired counts: one row per group and distinct `value`, with its row counts in
`in_baseline` and `in_current`. Pre-aggregating collapses hot values before any shuffle, which avoids skew. The counts
are read more than once, so stage them first. A statistic is null for any group in which either dataset has no values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.numbers import or_zero
from cardrisk.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    normal_two_sided_tail,
    clip_p_value,
)
from cardrisk.operators.joins import join_lookup_table
from cardrisk.operators.ordering import accumulate
from cardrisk.operators.slicing import Slices

MIN_STDDEV = 0.001


def sample_size_aggs() -> list[Column]:
    """Return aggregate expressions for the sample sizes `n_baseline` and `n_current` over paired counts."""
    return [
        F.sum("in_baseline").alias("n_baseline"),
        F.sum("in_current").alias("n_current"),
    ]


def _with_cumulative_counts(counts: DataFrame, slices: Slices) -> DataFrame:
    """Add running counts ordered by value (`*_so_far`), totals (`*_rows`), `baseline_sum` and the `previous` value."""
    weighted_value = F.col("in_baseline") * F.col("value")
    return accumulate(
        counts,
        slices,
        sums={"baseline_so_far": "in_baseline", "current_so_far": "in_current"},
        totals={
            "baseline_rows": "in_baseline",
            "current_rows": "in_current",
            "baseline_sum": weighted_value,
        },
        earlier_max={"previous": "value"},
    )


def _cdf_difference(baseline_count: Column, current_count: Column) -> Column:
    return F.abs(
        F.try_divide(baseline_count, "baseline_rows")
        - F.try_divide(current_count, "current_rows")
    )


def wasserstein_distance(
    counts: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the first Wasserstein `distance` and `drift_score`, the distance in baseline standard deviations.

    A value may also appear as a separate row for each dataset, since the interval between those rows has zero width.
    The `scatter` column of condensed counts, if present, contributes to the baseline variance. `extra_aggs` are
    additional aggregates to include in the result.
    """
    value = F.col("value")
    in_baseline = F.col("in_baseline")
    in_current = F.col("in_current")
    interval_width = or_zero(value - F.col("previous"))
    cdf_gap = _cdf_difference(
        F.col("baseline_so_far") - in_baseline, F.col("current_so_far") - in_current
    )
    deviation = F.when(
        in_baseline > 0, value - F.col("baseline_sum") / F.col("baseline_rows")
    )
    within_bin_sum_squares = (
        F.col("scatter") if "scatter" in counts.columns else F.lit(0.0)
    )
    baseline_stddev = F.sqrt(
        F.try_divide(
            F.sum(in_baseline * deviation**2 + within_bin_sum_squares),
            F.sum(in_baseline),
        )
    )
    distance = F.sum(cdf_gap * interval_width)
    drift_score = distance / F.greatest(baseline_stddev, F.lit(MIN_STDDEV))
    return (
        _with_cumulative_counts(
            counts, Slices.plan(counts, group_cols, [value, in_current])
        )
        .groupBy(*group_cols)
        .agg(
            *sample_size_aggs(),
            distance.alias("distance"),
            drift_score.alias("drift_score"),
            *extra_aggs,
        )
    )


def ks_statistic(counts: DataFrame, slices: Slices) -> DataFrame:
    """Compute the Kolmogorov-Smirnov `statistic`, the maximum absolute difference between the two empirical CDFs."""
    statistic = F.max(
        _cdf_difference(F.col("baseline_so_far"), F.col("current_so_far"))
    ).alias("statistic")
    return (
        _with_cumulative_counts(counts, slices)
        .groupBy(*slices.by)
        .agg(*sample_size_aggs(), statistic)
    )


def _has_both_sides() -> Column:
    return (F.col("n_baseline") > 0) & (F.col("n_current") > 0)


def _with_p_value(statistics: DataFrame, tail_probability: Column) -> DataFrame:
    unclipped_df = statistics.withColumn(
        "p_value", F.when(_has_both_sides(), tail_probability)
    )
    return unclipped_df.withColumn("p_value", clip_p_value(F.col("p_value")))


def ks_test(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov `statistic` and its asymptotic `p_value`."""
    n_baseline = F.col("n_baseline")
    n_current = F.col("n_current")
    scaled_statistic = F.col("statistic") * F.sqrt(
        n_baseline * F.try_divide(n_current, n_baseline + n_current)
    )
    return _with_p_value(
        ks_statistic(counts, Slices.plan(counts, group_cols, ["value"])),
        kolmogorov_tail(scaled_statistic),
    )


def _with_proportions(
    counts: DataFrame, group_cols: Sequence[str], max_groups: int | None
) -> DataFrame:
    """Add each value's proportion of the baseline (`p`) and of the current dataset (`q`)."""
    sample_sizes = (
        counts.groupBy(*group_cols)
        .agg(*sample_size_aggs())
        .toDF(*group_cols, "baseline_rows", "current_rows")
    )
    return join_lookup_table(
        counts, sample_sizes, group_cols, table_rows=max_groups
    ).withColumns(
        {
            "p": F.try_divide("in_baseline", "baseline_rows"),
            "q": F.try_divide("in_current", "current_rows"),
        }
    )


def divergence_term(p: Column, q: Column) -> Column:
    """Return the Jensen-Shannon divergence term, in nats, for one value with proportions `p` and `q`."""
    p_term, q_term = (
        F.when(prob == 0, 0.0).otherwise(prob * F.ln(2 * prob / (p + q)))
        for prob in (p, q)
    )
    return (p_term + q_term) / 2


def jensen_shannon(
    counts: DataFrame, group_cols: Sequence[str], max_groups: int | None = None
) -> DataFrame:
    """Compute the Jensen-Shannon distance as `drift_score` and the number of distinct values as `n_values`.

    `max_groups` is an upper bound on the number of groups, if known.
    """
    distance = F.sqrt(F.abs(F.sum(divergence_term(F.col("p"), F.col("q")))))
    return (
        _with_proportions(counts, group_cols, max_groups)
        .groupBy(*group_cols)
        .agg(
            *sample_size_aggs(),
            F.count("*").alias("n_values"),
            distance.alias("drift_score"),
        )
    )


def chi_square_test(
    counts: DataFrame, group_cols: Sequence[str], max_groups: int | None = None
) -> DataFrame:
    """Run a chi-square goodness-of-fit test of the current counts against the baseline proportions.

    Any value that is absent from the baseline gives a `p_value` of 0.
    """
    is_in_baseline = F.col("in_baseline") > 0
    expected_count = F.col("p") * F.col("current_rows")
    statistics = (
        _with_proportions(counts, group_cols, max_groups)
        .groupBy(*group_cols)
        .agg(
            *sample_size_aggs(),
            F.count_if(~is_in_baseline).alias("n_new_values"),
            F.greatest(F.count_if(is_in_baseline) - 1, F.lit(0)).alias("dof"),
            F.sum(
                F.try_divide(
                    (F.col("in_current") - expected_count) ** 2, expected_count
                )
            ).alias("statistic"),
        )
    )
    tail_probability = chi_square_tail(F.col("statistic"), F.col("dof"))
    return _with_p_value(
        statistics,
        F.when(F.col("n_new_values") > 0, 0.0)
        .when(F.col("dof") == 0, 1.0)
        .otherwise(tail_probability),
    )


def z_test(success_counts: DataFrame) -> DataFrame:
    """Run a pooled, two-sided, two-proportion z-test.

    Expects sample sizes in `n_baseline` and `n_current`, and success counts in `hits_baseline` and `hits_current`.
    """
    n_baseline = F.col("n_baseline")
    n_current = F.col("n_current")
    baseline_rate = F.try_divide("hits_baseline", n_baseline)
    current_rate = F.try_divide("hits_current", n_current)
    pooled_rate = F.try_divide(
        F.col("hits_baseline") + F.col("hits_current"), n_baseline + n_current
    )
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / n_baseline + 1 / n_current)
    )
    z = F.when(
        _has_both_sides(),
        F.when(pooled_rate.isin(0.0, 1.0), 0.0).otherwise(
            (current_rate - baseline_rate) / standard_error
        ),
    )
    statistics = success_counts.withColumns(
        {"share_baseline": baseline_rate, "share_current": current_rate, "z": z}
    )
    return _with_p_value(statistics, normal_two_sided_tail(F.col("z"))).drop(
        "hits_baseline", "hits_current"
    )


def binary_z_test(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Run `z_test` on groups with at most two distinct values, treating the larger value as a success."""
    success_aggs = [
        F.max_by(f"in_{dataset}", "value").alias(f"hits_{dataset}")
        for dataset in ("baseline", "current")
    ]
    return z_test(counts.groupBy(*group_cols).agg(*sample_size_aggs(), *success_aggs))
