"""Condense the paired counts of continuous columns so that exact statistics need only a small sort.

Nearly all values in a continuous column are distinct, so grouping by value does not reduce the data and every value
would be shuffled. However, a statistic depends on the order of values in only a few ranges. The first pass therefore
counts values into bins, which gives the baseline and current CDFs at every bin edge. The second pass refines the bins
where the statistic needs individual values. In all other bins, each dataset's values are replaced by their mean.

The choice of bins affects performance only. The statistic is exact for any binning.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardrisk.functions.columns import double_array, double_array_lit
from cardrisk.functions.numbers import (
    clamp,
    is_finite,
    is_true,
    or_zero,
    integer_divide,
)
from cardrisk.operators.frames import with_column_evaluated_once
from cardrisk.operators.slicing import get_single_slice_max_rows
from cardrisk.runtime import stage

# Maximum bins across all columns and periods. Bounds the counts held per task and the broadcast of bins to refine.
MAX_BINS = 2**20

# Binning is worth its extra jobs only once the number of values exceeds the single-task sort limit by this factor.
_MIN_REDUCTION_FACTOR = 100
_SAMPLE_ROWS = 2_000
_BINNED_RANGE = (0.01, 0.99)


@dataclass(frozen=True)
class BinCdfBounds:
    """The baseline and current CDFs just before a bin and at its upper edge, plus a window over the bin's group."""

    baseline_before: Column
    baseline_after: Column
    current_before: Column
    current_after: Column
    group: WindowSpec


# Returns whether a statistic needs a bin's individual values.
RefinementPredicate = Callable[[BinCdfBounds], Column]


def where_sides_may_cross(ends: BinCdfBounds) -> Column:
    """Select bins where the two CDFs may cross, for the Wasserstein distance.

    Where one CDF stays above the other, the bin means alone determine the area between them.
    """
    return (ends.baseline_before <= ends.current_after) & (
        ends.current_before <= ends.baseline_after
    )


def where_gap_may_peak(ends: BinCdfBounds) -> Column:
    """Select bins whose CDF gap may reach the largest gap at any bin edge, for the Kolmogorov-Smirnov statistic."""
    max_possible_gap = F.greatest(
        ends.baseline_after - ends.current_before,
        ends.current_after - ends.baseline_before,
    )
    return max_possible_gap >= F.max(
        F.abs(ends.baseline_after - ends.current_after)
    ).over(ends.group)


def refine_at_baseline_quantiles(num_buckets: int) -> RefinementPredicate:
    """Return a predicate that selects bins containing the baseline's equal-frequency cut points.

    The tolerance absorbs floating-point error in the CDF values.
    """
    tolerance = 1e-9
    return lambda ends: F.floor(
        num_buckets * ends.baseline_before - tolerance
    ) != F.floor(num_buckets * ends.baseline_after + tolerance)


@dataclass(frozen=True)
class _Bins:
    """Equal-width bins over each column's central range, numbered across all columns. The outer bins hold the tails."""

    columns: Sequence[str]
    per_column: int
    lows: Sequence[float]
    widths: Sequence[float]

    @classmethod
    def whole_columns(cls, columns: Sequence[str]) -> "_Bins":
        return cls(columns, 1, [0.0] * len(columns), [1.0] * len(columns))

    @classmethod
    def fitted_to(
        cls, sample: DataFrame, columns: Sequence[str], bins_per_column: int
    ) -> "_Bins":
        lows = [0.0] * len(columns)
        widths = [1.0] * len(columns)
        by_column = cls.whole_columns(columns).cells(sample).groupBy("bin")
        for column_index, (low, high) in by_column.agg(
            F.percentile_approx("value", _BINNED_RANGE, 500)
        ).collect():
            width = high / bins_per_column - low / bins_per_column
            lows[column_index], widths[column_index] = low, (
                width if 0 < width < math.inf else 1.0
            )
        return cls(columns, bins_per_column, lows, widths)

    def cells(self, df: DataFrame, *keep: str) -> DataFrame:
        """Unpivot `df` to one row per finite `value`, with its `bin` and the `keep` columns."""
        unpivoted_df = df.select(
            *keep, F.posexplode(double_array(self.columns)).alias("place", "value")
        )
        offset = (F.col("value") - F.get(double_array_lit(self.lows), "place")) / F.get(
            double_array_lit(self.widths), "place"
        )
        bin_index = F.col("place") * self.per_column + clamp(
            offset, 0, self.per_column - 1
        ).cast("int")
        return with_column_evaluated_once(
            unpivoted_df.filter(is_finite("value")), "bin", bin_index
        ).drop("place")

    def column_name(self) -> Column:
        """Return the name of the column that each `bin` belongs to."""
        column_index = integer_divide(F.col("bin"), self.per_column).cast("int")
        return F.get(F.lit(list(self.columns)), column_index).cast("string")


def compute_condensed_counts(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    should_refine: RefinementPredicate,
    periods: int | None = None,
    few_values: int = 0,
    baseline_rows: int | None = None,
) -> DataFrame:
    """Compute staged paired counts that give an exact result for the statistic `should_refine` is designed for.

    Both tables are scanned twice, so they should be cheap to read.

    Args:
        baseline: The reference dataset.
        current: The dataset to compare against the baseline.
        columns: The numeric columns to count.
        should_refine: Selects the bins that keep their individual values.
        periods: The number of periods. If set, `current` must have a zero-based integer `period` column, and each
            period is compared against the whole baseline.
        few_values: Cardinality threshold. A column with at most this many distinct values gets one row per value.
            Any other column gets more rows than the threshold.
        baseline_rows: The baseline row count, if already known. Avoids an extra count.

    Returns:
        A DataFrame with `column_name`, `period`, `value`, `in_baseline`, `in_current` and `scatter`, the sum of squared
        deviations of the baseline values that the row represents.
    """
    if periods is None:
        current = current.withColumn("period", F.lit(0))
        periods = 1
    exploded_periods = F.explode(F.lit(list(range(periods))).cast("array<int>"))
    baseline_rows = baseline.count() if baseline_rows is None else baseline_rows
    total_rows = baseline_rows * periods + current.count()

    if total_rows * len(columns) <= _MIN_REDUCTION_FACTOR * get_single_slice_max_rows(
        baseline.sparkSession
    ):
        bins = _Bins.whole_columns(columns)
        counts = _count_values(
            bins.cells(baseline).withColumn("period", exploded_periods),
            bins.cells(current, "period"),
        )
    else:
        # Without drift, the two CDFs stay about 1 / sqrt(rows) apart, and most bins should be finer than that.
        bins_per_column = min(
            math.ceil(8 * math.sqrt(total_rows / periods)),
            max(1, MAX_BINS // (len(columns) * periods)),
        )
        sample = baseline.sample(
            _SAMPLE_ROWS / max(baseline_rows, _SAMPLE_ROWS), seed=0
        )
        bins = _Bins.fitted_to(sample, columns, bins_per_column)
        baseline_values = bins.cells(baseline)
        current_values = bins.cells(current, "period")
        bin_counts = stage(
            _mark_bins_to_refine(
                _count_bins(baseline_values, current_values, exploded_periods),
                bins,
                should_refine,
                few_values,
            )
        )
        bins_to_refine = F.broadcast(
            bin_counts.filter("is_open").select("bin", "period").distinct()
        )
        refined_counts = _count_values(
            baseline_values.join(bins_to_refine, "bin"),
            current_values.join(bins_to_refine, ["bin", "period"]),
        )
        counts = refined_counts.unionByName(
            bin_counts.filter(~F.col("is_open")).drop("is_open")
        )
    return stage(counts.withColumn("column_name", bins.column_name()).drop("bin"))


def _count_values(baseline_values: DataFrame, current_values: DataFrame) -> DataFrame:
    """Count the baseline and current occurrences of each value, per bin and period."""
    is_current = F.col("is_current")
    return (
        baseline_values.withColumn("is_current", F.lit(False))
        .unionByName(current_values.withColumn("is_current", F.lit(True)))
        .groupBy("bin", "period", "value")
        .agg(
            F.count_if(~is_current).alias("in_baseline"),
            F.count_if(is_current).alias("in_current"),
        )
        .withColumn("scatter", F.lit(0.0))
    )


def _count_bins(
    baseline_values: DataFrame, current_values: DataFrame, exploded_periods: Column
) -> DataFrame:
    """Aggregate to one row per dataset, period and non-empty bin, with the bin mean as `value`."""
    row_count = F.count("*")
    # Clamp the mean so that floating-point error cannot move it outside its bin.
    mean = F.least(F.greatest(F.avg("value"), F.min("value")), F.max("value")).alias(
        "value"
    )
    return (
        baseline_values.groupBy("bin")
        .agg(
            mean,
            row_count.alias("in_baseline"),
            (row_count * F.var_pop("value")).alias("scatter"),
        )
        .withColumn("period", exploded_periods)
        .unionByName(
            current_values.groupBy("bin", "period").agg(
                mean, row_count.alias("in_current")
            ),
            allowMissingColumns=True,
        )
        .fillna(0, ["in_baseline", "in_current"])
    )


def _mark_bins_to_refine(
    bin_counts: DataFrame,
    bins: _Bins,
    should_refine: RefinementPredicate,
    few_values: int,
) -> DataFrame:
    """Add `is_open` to the output of `_count_bins`, flagging the bins to refine.

    Each window partition holds at most two rows per bin of a single column.
    """
    group_window = Window.partitionBy("column_name", "period")

    def cdf(count_col: str, frame_end: int) -> Column:
        cumulative_window = group_window.orderBy("bin").rangeBetween(
            Window.unboundedPreceding, frame_end
        )
        return F.try_divide(
            or_zero(F.sum(count_col).over(cumulative_window)),
            F.sum(count_col).over(group_window),
        )

    cdf_bounds = {
        f"{dataset}_{bound}": cdf(f"in_{dataset}", frame_end)
        for dataset in ("baseline", "current")
        for bound, frame_end in (("before", -1), ("after", 0))
    }
    may_be_low_cardinality = F.count("*").over(group_window) <= 2 * few_values
    return (
        bin_counts.withColumn("column_name", bins.column_name())
        .withColumns(cdf_bounds)
        .withColumn(
            "is_open",
            is_true(should_refine(BinCdfBounds(*map(F.col, cdf_bounds), group_window)))
            | may_be_low_cardinality,
        )
        .select(*bin_counts.columns, "is_open")
    )
