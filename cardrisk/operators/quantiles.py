"""Exact order statistics by distributed ranking, and approximate ones from mergeable sketches."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import (
    ColumnOrName,
    as_column,
    numeric_array_lit,
    double_array,
    double_array_lit,
    quoted,
    struct_array,
)
from cardrisk.functions.numbers import (
    clamp,
    finite,
    is_finite,
    is_missing,
    integer_divide,
)
from cardrisk.operators.ordering import accumulate
from cardrisk.operators.slicing import Slices
from cardrisk.runtime import stage

_BRACKET_ACCURACY = 1_000
_PROFILE_ACCURACY = 4_000


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    as_text: bool = False,
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per `column_name` and distinct `value`, with its count in `copies` or the custom `aggs`.

    Nulls, NaN and infinite numbers are excluded. Columns are identified by index until after the aggregation, which is
    a third faster than hashing a column name for each value.
    """
    if as_text:
        values = F.array(
            *(F.col(quoted(name)).cast("string") for name in columns)
        ).cast("array<string>")
        is_valid = F.isnotnull("_value")
    else:
        values = double_array(columns)
        is_valid = is_finite("_value")
    return (
        df.select(F.posexplode(values).alias("_place", "_value"), "*")
        .filter(is_valid)
        .groupBy("_place", F.col("_value").alias("value"))
        .agg(*(aggs or [F.count("*").alias("copies")]))
        .withColumn("column_name", F.get(F.lit(list(columns)), "_place").cast("string"))
        .drop("_place")
    )


def with_rank_ranges(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each value's rank range `first`..`last` and the group size `n` to staged value counts."""
    ranked_df = accumulate(
        counts_df,
        Slices.plan(counts_df, by, ["value"]),
        sums={"last": "copies"},
        totals={"n": "copies"},
    )
    return ranked_df.withColumn("first", F.col("last") - F.col("copies") + 1)


def value_at_rank(rank: Column, value: ColumnOrName = "value") -> Column:
    """Return an aggregate that selects the value at a 1-based `rank` from the output of `with_rank_ranges`."""
    return F.max(F.when(rank.between(F.col("first"), F.col("last")), as_column(value)))


def quantile_rank(numerator: int, denominator: int) -> Column:
    """Return the lowest rank with at least `numerator / denominator` of the `n` values at or below it."""
    return integer_divide(F.col("n") * numerator + (denominator - 1), denominator)


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column's finite values, omitting columns that have none.

    A sketch first provides bounds guaranteed to contain the median. Clamping to them preserves the median and lets
    partial aggregation collapse all but the few values between the bounds before the shuffle.
    """
    margin = 2 / _BRACKET_ACCURACY
    brackets = approx_quantiles(
        df, [], columns, [0.5 - margin, 0.5 + margin], _BRACKET_ACCURACY
    ).collect()
    clamped = {
        name: F.when(is_finite(quoted(name)), clamp(quoted(name), *bounds))
        for name, n, bounds in brackets
        if n
    }
    lower_median_rank = quantile_rank(1, 2)
    upper_median_rank = F.col("n") + 1 - lower_median_rank
    medians_df = (
        with_rank_ranges(
            stage(value_counts(df.withColumns(clamped), columns)), ["column_name"]
        )
        .groupBy("column_name")
        .agg(
            value_at_rank(lower_median_rank) / 2 + value_at_rank(upper_median_rank) / 2
        )
    )
    return dict(medians_df.collect())


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return the values at ranks ceil(k * n / `num_bins`), 0 < k < `num_bins`, among each column's n finite values.

    Columns without finite values are omitted. A sketch first provides intervals guaranteed to contain the quantiles.
    Values outside every interval are clamped to an adjacent bound, which preserves the quantiles and lets partial
    aggregation collapse all but a few values before the shuffle.
    """
    margin = 2 / _BRACKET_ACCURACY
    steps = range(1, num_bins)
    probabilities = [k / num_bins + sign * margin for k in steps for sign in (-1, 1)]
    sketches = approx_quantiles(
        df, [], columns, probabilities, _BRACKET_ACCURACY
    ).collect()
    all_bounds = numeric_array_lit(
        bound
        for sketch in sketches
        for bound in sketch.quantiles or [0.0] * len(probabilities)
    )
    bounds = [
        F.get(all_bounds, F.col("place") * len(probabilities) + i)
        for i in range(len(probabilities))
    ]
    value = F.col("value")
    clamped = F.greatest(
        bounds[0],
        *(
            F.when(value >= low, F.least(value, high))
            for low, high in batched(bounds, 2)
        ),
    )
    counts_df = (
        df.select(F.posexplode(double_array(columns)).alias("place", "value"))
        .filter(is_finite(value))
        .groupBy("place", clamped.alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    quantile_values = F.array(
        *(value_at_rank(quantile_rank(k, num_bins)) for k in steps)
    )
    quantiles_df = (
        with_rank_ranges(stage(counts_df), ["place"])
        .groupBy("place")
        .agg(quantile_values)
    )
    return {columns[index]: values for index, values in quantiles_df.collect()}


def fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Impute null and NaN from the per-column `fill_values`, and count each row's imputed values in `n_filled`."""
    n_filled = sum(is_missing(quoted(name)).cast("int") for name in fill_values)
    return df.withColumn("n_filled", n_filled).fillna(
        {quoted(name): value for name, value in fill_values.items()}
    )


def approx_quantiles(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Compute the finite value count `n` and `quantiles` per group and column, with rank error at most n / accuracy.

    All columns are sketched in a single pass, and only the sketches are shuffled.
    """
    probabilities_lit = double_array_lit(probabilities)

    def build_profile_aggs(values: Column) -> dict[str, Column]:
        return {
            "n": F.count(values),
            "quantiles": F.percentile_approx(values, probabilities_lit, accuracy),
        }

    profiles = struct_array(
        "column_name",
        {name: build_profile_aggs(finite(quoted(name))) for name in columns},
    )
    return (
        df.groupBy(*by)
        .agg(profiles.alias("profiles"))
        .select("*", F.inline("profiles"))
        .drop("profiles")
    )


def midpoint_probabilities(num_points: int) -> list[float]:
    """Return probabilities whose equally weighted quantiles approximate a CDF to within 1 / (2 * num_points)."""
    return [(i + 0.5) / num_points for i in range(num_points)]


def build_percentile_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate the `value` at each `percentile` 1..99 for every feature that has finite values."""
    probabilities = [percentile / 100 for percentile in range(1, 100)]
    return (
        approx_quantiles(df, [], features, probabilities, _PROFILE_ACCURACY)
        .select("*", F.posexplode("quantiles").alias("place", "value"))
        .selectExpr(
            "column_name AS feature",
            "place + 1 AS percentile",
            "n AS n_values",
            "value",
        )
    )
