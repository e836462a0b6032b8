"""Training splits and class weights. Randomness comes from seeded hashes, so row order and retries have no effect."""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.numbers import draw, or_zero
from cardrisk.operators.joins import join_lookup_table
from cardrisk.operators.ordering import (
    TimeCutoff,
    accumulate,
    find_time_cutoff,
    with_payment_position,
)
from cardrisk.operators.slicing import Slices
from cardrisk.runtime import stage

SEED = 42
TRAIN_FRACTION = Fraction(4, 5)

# Relative sizes of the random splits.
SPLIT_WEIGHTS = {"train": 8, "valid": 1, "test": 1}
# Limits expression size: each (stratum, split) pair adds one branch.
_MAX_SPANS = 32


def find_holdout_cutoff(
    df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> TimeCutoff:
    """Find where the holdout begins: after the oldest `train_fraction` of the rows by (ts, id), rounded down."""
    return find_time_cutoff(
        df, lambda row_count: row_count - math.floor(row_count * train_fraction)
    )


def split_by_time(
    df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split chronologically into training and holdout sets. Both are plain filters; the rows are not shuffled."""
    is_holdout = find_holdout_cutoff(df, train_fraction).is_newer
    return df.filter(~is_holdout), df.filter(is_holdout)


def with_time_split(
    df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Add each row's `time_position` and its `split`, 'train' or 'holdout'."""
    is_train = F.col("time_position") <= math.floor(df.count() * train_fraction)
    return with_payment_position(df, "time_position").withColumn(
        "split", F.when(is_train, "train").otherwise("holdout")
    )


def with_random_split(
    df: DataFrame,
    weights: Mapping[str, int] = SPLIT_WEIGHTS,
    stratify_by: str = "label",
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified random `split` that matches `weights` to within one row in every stratum."""
    total_weight = sum(weights.values())

    def choose_split(rank: Column, stratum_size: Column) -> Column:
        """Return the first split that ends at or after the row's midpoint, rank - 1/2, using integer arithmetic."""
        branches, cumulative_weight = [], 0
        for name, weight in weights.items():
            cumulative_weight += weight
            branches.append(
                F.when(
                    (2 * rank - 1) * total_weight
                    <= 2 * stratum_size * cumulative_weight,
                    name,
                )
            )
        return F.coalesce(*branches)

    return _deal(df, stratify_by, seed, "split", choose_split)


def with_random_split_by_cutoffs(
    df: DataFrame,
    weights: Mapping[str, int] = SPLIT_WEIGHTS,
    stratify_by: str = "label",
    seed: int = SEED,
) -> DataFrame:
    """Add the same `split` as `with_random_split`, optimised for wide rows that are read more than once.

    Only the keys are ranked. This gives each split's maximum hash, which the rows are compared to without a shuffle.
    If duplicate ids span a split boundary, or there are too many strata, the full rows are split and staged instead.
    """
    id_hash = draw(seed, "id")
    grouped_keys = with_random_split(
        df.select(stratify_by, "id"), weights, stratify_by, seed
    ).groupBy(stratify_by, "split")
    spans = (
        grouped_keys.agg(F.min(id_hash).alias("first"), F.max(id_hash).alias("last"))
        .limit(_MAX_SPANS + 1)
        .collect()
    )
    has_boundary_tie = any(
        left[0] == right[0] and left.last == right.first
        for left, right in permutations(spans, 2)
    )
    if has_boundary_tie or not 0 < len(spans) <= _MAX_SPANS:
        return stage(with_random_split(df, weights, stratify_by, seed))
    branches = (
        F.when(
            F.col(stratify_by).eqNullSafe(span[0]) & (id_hash <= span.last), span.split
        )
        for span in sorted(spans, key=lambda span: span.last)
    )
    return df.withColumn("split", F.coalesce(*branches))


def with_folds(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based `fold`, stratified by label. Within a label, fold sizes differ by at most one."""
    return _deal(
        df,
        "label",
        seed,
        "fold",
        lambda rank, _: ((rank - 1) % num_folds + 1).cast("int"),
    )


def _deal(
    df: DataFrame,
    stratify_by: str,
    seed: int,
    output_col: str,
    assign_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `output_col` as `assign_fn(rank, stratum_size)`, using each row's random 1-based rank within its stratum."""
    slices = Slices.plan(df, [stratify_by], [draw(seed, "id"), "id"])
    ranked_df = accumulate(
        df, slices, sums={"_place": F.lit(1)}, totals={"_size": F.lit(1)}
    )
    return ranked_df.withColumn(
        output_col, assign_fn(F.col("_place"), F.col("_size"))
    ).drop("_place", "_size")


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add a balanced class `weight`: every label has the same total weight, and all weights sum to the row count."""
    class_counts_df = df.groupBy("label").agg(F.count("*").alias("_class_rows"))
    row_count, num_classes = class_counts_df.agg(
        or_zero(F.sum("_class_rows")), F.count("*")
    ).first()
    joined_df = join_lookup_table(
        df, class_counts_df, ["label"], table_rows=num_classes
    )
    return joined_df.withColumn(
        "weight", row_count / (float(num_classes) * F.col("_class_rows"))
    ).drop("_class_rows")


def balanced_weight(is_fraud: Column, row_count: int, fraud_count: int) -> Column:
    """Return the class weight that gives fraudulent and legitimate rows the same total weight."""
    return row_count / (
        2.0 * F.when(is_fraud, fraud_count).otherwise(row_count - fraud_count)
    )
