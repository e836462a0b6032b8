"""Running totals, row numbers and cutoffs that scale to groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.columns import ColumnOrName, as_column
from cardrisk.functions.numbers import or_zero
from cardrisk.operators.slicing import SLICE_COLUMN, Slices, choose_slice_count

# Window frames for `rowsBetween`.
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def accumulate(
    df: DataFrame,
    slices: Slices,
    sums: Mapping[str, ColumnOrName] | None = None,
    totals: Mapping[str, ColumnOrName] | None = None,
    earlier_max: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add window aggregates using the grouping and order of `slices`, spreading large groups across tasks.

    Rows are shuffled once. Contributions from other slices are aggregated in a second scan, so `df` should be cheap to
    read. That aggregate has at most two rows per slice, which bounds the broadcast size.

    Args:
        df: Input rows. The sort key must be unique within each group.
        slices: The grouping columns, sort order and slice boundaries.
        sums: Output columns for the running sum of a non-null value, including the current row.
        totals: Output columns for the group total of a non-null value.
        earlier_max: Output columns for the maximum of a value over the preceding rows.
    """
    sums, totals, earlier_max = sums or {}, totals or {}, earlier_max or {}
    slice_window = slices.window.orderBy(*slices.order)
    partial_df = slices.shuffle(slices.assign(df)).withColumns(
        {
            name: F.sum(value).over(slice_window.rowsBetween(*CUMULATIVE_FRAME))
            for name, value in sums.items()
        }
        | {
            name: F.sum(value).over(slice_window.rowsBetween(*UNBOUNDED_FRAME))
            for name, value in totals.items()
        }
        | {
            name: F.max(value).over(slice_window.rowsBetween(*PRECEDING_FRAME))
            for name, value in earlier_max.items()
        }
    )
    if not slices.cuts:
        return partial_df.drop(SLICE_COLUMN)

    # Wrapping the key in a struct makes the join null-safe. Without `by`, all slices belong to the same group.
    group_key = F.struct(*slices.by) if slices.by else F.col(SLICE_COLUMN) >= 0
    slice_aggs_df = (
        slices.cut_groups(df)
        .groupBy(SLICE_COLUMN, group_key.alias("_group"))
        .agg(
            *(F.sum(value).alias(name) for name, value in {**sums, **totals}.items()),
            *(F.max(value).alias(name) for name, value in earlier_max.items()),
        )
    )
    group_window = Window.partitionBy("_group").orderBy(SLICE_COLUMN)
    carryover_df = slice_aggs_df.select(
        SLICE_COLUMN,
        "_group",
        *(
            F.sum(name)
            .over(group_window.rowsBetween(*PRECEDING_FRAME))
            .alias(f"_carried_{name}")
            for name in sums
        ),
        *(
            F.sum(name)
            .over(group_window.rowsBetween(*UNBOUNDED_FRAME))
            .alias(f"_carried_{name}")
            for name in totals
        ),
        *(
            F.max(name)
            .over(group_window.rowsBetween(*PRECEDING_FRAME))
            .alias(f"_carried_{name}")
            for name in earlier_max
        ),
    )
    return (
        partial_df.withColumn("_group", group_key)
        .join(F.broadcast(carryover_df), [SLICE_COLUMN, "_group"], "left")
        .withColumns(
            {name: F.col(name) + or_zero(f"_carried_{name}") for name in sums}
            | {name: F.coalesce(f"_carried_{name}", name) for name in totals}
            | {name: F.greatest(name, f"_carried_{name}") for name in earlier_max}
        )
        .drop(*carryover_df.columns)
    )


def with_global_row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Number all rows 1..N by the unique, ascending `order`. Partition i holds lower numbers than partition i + 1."""
    return accumulate(
        df, Slices.plan(df, (), order, row_count), sums={output_col: F.lit(1)}
    )


def with_payment_position(
    payments: DataFrame, output_col: str, by_card: bool = False
) -> DataFrame:
    """Add each payment's global row number, ordered by time or by card and then time. Ties are broken by id."""
    time_order = [clock.micros("ts"), "id"]
    return with_global_row_number(
        payments, ["card_id", *time_order] if by_card else time_order, output_col
    )


def get_key_at_position(
    df: DataFrame, order: Sequence[ColumnOrName], position: int, row_count: int
) -> tuple:
    """Return the sort key at the 1-based `position` when the `row_count` rows of `df` are sorted by `order`."""
    keys_df = df.select(
        *(as_column(column).alias(f"k{i}") for i, column in enumerate(order))
    )
    if choose_slice_count(df.sparkSession, row_count) == 1:
        return tuple(keys_df.orderBy(*keys_df.columns).offset(position - 1).first())
    (row,) = (
        with_global_row_number(keys_df, keys_df.columns, "_place", row_count)
        .filter(F.col("_place") == position)
        .collect()
    )
    return tuple(row[name] for name in keys_df.columns)


def lowest_keys_predicate(
    df: DataFrame, key: str, limit_fn: Callable[[int], int]
) -> Column:
    """Return a predicate for the lowest `limit_fn(n)` of the n unique values in the integer column `key`."""
    row_count = df.count()
    limit = limit_fn(row_count)
    if not limit:
        return F.lit(False)
    (max_key,) = get_key_at_position(df, [key], limit, row_count)
    return F.col(key) <= max_key


def build_key_range_predicates(
    df: DataFrame, key: str, num_ranges: int
) -> list[Column]:
    """Build predicates that split a table into two or more consecutive `key` ranges of roughly equal size."""
    (boundaries,) = df.agg(
        F.percentile_approx(key, [i / num_ranges for i in range(1, num_ranges)], 1000)
    ).first()
    within_bound = [
        F.col(key) <= boundary for boundary in boundaries or [0] * (num_ranges - 1)
    ]
    return [
        within_bound[0],
        *(~previous & current for previous, current in pairwise(within_bound)),
        ~within_bound[-1],
    ]


@dataclass(frozen=True)
class TimeCutoff:
    """The boundary in (ts, id) order at which the newest rows of a table begin.

    Spark cannot push `timestamp_ntz` filters down to Parquet, so the predicates also include the lower bound on `id`
    that they imply for this table. When ids follow arrival order, this prunes nearly all older row groups.

    Attributes:
        newer_rows: The number of rows at or after the cutoff.
        micros: The timestamp of the first such row, in microseconds.
        id: The id of the first such row.
        hours: The `start` and `least_id` of every hour in which the table has rows.
    """

    newer_rows: int
    micros: int = 0
    id: int = 0
    hours: Sequence[Row] = ()

    @property
    def is_newer(self) -> Column:
        """A predicate for rows at or after the cutoff."""
        return self.reaching_back(0) & (
            (F.col("ts") > clock.from_micros(self.micros)) | (F.col("id") >= self.id)
        )

    def reaching_back(self, lookback_micros: int) -> Column:
        """Return a predicate for rows at or after the cutoff time minus `lookback_micros`."""
        if not self.newer_rows:
            return F.lit(False)
        start_micros = self.micros - lookback_micros
        min_id = min(
            hour.least_id
            for hour in self.hours
            if hour.start + clock.HOUR > start_micros
        )
        return (F.col("id") >= min_id) & (
            F.col("ts") >= clock.from_micros(start_micros)
        )


def find_time_cutoff(df: DataFrame, newer_count_fn: Callable[[int], int]) -> TimeCutoff:
    """Find the cutoff at which the newest `newer_count_fn(n)` of the n rows begin.

    Hourly counts, whose size depends on the time span rather than the row count, locate the cutoff hour; only that hour
    is sorted. `orderBy().limit(k)` would instead send k rows from every input split to a single task.
    """
    keys_df = df.select(clock.micros("ts").alias("micros"), "id")
    hour_start = clock.floor_to("micros", clock.HOUR)
    hourly_stats = sorted(
        keys_df.groupBy(hour_start.alias("start"))
        .agg(
            F.count("*").alias("rows"),
            F.min("id").alias("least_id"),
            F.max("id").alias("greatest_id"),
        )
        .collect()
    )
    row_count = sum(hour.rows for hour in hourly_stats)
    newer_count = min(row_count, newer_count_fn(row_count))
    offset = row_count - newer_count
    for hour in hourly_stats:
        if offset < hour.rows:
            hour_df = keys_df.filter(
                F.col("id").between(hour.least_id, hour.greatest_id)
                & (hour_start == hour.start)
            )
            return TimeCutoff(
                newer_count,
                *get_key_at_position(hour_df, ["micros", "id"], offset + 1, hour.rows),
                hourly_stats,
            )
        offset -= hour.rows
    return TimeCutoff(0)
