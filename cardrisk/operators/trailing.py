"""Counts and sums over trailing time windows, computed in one shuffle and linear time regardless of card skew.

The total over (t - w, t] is the running total at the row minus the running total at t - w. Both are expanding frames,
which Spark evaluates incrementally; a sliding frame would be recomputed for every row.

A skewed card is split into slices by the time offset *within the hour*. Windows are whole hours, so t and t - w fall
in the same slice, which therefore contains both partial boundaries of a row's window. Other slices contribute only
complete (hour, slice) cells. This is the two-hour window of a payment `*` in the second of three slices:

              slice 0   slice 1   slice 2
    09:00               |     ----|#########|
    10:00     |#########|---------|#########|       - rows in the payment's own slice
    11:00     |#########|----*    |                 # cells from other slices

Cell totals are pre-aggregated and added to the shuffle as one extra row per cell. Payments are never replicated, and
those with the same timestamp are distributed across slices by id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.columns import quoted
from cardrisk.functions.numbers import or_zero
from cardrisk.operators.money import Ledger
from cardrisk.operators.ordering import PRECEDING_FRAME, CUMULATIVE_FRAME, accumulate
from cardrisk.operators.slicing import SLICE_COLUMN, Slices
from cardrisk.runtime import stage

PREVIOUS_TIME_COLUMN = "_previous"

# Struct column of a pre-aggregated event: the summed `Ledger` parts of all of a group's payments in one hour.
HOUR_TOTAL_COLUMN = "_hour_total"


def total_column_names(ledger: Ledger, window_hours: Sequence[int]) -> list[str]:
    """Return the total columns that `with_trailing_totals` adds. They are additive over disjoint sets of payments."""
    return [f"{part}_{hours}" for hours in window_hours for part in ledger.names]


def window_count(hours: int) -> Column:
    """Return a window's payment count as a double, read from its total columns."""
    return F.col(f"_count_{hours}").cast("double")


def window_sum(ledger: Ledger, hours: int) -> Column:
    """Return a window's sum of amounts, computed from its total columns."""
    return ledger.total(lambda part: F.col(f"{part}_{hours}"))


def with_trailing_totals(
    events: DataFrame,
    group_columns: Sequence[str],
    window_hours: Sequence[int],
    ledger: Ledger,
) -> DataFrame:
    """Add the total columns for each window and `PREVIOUS_TIME_COLUMN`, the time of the group's previous payment.

    A window includes the event itself. Other events at the same timestamp are included only if their tie-breaker is
    lower.

    Args:
        events: Rows with a timestamp `_micros`, a tie-breaker `_tie` and an amount `_paid`. An event with a null amount
            receives totals but does not contribute to them, unless it has an `HOUR_TOTAL_COLUMN` value and the
            timestamp of the hour's last payment. Such a pre-aggregated event is valid for any window that neither
            starts nor ends in that hour.
        group_columns: The grouping columns, usually the card id.
        window_hours: The window lengths in hours.
        ledger: The result of `Ledger.of` for the events.
    """
    slices = Slices.plan(
        events,
        group_columns,
        [F.pmod("_micros", F.lit(clock.HOUR)), "_micros", "_tie"],
        ledger.rows,
    )
    ordered_window = slices.window.orderBy("_micros", "_tie")
    cumulative_window = ordered_window.rowsBetween(*CUMULATIVE_FRAME)
    running_columns = _running_totals(ledger, cumulative_window) | {
        PREVIOUS_TIME_COLUMN: F.max("_paid_at").over(
            ordered_window.rowsBetween(*PRECEDING_FRAME)
        )
    }
    total_names = total_column_names(ledger, window_hours)
    sliced_df = slices.assign(events)
    if slices.cuts:
        sliced_df = sliced_df.unionByName(
            _cross_lane_totals(events, slices, window_hours, ledger),
            allowMissingColumns=True,
        )
        running_columns["_others"] = F.last("_cell", ignorenulls=True).over(
            cumulative_window
        )

    cumulative_df = _split_amounts(slices.shuffle(sliced_df), ledger).withColumns(
        running_columns
    )
    totals_df = _subtract_expired(
        cumulative_df, slices.window.orderBy("_micros"), window_hours, ledger
    )
    if slices.cuts:
        totals_df = totals_df.filter(F.isnull("_cell")).withColumns(
            {name: F.col(name) + or_zero(f"_others.{name}") for name in total_names}
            | {
                PREVIOUS_TIME_COLUMN: F.greatest(
                    PREVIOUS_TIME_COLUMN, f"_others.{PREVIOUS_TIME_COLUMN}"
                )
            }
        )
    return totals_df.select(
        *map(quoted, events.columns), *total_names, PREVIOUS_TIME_COLUMN
    )


def _split_amounts(events: DataFrame, ledger: Ledger) -> DataFrame:
    """Add the ledger's part columns, and set `_paid_at` for payments and pre-aggregated hourly totals."""
    parts = ledger.split(F.col("_paid"))
    if HOUR_TOTAL_COLUMN in events.columns:
        parts |= {
            name: F.coalesce(F.col(HOUR_TOTAL_COLUMN)[name], parts[name])
            for name in Ledger().names
        }
    return events.withColumns(parts).withColumn(
        "_paid_at", F.when(F.col("_count") > 0, F.col("_micros"))
    )


def _running_totals(ledger: Ledger, cumulative_window: WindowSpec) -> dict[str, Column]:
    return {
        f"{part}_so_far": F.sum(part).over(cumulative_window) for part in ledger.names
    }


def _subtract_expired(
    cumulative_df: DataFrame,
    time_window: WindowSpec,
    window_hours: Sequence[int],
    ledger: Ledger,
) -> DataFrame:
    """Convert running totals to trailing totals by subtracting everything that precedes each window."""
    expired_totals, window_totals = {}, {}
    for hours in window_hours:
        expired_window = time_window.rangeBetween(
            Window.unboundedPreceding, -hours * clock.HOUR
        )
        for part, name in zip(ledger.names, total_column_names(ledger, [hours])):
            expired_totals[name] = F.sum(part).over(expired_window)
            window_totals[name] = F.col(f"{part}_so_far") - or_zero(name)
    return cumulative_df.withColumns(expired_totals).withColumns(window_totals)


def _cross_lane_totals(
    events: DataFrame, slices: Slices, window_hours: Sequence[int], ledger: Ledger
) -> DataFrame:
    """Return one row per non-empty cell of a split group, with the totals contributed by the other slices.

    Each row sorts before its cell's events. Its totals are the window over all of the group's cells minus the window
    over its own slice (`_lane`). Both are running sums of `_compute_cell_deltas`, so a group with many cells can be
    sliced again and no single task has to hold them all.
    """
    total_names = total_column_names(ledger, window_hours)
    deltas_df = stage(_compute_cell_deltas(events, slices, window_hours, ledger))
    # Slices are in time order within an hour, so this key orders all cells of a group chronologically.
    time_slices = Slices.plan(deltas_df, slices.by, ["_micros", "_lane"])
    running_sums = {f"_all{name}": name for name in total_names}
    group_totals_df = accumulate(
        deltas_df,
        time_slices,
        running_sums,
        earlier_max={PREVIOUS_TIME_COLUMN: "_paid_at"},
    )
    slice_window = (
        Window.partitionBy(*slices.by, "_lane")
        .orderBy("_micros")
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    other_slice_totals = [
        (F.col(f"_all{name}") - F.sum(name).over(slice_window)).alias(name)
        for name in total_names
    ]
    return (
        group_totals_df.withColumn(
            "_cell", F.struct(*other_slice_totals, PREVIOUS_TIME_COLUMN)
        )
        .filter("_is_occupied")
        .select(*slices.by, F.col("_lane").alias(SLICE_COLUMN), "_micros", "_cell")
    )


def _compute_cell_deltas(
    events: DataFrame, slices: Slices, window_hours: Sequence[int], ledger: Ledger
) -> DataFrame:
    """Compute the change in each total column per split group, slice (`_lane`) and hour (starting at `_micros`).

    A cell is added to every window in its own hour and subtracted when its age reaches the window length.
    """
    age = F.col("_age")
    signs = [
        F.when(age == 0, 1).when(age == hours, -1).otherwise(0)
        for hours in window_hours
    ]
    deltas = (F.sum(sign * F.col(part)) for sign in signs for part in ledger.names)
    return (
        _split_amounts(slices.cut_groups(events), ledger)
        .groupBy(
            *slices.by,
            F.col(SLICE_COLUMN).alias("_lane"),
            clock.floor_to("_micros", clock.HOUR).alias("_hour"),
        )
        .agg(
            *(F.sum(part).alias(part) for part in ledger.names),
            F.max("_paid_at").alias("_paid_at"),
        )
        .withColumn("_age", F.explode(F.lit(sorted({0, *window_hours}))))
        .groupBy(
            *slices.by, "_lane", (F.col("_hour") + age * clock.HOUR).alias("_micros")
        )
        .agg(
            *(
                delta.alias(name)
                for name, delta in zip(total_column_names(ledger, window_hours), deltas)
            ),
            F.max(F.when(age == 0, F.col("_paid_at"))).alias("_paid_at"),
            F.bool_or(age == 0).alias("_is_occupied"),
        )
    )
