"""Velocity features: a card's recent spending rate, and each amount relative to the card's average.

A payment's window of length w contains the card's payments with a timestamp in (ts - w, ts], including the payment
itself. Other payments at the same timestamp are included only if they have a lower id.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.columns import alias_columns, quoted
from cardrisk.functions.numbers import is_true, or_zero, safe_divide
from cardrisk.operators.money import Ledger
from cardrisk.operators.ordering import accumulate
from cardrisk.operators.slicing import Slices
from cardrisk.operators.trailing import (
    HOUR_TOTAL_COLUMN,
    PREVIOUS_TIME_COLUMN,
    total_column_names,
    with_trailing_totals,
    window_count,
    window_sum,
)
from cardrisk.runtime import stage

# Feature window lengths, the cap on time between payments, and an epsilon to avoid dividing by a zero weekly mean.
WINDOW_HOURS = (1, 24, 168)
MAX_GAP_SECONDS = 999_999
MEAN_EPSILON = 1e-6

# The gap cap exceeds the longest window, so it bounds the lookback of every feature.
MAX_LOOKBACK_MICROS = MAX_GAP_SECONDS * clock.SECOND

# Block id that `velocity_on_arrival` uses for payments that arrived in event-time order.
_ON_TIME_BLOCK = 0


@dataclass(frozen=True)
class GapRule:
    """The default gap for a card's first payment and the cap on gaps between payments, both in seconds."""

    first: float
    cap: float


TRAINING_GAP_RULE = GapRule(first=float(MAX_GAP_SECONDS), cap=float(MAX_GAP_SECONDS))
MONITORING_GAP_RULE = GapRule(first=0.0, cap=math.inf)


def with_velocity(payments: DataFrame, gaps: GapRule = TRAINING_GAP_RULE) -> DataFrame:
    """Add the velocity fields to rows with `id`, `ts`, `card_id` and `amount`."""
    ledger = Ledger.of(payments, "amount")
    return _fields(
        with_trailing_totals(
            payments.withColumns(_payment_event_columns()),
            ["card_id"],
            WINDOW_HOURS,
            ledger,
        ),
        ledger,
        gaps,
    )


def with_rolling_features(
    payments: DataFrame, window_hours: Sequence[int]
) -> DataFrame:
    """Add `tx_count_<n>h`, `amount_sum_<n>h` and `amount_avg_<n>h` for each n-hour window, for feature experiments."""
    ledger = Ledger.of(payments, "amount")
    feature_columns = {}
    for hours in window_hours:
        count = window_count(hours)
        amount_sum = window_sum(ledger, hours)
        feature_columns |= {
            f"tx_count_{hours}h": count,
            f"amount_sum_{hours}h": amount_sum,
            f"amount_avg_{hours}h": amount_sum / count,
        }
    totals_df = with_trailing_totals(
        payments.withColumns(_payment_event_columns()),
        ["card_id"],
        window_hours,
        ledger,
    )
    return totals_df.select(
        *map(quoted, payments.columns), *alias_columns(feature_columns)
    )


def with_velocity_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Set each request's velocity fields as if it were an additional payment on its card in `history`.

    A request is ordered after all payments at or before its timestamp. Requests do not affect each other, and a null
    card has no history. Requests and payments are unioned and windowed together to avoid a join.
    """
    start, end = requests.agg(
        or_zero(clock.micros(F.min("ts"))), or_zero(clock.micros(F.max("ts")))
    ).first()
    lookback_df = history.filter(
        F.col("ts").between(
            clock.from_micros(start - MAX_LOOKBACK_MICROS), clock.from_micros(end)
        )
    )

    def build_sort_columns(source_rank: int, id_column: str) -> dict[str, Column]:
        tie_breaker = F.struct(
            F.lit(source_rank).alias("turn"), F.col(id_column).alias("id")
        )
        return {"_micros": clock.micros("ts"), "_tie": tie_breaker}

    payment_events = lookback_df.select(
        "card_id",
        *alias_columns(build_sort_columns(0, "id")),
        F.col("amount").alias("_paid"),
    )
    events = requests.withColumns(build_sort_columns(1, "request_id")).unionByName(
        payment_events, allowMissingColumns=True
    )
    ledger = Ledger.of(events, "_paid")
    totals_df = with_trailing_totals(events, ["card_id"], WINDOW_HOURS, ledger).filter(
        F.col("_tie.turn") == 1
    )
    return _fields(totals_df, ledger, TRAINING_GAP_RULE, add_own_amount=True)


def velocity_on_arrival(
    payments: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Add point-in-time velocity fields as of each payment's arrival, using only `history` and lower ids.

    A payment is late if one with a later timestamp has already arrived for the same card. The rest arrive in event-time
    order, so ordinary windows count them correctly. Late payments are assigned to Fenwick tree blocks, so that those
    visible to any payment form a few complete blocks. Trailing totals are computed per block, then summed over the
    blocks that each payment queries. This takes O(n log(late payments)) work and avoids a self-join.
    """
    event_columns = ["card_id", *alias_columns(_payment_event_columns())]
    events = _explode_fenwick_blocks(
        _with_late_arrival_counts(payments.select(*event_columns))
    )
    if history is not None:
        hour_total_columns = (
            [HOUR_TOTAL_COLUMN] if HOUR_TOTAL_COLUMN in history.columns else []
        )
        history_events = history.select(
            *event_columns,
            *hour_total_columns,
            F.lit(_ON_TIME_BLOCK).alias("block"),
            F.lit(False).alias("asks"),
        )
        events = events.unionByName(history_events, allowMissingColumns=True)
    events = stage(events)
    ledger = Ledger.of(events, "_paid")
    sum_exprs = [
        F.sum(name).alias(name) for name in total_column_names(ledger, WINDOW_HOURS)
    ]
    totals_df = (
        with_trailing_totals(events, ["card_id", "block"], WINDOW_HOURS, ledger)
        .filter("asks")
        .groupBy(F.col("_tie").alias("id"), "_micros")
        .agg(*sum_exprs, F.max(PREVIOUS_TIME_COLUMN).alias(PREVIOUS_TIME_COLUMN))
    )
    return _fields(payments.join(totals_df, "id"), ledger, TRAINING_GAP_RULE)


def _payment_event_columns() -> dict[str, Column]:
    """Map payment columns to the event columns that `with_trailing_totals` requires."""
    return {
        "_micros": clock.micros("ts"),
        "_tie": F.col("id"),
        "_paid": F.col("amount"),
    }


def _with_late_arrival_counts(events: DataFrame) -> DataFrame:
    """Add `is_late` and the card's running (`late_so_far`) and total (`late_total`) counts of late payments.

    Also adds `newest_late`, the maximum timestamp of the late payments that arrived earlier.
    """
    arrival_slices = Slices.plan(events, ["card_id"], ["_tie"])
    max_time_df = accumulate(events, arrival_slices, earlier_max={"newest": "_micros"})
    flagged_df = stage(
        max_time_df.withColumn(
            "is_late", is_true(F.col("_micros") < F.col("newest"))
        ).drop("newest")
    )
    late_indicator = F.col("is_late").cast("long")
    newest_late = {"newest_late": F.when(F.col("is_late"), F.col("_micros"))}
    return accumulate(
        flagged_df,
        arrival_slices,
        {"late_so_far": late_indicator},
        {"late_total": late_indicator},
        newest_late,
    )


def _explode_fenwick_blocks(arrivals: DataFrame) -> DataFrame:
    """Explode each payment into one event per `block` that it updates (`_paid` is set) or queries (`asks` is true).

    The blocks are Fenwick tree nodes. Block n ends at a card's nth late payment, and its length is the lowest set bit
    of n. For example, the first 13 = 0b1101 late payments are covered by blocks 8 (1..8), 12 (9..12) and 13. A payment
    with no late payments in its lookback period queries only the on-time block.
    """
    late_count = F.col("late_so_far")
    late_total = F.col("late_total")
    block_lengths = F.transform(
        F.sequence(F.lit(0), F.length(F.bin(late_total)) - 1),
        lambda bit: (2**bit).cast("long"),
    )
    prefix_blocks = F.transform(
        F.filter(block_lengths, lambda length: late_count.bitwiseAND(length) != 0),
        lambda length: clock.floor_to(late_count, length),
    )
    containing_blocks = F.transform(
        F.filter(
            block_lengths, lambda length: (late_count - 1).bitwiseAND(length) == 0
        ),
        lambda length: clock.floor_to(late_count - 1, length) + length,
    )
    update_blocks = F.when(
        F.col("is_late"), F.filter(containing_blocks, lambda end: end <= late_total)
    ).otherwise(F.lit([_ON_TIME_BLOCK]))
    needs_late_blocks = F.col("is_late") | (
        F.col("newest_late") >= F.col("_micros") - MAX_LOOKBACK_MICROS
    )
    query_blocks = F.when(
        needs_late_blocks, F.array_prepend(prefix_blocks, _ON_TIME_BLOCK)
    ).otherwise(F.lit([_ON_TIME_BLOCK]))
    block = F.col("block")
    return (
        arrivals.withColumns({"asks_about": query_blocks, "filed_in": update_blocks})
        .withColumn("block", F.explode(F.array_union("asks_about", "filed_in")))
        .select(
            "card_id",
            "_micros",
            "_tie",
            F.when(F.array_contains("filed_in", block), F.col("_paid")).alias("_paid"),
            block,
            F.array_contains("asks_about", block).alias("asks"),
        )
    )


def _fields(
    totals_df: DataFrame, ledger: Ledger, gaps: GapRule, add_own_amount: bool = False
) -> DataFrame:
    """Derive the velocity fields from window totals. Set `add_own_amount` if the totals exclude the current row."""
    counts = {hours: window_count(hours) for hours in WINDOW_HOURS}
    amount_sums = {hours: window_sum(ledger, hours) for hours in WINDOW_HOURS}
    if add_own_amount:
        counts = {hours: count + 1 for hours, count in counts.items()}
        amount_sums = {
            hours: amount_sum + F.col("amount")
            for hours, amount_sum in amount_sums.items()
        }
    gap_seconds = (F.col("_micros") - F.col(PREVIOUS_TIME_COLUMN)) / clock.SECOND
    weekly_mean = F.try_divide(amount_sums[168], counts[168])
    velocity_columns = {
        "time_since_prev_tx": F.when(gap_seconds.isNull(), gaps.first).otherwise(
            F.least(gap_seconds, F.lit(gaps.cap))
        ),
        "tx_count_1h": counts[1],
        "tx_count_24h": counts[24],
        "amount_sum_1h": amount_sums[1],
        "amount_sum_24h": amount_sums[24],
        "amount_avg_7d": weekly_mean,
        "amount_vs_avg_7d": safe_divide("amount", weekly_mean + MEAN_EPSILON),
    }
    return totals_df.withColumns(velocity_columns).drop(
        "_micros",
        "_tie",
        "_paid",
        PREVIOUS_TIME_COLUMN,
        *total_column_names(ledger, WINDOW_HOURS),
    )
