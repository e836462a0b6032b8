"""Decision log analyses that cannot be derived from the service's own counters and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.latency import BOUNDS_MS, bucket_quantile
from cardrisk.functions.numbers import or_zero
from cardrisk.operators.joins import join_lookup_table
from cardrisk.operators.metrics import (
    LOOKBACK_MINUTES,
    explode_to_ticks,
    eval_ts,
    rate_per_second,
)
from cardrisk.operators.quantiles import quantile_rank, with_rank_ranges, value_at_rank
from cardrisk.runtime import stage

# Approximate latency percentiles have a relative rank error of at most 1 / 4,000.
_LATENCY_ACCURACY = 4_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_daily_totals(decisions: DataFrame) -> DataFrame:
    """Compute control totals per day and outcome, for reconciling two copies of a log."""
    return decisions.groupBy(clock.day("ts").alias("day"), "is_fraud").agg(
        F.count("*").alias("n_decisions"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        or_zero(F.sum("amount")).alias("amount_sum"),
    )


def compare_p95_latency(
    decisions: DataFrame, range_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Return the histogram-estimated and exact p95 latency for each tick."""
    latency = F.col("value")
    frequency = F.col("copies")
    counts = stage(
        explode_to_ticks(decisions.filter(F.isnotnull("latency_ms")), range_minutes)
        .groupBy("tick", F.col("latency_ms").alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    return (
        with_rank_ranges(counts, ["tick"])
        .groupBy("tick")
        .agg(
            *(
                F.sum(F.when(latency <= bound, frequency).otherwise(0)).alias(
                    f"le_{bound}"
                )
                for bound in BOUNDS_MS
            ),
            F.sum(frequency).alias("latency_count"),
            value_at_rank(quantile_rank(95, 100)).alias("p95_exact_ms"),
        )
        .select(
            eval_ts(),
            F.col("latency_count").alias("n_latencies"),
            bucket_quantile(0.95).alias("p95_bucket_ms"),
            "p95_exact_ms",
        )
    )


def approx_hourly_latency(
    decisions: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute the hourly latency count and approximate percentiles `p<n>_ms`, using a single mergeable sketch."""
    estimates = F.percentile_approx(
        "latency_ms",
        [percentile / 100 for percentile in percentiles],
        _LATENCY_ACCURACY,
    )
    return (
        decisions.filter(F.isnotnull("latency_ms"))
        .groupBy(clock.hour_start("ts").alias("hour_start"))
        .agg(
            F.count("*").alias("n_latencies"),
            *(estimates[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)),
        )
    )


def find_top_cards_at_peak(
    decisions: DataFrame, top_n: int = 10, range_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Return the `top_n` cards by fraud decisions at each day's peak fraud tick. Tied peaks resolve to the earliest."""
    tick = F.col("tick")
    n_flagged = F.col("n_flagged")
    flagged_by_tick = explode_to_ticks(
        decisions.filter("is_fraud").select("ts", "card_id"), range_minutes
    )
    daily_peaks = (
        flagged_by_tick.groupBy(tick)
        .agg(F.count("*").alias("frauds"))
        .groupBy(clock.floor_to(tick, clock.DAY))
        .agg(
            F.max_by(tick, F.struct("frauds", -tick)).alias("tick"),
            F.max("frauds").alias("at_peak"),
        )
        .select("tick", "at_peak")
    )
    return (
        join_lookup_table(
            flagged_by_tick.filter(F.isnotnull("card_id")), stage(daily_peaks), ["tick"]
        )
        .groupBy(tick, "at_peak", "card_id")
        .agg(F.count("*").alias("n_flagged"))
        # Spark pushes the rank limit below this window's shuffle, so each task sends only its top rows.
        .withColumn(
            "card_rank",
            F.row_number().over(
                Window.partitionBy(tick).orderBy(n_flagged.desc(), "card_id")
            ),
        )
        .filter(F.col("card_rank") <= top_n)
        .select(
            clock.from_micros(tick).alias("peak_ts"),
            "card_rank",
            "card_id",
            n_flagged,
            (n_flagged / F.col("at_peak")).alias("share"),
            rate_per_second("at_peak", range_minutes).alias("fraud_per_second"),
        )
    )


def approx_daily_distinct_cards(decisions: DataFrame) -> DataFrame:
    """Estimate distinct scored and flagged cards per day and, by merging daily HLL sketches, per trailing 7 days."""
    # Hash the card id first, because the sketch ignores empty strings.
    card_hash = F.when(F.isnotnull("card_id"), F.xxhash64("card_id"))
    sketch_inputs = {
        "cards": card_hash,
        "flagged_cards": F.when(F.col("is_fraud"), card_hash),
    }
    sketches = [
        F.hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias(name)
        for name, column in sketch_inputs.items()
    ]
    event_date = F.col("seen_on")
    is_same_day = F.col("day") == event_date
    return (
        decisions.groupBy(clock.day("ts").alias("seen_on"))
        .agg(F.count("*").alias("rows"), *sketches)
        .withColumn("day", F.explode(F.sequence(event_date, F.date_add(event_date, 6))))
        .groupBy("day")
        .agg(
            F.sum(F.when(is_same_day, F.col("rows"))).alias("n_decisions"),
            *(
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(is_same_day, F.col(name)))
                ).alias(name)
                for name in sketch_inputs
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_7d")
                for name in sketch_inputs
            ),
        )
        .filter(F.isnotnull("n_decisions"))
    )
