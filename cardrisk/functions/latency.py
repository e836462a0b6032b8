"""Latency histogram for the scoring service. Counts are additive across partitions, minutes and micro-batches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrisk.functions.numbers import or_zero

# Inclusive upper bounds of the buckets, in milliseconds. A final +Inf bucket covers all larger values.
BOUNDS_MS = (5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000)

# Maps each bucket label to the column holding its cumulative count.
BUCKET_COLUMNS = {
    **{str(bound): f"le_{bound}" for bound in BOUNDS_MS},
    "+Inf": "latency_count",
}


def bucket_counts() -> dict[str, Column]:
    """Return the `BUCKET_COLUMNS` aggregates over `latency_ms`, keyed by column name."""
    latency = F.col("latency_ms")
    return {
        **{f"le_{bound}": F.count_if(latency <= bound) for bound in BOUNDS_MS},
        "latency_count": F.count(latency),
    }


def latency_sum_seconds() -> Column:
    """Return an aggregate for the sum of `latency_ms` in seconds, or 0 if there are no latencies."""
    return or_zero(F.sum("latency_ms")) / 1000


def bucket_quantile(quantile: float) -> Column:
    """Estimate a quantile from `BUCKET_COLUMNS` by interpolating within the first bucket that reaches its rank.

    The estimate is capped at the last finite bound, and is null if there are no latencies.
    """
    total = F.col("latency_count")
    rank = total * float(quantile)
    estimate = F.when(total == 0, None)
    low, prev_count = 0, F.lit(0)
    for high in BOUNDS_MS:
        cum_count = F.col(f"le_{high}")
        estimate = estimate.when(
            cum_count >= rank,
            low + (high - low) * (rank - prev_count) / (cum_count - prev_count),
        )
        low, prev_count = high, cum_count
    return estimate.otherwise(float(BOUNDS_MS[-1]))
