"""Build the feature table, the drift job's window of latest payments, and per-card snapshots for callers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.numbers import nan_to_null, or_zero
from cardrisk.operators.ordering import TimeCutoff, find_time_cutoff
from cardrisk.operators.quantiles import exact_medians
from cardrisk.operators.velocity import (
    MAX_GAP_SECONDS,
    MONITORING_GAP_RULE,
    MAX_LOOKBACK_MICROS,
    WINDOW_HOURS,
    with_velocity,
)
from cardrisk.schemas import PCA_COLUMNS, FEATURE_TABLE_SCHEMA

CURRENT_WINDOW_ROWS = 20_000


def clean_payments(payments: DataFrame) -> DataFrame:
    """Prepare payments for the feature table: fill null labels with 0 and replace NaN PCA components with null."""
    components = [nan_to_null(name).alias(name) for name in PCA_COLUMNS]
    return payments.select(
        "id", "ts", "card_id", or_zero("label").alias("label"), "amount", *components
    )


def build_feature_table(payments: DataFrame) -> DataFrame:
    """Return the id, timestamp, card, label and 35 model features for every payment."""
    return with_velocity(clean_payments(payments)).select(*FEATURE_TABLE_SCHEMA.names)


def find_current_window_cutoff(
    payments: DataFrame, limit: int = CURRENT_WINDOW_ROWS
) -> TimeCutoff:
    """Find the cutoff that selects the latest `limit` rows, ordered by (ts, id)."""
    return find_time_cutoff(payments, lambda _: limit)


def build_cold_start_window(payments: DataFrame, cutoff: TimeCutoff) -> DataFrame:
    """Compute velocity fields for payments from `cutoff` onward, using only those rows and the monitoring gap rule."""
    return with_velocity(payments.filter(cutoff.is_newer), MONITORING_GAP_RULE)


def build_warm_start_window(payments: DataFrame, cutoff: TimeCutoff) -> DataFrame:
    """Compute velocity fields for payments from `cutoff` onward as a full build would, reading only the lookback."""
    return with_velocity(
        payments.filter(cutoff.reaching_back(MAX_LOOKBACK_MICROS))
    ).filter(cutoff.is_newer)


def build_card_snapshot(payments: DataFrame) -> DataFrame:
    """Aggregate each card's spending as of the latest payment. Cards idle for a week default to the median amount."""
    (as_of_micros,) = payments.agg(or_zero(clock.micros(F.max("ts")))).first()
    median = exact_medians(payments, ["amount"]).get("amount")
    amount_1h, amount_24h, amount_7d = (
        F.when(
            F.col("ts") > clock.from_micros(as_of_micros - hours * clock.HOUR),
            F.col("amount"),
        )
        for hours in WINDOW_HOURS
    )
    idle_seconds = (as_of_micros - clock.micros(F.max("ts"))) / clock.SECOND
    return payments.groupBy("card_id").agg(
        clock.from_micros(as_of_micros).alias("as_of"),
        F.max("ts").alias("last_ts"),
        F.least(idle_seconds, F.lit(MAX_GAP_SECONDS)).alias("seconds_idle"),
        F.count(amount_1h).cast("double").alias("tx_count_1h"),
        F.count(amount_24h).cast("double").alias("tx_count_24h"),
        or_zero(F.sum(amount_1h)).alias("amount_sum_1h"),
        or_zero(F.sum(amount_24h)).alias("amount_sum_24h"),
        F.coalesce(F.avg(amount_7d), F.lit(median)).alias("amount_avg_7d"),
    )
