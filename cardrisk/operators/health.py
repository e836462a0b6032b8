"""Data quality checks on stored payments: training readiness, late arrivals and duplicates."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.numbers import is_missing, or_zero
from cardrisk.operators.ordering import accumulate
from cardrisk.operators.slicing import Slices
from cardrisk.schemas import PCA_COLUMNS, DataError, require_columns


def summarize_dataset_health(df: DataFrame, dataset_name: str) -> DataFrame:
    """Return one row with the row, class and incomplete counts, fraud rate and `status`. Null labels count as 0."""
    require_columns(df, ["label"], dataset_name)
    is_incomplete = reduce(operator.or_, map(is_missing, PCA_COLUMNS))
    class_stats = df.groupBy(or_zero("label").cast("double").alias("class")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull("label")).alias("unlabelled"),
        F.count_if(is_incomplete).alias("incomplete"),
    )
    n_classes = F.count("*")
    return class_stats.agg(
        F.lit(dataset_name).alias("dataset"),
        or_zero(F.sum("rows")).alias("n_rows"),
        or_zero(F.sum("unlabelled")).alias("n_unlabelled"),
        n_classes.alias("n_classes"),
        (F.sum(F.col("class") * F.col("rows")) / F.sum("rows")).alias("fraud_rate"),
        or_zero(F.sum("incomplete")).alias("n_incomplete"),
        F.when(n_classes == 0, "empty")
        .when(n_classes == 1, "single_class")
        .otherwise("ok")
        .alias("status"),
    )


def require_two_classes(df: DataFrame, dataset_name: str) -> None:
    """Raise an error unless `df` has a label column with at least two distinct values."""
    require_columns(df, ["label"], dataset_name)
    min_label, max_label = df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        raise DataError(f"{dataset_name} has fewer than two classes")


def compute_daily_lateness(payments: DataFrame) -> DataFrame:
    """Compute daily counts of late-arriving payments (total, over 1 hour, over 24 hours) and the maximum delay.

    Ids are assigned in arrival order, so a payment's delay is how far it lags the latest event time of any lower id.
    """
    arrivals = payments.select(
        "id", clock.day("ts").alias("day"), clock.micros("ts").alias("micros")
    )
    delay = F.greatest(F.col("newest") - F.col("micros"), F.lit(0))
    return (
        accumulate(
            arrivals,
            Slices.plan(arrivals, (), ["id"]),
            earlier_max={"newest": "micros"},
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("n_payments"),
            F.count_if(delay > 0).alias("n_late"),
            F.count_if(delay > clock.HOUR).alias("n_over_1h"),
            F.count_if(delay > clock.DAY).alias("n_over_24h"),
            (F.max(delay) / clock.HOUR).alias("max_delay_hours"),
        )
    )


def repeats(payments: DataFrame) -> DataFrame:
    """Return one row per duplicated (card_id, ts, amount), with its id range and the total amount of the extra copies."""
    return (
        payments.groupBy("card_id", "ts", "amount")
        .agg(
            F.count("*").alias("n_copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter(F.col("n_copies") > 1)
        .withColumn("excess_amount", (F.col("n_copies") - 1) * F.col("amount"))
    )
