"""Queries that build features and measure feature skew between training, serving and monitoring."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.jobs.features import build, feature_store, merge_payments
from cardrisk.operators.feature_audits import (
    compute_cold_start_bias,
    compute_lookahead_bias,
    compute_serving_skew,
)
from cardrisk.operators.features import (
    build_card_snapshot,
    build_cold_start_window,
    find_current_window_cutoff,
    clean_payments,
    build_warm_start_window,
)
from cardrisk.operators.ordering import lowest_keys_predicate
from cardrisk.operators.quantiles import exact_medians, fill_missing
from cardrisk.operators.requests import get_valid_requests
from cardrisk.operators.velocity import with_velocity_as_of, velocity_on_arrival
from cardrisk.plans.output import resolve_output_folder, publish_table
from cardrisk.runtime import create_small_dataframe, stage
from cardrisk.schemas import (
    PCA_COLUMNS,
    FEATURE_TABLE_SCHEMA,
    PAYMENT_COLUMNS,
    VELOCITY_FEATURES,
    VELOCITY_FIELDS,
)
from cardrisk.sources.folder import PAYMENTS_TABLE, DataFolder


def build_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the training feature table from the stored payments.

    Overwrites and returns the table, which has one row per payment with its amount, PCA components and six velocity
    features: the time since the card's previous payment, the card's count and sum over 1 and 24 hours, and the ratio of
    the amount to the card's weekly mean. Missing labels default to 0. Fails if there are no payments.
    """
    return build(
        spark,
        DataFolder(spark, data_dir).path(PAYMENTS_TABLE),
        resolve_output_folder(spark, out).path("features"),
    )


def current_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cold-start features that the drift report uses for the latest 20,000 payments.

    Velocity fields are recomputed without any earlier history. Gaps are uncapped, and a card's first gap is 0.
    """
    payments = DataFolder(spark, data_dir).payments().select(*PAYMENT_COLUMNS)
    return build_cold_start_window(payments, find_current_window_cutoff(payments))


def current_window_warm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity features for the latest 20,000 payments that match a full build, without running one.

    Use this instead of `current_window_features` when truncated history must not be mistaken for drift.
    """
    payments = DataFolder(spark, data_dir).payments().select(*PAYMENT_COLUMNS)
    return build_warm_start_window(
        payments, find_current_window_cutoff(payments)
    ).select(*PAYMENT_COLUMNS, *VELOCITY_FEATURES)


def cold_start_feature_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much velocity feature drift is caused by truncated history alone.

    Returns one row per velocity feature, over the latest 20,000 payments, with the number of values that differ by more
    than 0.001 between the cold-start and full builds, and the mean for each build.
    """
    return compute_cold_start_bias(
        DataFolder(spark, data_dir).payments().select(*PAYMENT_COLUMNS)
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time correct feature table, so that training data matches what online scoring receives.

    Returns one row per payment, with velocity features computed only from the payments available when it arrived.
    """
    payments = clean_payments(DataFolder(spark, data_dir).payments())
    return velocity_on_arrival(payments).select(*FEATURE_TABLE_SCHEMA.names)


def late_arrival_feature_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure lookahead bias in the batch features, caused by late payments that were unavailable at decision time.

    Returns one row per velocity feature, with the number of payments whose value differs between arrival and the final
    build, and the mean for each.
    """
    return compute_lookahead_bias(
        DataFolder(spark, data_dir).payments().select(*PAYMENT_COLUMNS)
    )


def refresh_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the feature table with a new batch of payments.

    The 90% of payments with the lowest ids are loaded first. The rest are then merged in, which also updates existing
    rows affected by late payments. Returns the merged table, which matches a full build, with `is_new` marking the
    second batch.
    """
    payments = DataFolder(spark, data_dir).payments()
    feature_table = feature_store(
        spark, resolve_output_folder(spark, out).path("features")
    )
    in_first_batch = lowest_keys_predicate(
        payments, "id", lambda row_count: row_count * 9 // 10
    )
    merge_payments(feature_table, payments.filter(in_first_batch))
    merge_payments(feature_table, payments.filter(~in_first_batch))
    return feature_table.read().select(
        *PAYMENT_COLUMNS, "label", (~in_first_batch).alias("is_new"), *VELOCITY_FEATURES
    )


def card_velocity_snapshot(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the per-card aggregates that clients use to populate the velocity fields of their requests.

    Overwrites and returns one row per card, as of the latest payment across all cards: idle time, count and sum over 1
    and 24 hours, and the weekly mean. For a card idle for a week, the mean defaults to the exact median of all amounts.
    """
    return publish_table(
        build_card_snapshot(DataFolder(spark, data_dir).payments()),
        out,
        "card_snapshot",
    )


def request_velocity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected velocity fields for each valid request.

    Returns one row per request, treating it as an additional payment on its card that follows all stored payments up to
    its timestamp. Client-supplied velocity values are ignored.
    """
    data_folder = DataFolder(spark, data_dir)
    return with_velocity_as_of(
        stage(get_valid_requests(data_folder.calls(), ["card_id", "amount"])),
        data_folder.payments(),
    )


def serving_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in the client-supplied velocity fields.

    Returns one row per velocity field, with how often it is provided, omitted or null, and the difference between the
    values used for scoring and those recomputed from the stored payments.
    """
    data_folder = DataFolder(spark, data_dir)
    requests = get_valid_requests(
        data_folder.calls(), ["card_id", "amount", *VELOCITY_FIELDS, "absent_velocity"]
    )
    return compute_serving_skew(stage(requests), data_folder.payments())


def impute_feature_medians(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Impute missing PCA components for models that do not support missing values.

    Returns every feature row with missing components replaced by the exact column median, plus the number of imputed
    values. The medians are written to `feature_medians` so that new payments can be imputed consistently.
    """
    data_folder = DataFolder(spark, data_dir)
    medians = dict.fromkeys(PCA_COLUMNS, 0.0) | exact_medians(
        data_folder.baseline(spread=True), PCA_COLUMNS
    )
    median_rows = (
        {"feature": name, "median": median} for name, median in medians.items()
    )
    publish_table(
        create_small_dataframe(spark, median_rows, "feature string, median double"),
        out,
        "feature_medians",
    )
    return fill_missing(data_folder.baseline().select("id", *PCA_COLUMNS), medians)
