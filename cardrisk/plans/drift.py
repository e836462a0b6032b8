"""Queries that detect data drift and prediction drift relative to the training baseline."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.jobs import reports
from cardrisk.operators.drift import (
    chi_square_drift,
    histograms,
    jensen_shannon_drift,
    kolmogorov_smirnov_drift,
    detect_rate_changes,
    wasserstein_drift,
)
from cardrisk.operators.drift_over_time import (
    compute_daily_score_drift,
    approx_daily_ks,
    compute_weekly_drift,
)
from cardrisk.operators.drift_report import DatasetComparison
from cardrisk.operators.quantiles import build_percentile_profile
from cardrisk.operators.velocity import with_velocity
from cardrisk.plans.output import resolve_output_folder, publish_table
from cardrisk.schemas import PCA_COLUMNS, FEATURES, MEASURE_COLUMNS
from cardrisk.sources.folder import BASELINE_TABLE, PAYMENTS_TABLE, DataFolder

_CATEGORICAL_COLUMNS = ("card_id", "label")


def _load_baseline_and_current(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> tuple[DataFrame, DataFrame]:
    data_folder = DataFolder(spark, data_dir)
    return data_folder.baseline(spread), data_folder.payments(spread)


def drift_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Check the latest 20,000 payments for drift from the model's training data.

    Returns one row each for the label, the card and every model input, with the selected test, its score and a drift
    flag. Dataset drift is reported when at least half of the columns have drifted. The rows and their summary are
    written under `drift`.
    """
    data_folder = DataFolder(spark, data_dir)
    report_path = f"{resolve_output_folder(spark, out).folder}/drift"
    return reports.drift(
        spark,
        data_folder.path(BASELINE_TABLE),
        data_folder.path(PAYMENTS_TABLE),
        data_dir,
        report_path,
    )


def quality_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compare the default model's current performance with its performance on the training data.

    Writes and returns two rows, one for the baseline and one for the labelled subset of the latest 20,000 payments,
    with confusion counts, accuracy, precision, recall, F1, ROC-AUC and log loss. The threshold falls back to 0.5 if the
    policy cannot be read.
    """
    data_folder = DataFolder(spark, data_dir)
    report_path = resolve_output_folder(spark, out).path("quality")
    return reports.quality(
        spark,
        data_folder.path(BASELINE_TABLE),
        data_folder.path(PAYMENTS_TABLE),
        data_dir,
        report_path,
    )


def drift_test_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drift test selected for each column and the column profile used to select it.

    Returns one row per column present in both the baseline and the payments, with its valid and distinct value counts.
    Large baselines use distance metrics, small ones use significance tests, and timestamp columns are not tested.
    """
    baseline, current = _load_baseline_and_current(spark, data_dir, spread=True)
    candidate_columns = [
        "ts",
        "card_id",
        "amount",
        "label",
        *DataFolder(spark, data_dir).models().features(),
    ]
    return DatasetComparison(baseline, current, candidate_columns).profiles()


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the amount and each PCA component, in baseline standard deviations.

    Returns one row per column, with the exact Wasserstein-1 distance between the baseline and all payments. A score of
    0.1 or more indicates drift.
    """
    return wasserstein_drift(
        *_load_baseline_and_current(spark, data_dir, spread=True), MEASURE_COLUMNS
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the amount and each PCA component still follow the baseline distribution.

    Returns one row per column, with the exact two-sample Kolmogorov-Smirnov statistic and its asymptotic p-value. A
    p-value below 0.05 indicates drift.
    """
    return kolmogorov_smirnov_drift(
        *_load_baseline_and_current(spark, data_dir, spread=True), MEASURE_COLUMNS
    )


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the card and label distributions relative to the baseline.

    Returns one row per column, with the Jensen-Shannon distance between the relative frequencies of its values. A score
    of 0.1 or more indicates drift.
    """
    return jensen_shannon_drift(
        *_load_baseline_and_current(spark, data_dir), _CATEGORICAL_COLUMNS
    )


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether card and label frequencies still match the baseline proportions.

    Returns one row per column, with the chi-square statistic and its p-value. A p-value below 0.05 indicates drift, as
    does any category not seen in the baseline.
    """
    return chi_square_drift(
        *_load_baseline_and_current(spark, data_dir), _CATEGORICAL_COLUMNS
    )


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a change in the fraud rate or in the missing-value rate of each PCA component.

    Returns one row for the label and one per component, with the baseline and current proportions, the pooled
    z-statistic and its two-sided p-value.
    """
    return detect_rate_changes(
        *_load_baseline_and_current(spark, data_dir), PCA_COLUMNS
    )


def column_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline and current histograms for investigating drift results.

    For the amount and each PCA component, returns 20 equal-width bins over the combined range of both datasets, with
    the baseline and payment counts.
    """
    return histograms(*_load_baseline_and_current(spark, data_dir), MEASURE_COLUMNS)


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the week in which each of the 35 features began to drift.

    Returns one row per payment week and feature, with the normalised Wasserstein distance from the baseline and the
    first week to date in which that distance reached 0.1.
    """
    data_folder = DataFolder(spark, data_dir)
    return compute_weekly_drift(
        data_folder.baseline(spread=True),
        with_velocity(data_folder.payments()),
        FEATURES,
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in model scores, which gives an early warning before labels are available.

    Returns one row per model version and day, with the mean score, the flag rate and the normalised Wasserstein
    distance from the version's first day.
    """
    return compute_daily_score_drift(DataFolder(spark, data_dir).decisions())


def daily_drift_screen_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for days and columns that need an exact drift test, in a single pass without sorting.

    Returns one row per day and numeric column, with the Kolmogorov-Smirnov statistic against the baseline, accurate to
    within 0.01.
    """
    return approx_daily_ks(
        *_load_baseline_and_current(spark, data_dir, spread=True), MEASURE_COLUMNS
    )


def baseline_quantiles_approx(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build a compact percentile profile of the baseline so that checks and dashboards can avoid a full scan.

    Writes and returns percentiles 1 to 99 of each feature, with a relative rank error of at most 1/4,000.
    """
    profile_df = build_percentile_profile(
        DataFolder(spark, data_dir).baseline(spread=True), FEATURES
    )
    return publish_table(profile_df, out, "baseline_profile")
