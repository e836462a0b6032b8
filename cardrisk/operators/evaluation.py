"""Ranking and classification metrics. Inputs must have a `score` and a non-null `label`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import alias_columns, struct_array
from cardrisk.functions.confusion import (
    CONFUSION_CELLS,
    Costs,
    accuracy,
    class_counts,
    class_metrics,
    confusion_counts,
    flagged,
    is_fraud_label,
    log_loss,
)
from cardrisk.functions.numbers import safe_divide, integer_divide
from cardrisk.operators.ordering import accumulate
from cardrisk.operators.quantiles import midpoint_probabilities, approx_quantiles
from cardrisk.operators.slicing import Slices
from cardrisk.runtime import stage

DEFAULT_THRESHOLD = 0.5

# The rank error per class is at most 1 / (2 * points) + 1 / accuracy, which bounds the ROC-AUC error at 0.003.
_SKETCH_POINTS = 400
_SKETCH_ACCURACY = 10_000


def count_by_score(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the class counts `frauds` and `legits` per group and distinct score."""
    return scored_df.groupBy(*group_cols, "score").agg(*class_counts())


def compute_score_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return class counts and cumulative counts, with one row per group and distinct score.

    `frauds` and `legits` count rows at that score, `tp` and `fp` count rows at or above it, and `all_frauds` and
    `all_legits` are the group totals.
    """
    counts = stage(count_by_score(scored_df, group_cols))
    return accumulate(
        counts,
        Slices.plan(counts, group_cols, [-F.col("score")]),
        sums={"tp": "frauds", "fp": "legits"},
        totals={"all_frauds": "frauds", "all_legits": "legits"},
    )


def compute_curve_points(scored_df: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Compute the ROC, precision-recall and cost curves, using each distinct score as a threshold."""
    tp, fp = F.col("tp"), F.col("fp")
    return compute_score_curve(scored_df).select(
        "score",
        tp,
        fp,
        (tp / (tp + fp)).alias("precision"),
        F.try_divide(tp, "all_frauds").alias("recall"),
        F.try_divide(fp, "all_legits").alias("false_positive_rate"),
        costs.of(fp, F.col("all_frauds") - tp).alias("cost"),
    )


def _roc_auc() -> Column:
    """Aggregate a score curve to ROC-AUC: the fraction of pairs where the fraud scores higher. Ties count as half."""
    frauds, legits = F.col("frauds"), F.col("legits")
    return F.try_divide(
        F.sum(legits * (F.col("tp") - frauds / 2)),
        F.sum(frauds).cast("double") * F.sum(legits),
    )


def _confusion_aggs(threshold: Column) -> dict[str, Column]:
    """Return aggregates over `compute_score_curve` output for the confusion matrix at `threshold`."""
    is_flagged = flagged("score", threshold)
    cell_specs = {"tn": (~is_flagged, "legits"), "fp": (is_flagged, "legits")}
    cell_specs |= {"fn": (~is_flagged, "frauds"), "tp": (is_flagged, "frauds")}
    return {
        cell: F.sum(F.when(cond, F.col(count_col)).otherwise(0))
        for cell, (cond, count_col) in cell_specs.items()
    }


def compute_ranking_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: Column | None = None,
) -> DataFrame:
    """Compute `n_rows`, `n_fraud`, `n_legit` and the exact `roc_auc`, `average_precision` and `log_loss` per group.

    Average precision is the step-wise area, with tied scores treated as one threshold, rather than MLlib's
    interpolated `areaUnderPR`. If `threshold` is given, as a literal or one of `group_cols`, the confusion counts at
    that threshold are included.
    """
    score, frauds, legits, tp, fp = map(
        F.col, ("score", "frauds", "legits", "tp", "fp")
    )
    row_count = F.sum(frauds + legits)
    return (
        compute_score_curve(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            row_count.alias("n_rows"),
            F.sum(frauds).alias("n_fraud"),
            F.sum(legits).alias("n_legit"),
            _roc_auc().alias("roc_auc"),
            F.try_divide(F.sum(frauds * (tp / (tp + fp))), F.sum(frauds)).alias(
                "average_precision"
            ),
            (
                F.sum(frauds * log_loss(score) + legits * log_loss(1 - score))
                / row_count
            ).alias("log_loss"),
            *(
                alias_columns(_confusion_aggs(threshold))
                if threshold is not None
                else ()
            ),
        )
    )


def approx_roc_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact class counts and ROC-AUC to within 0.003 per group, in one pass without sorting the input.

    Each class is summarized by evenly spaced score quantiles, so the error bound holds for any score distribution.
    Every quantile is weighted by the row count of its class.
    """
    score, is_fraud = F.col("score"), is_fraud_label()
    class_scores = {
        "frauds": F.when(is_fraud, score),
        "legits": F.when(~is_fraud, score),
    }
    probabilities = midpoint_probabilities(_SKETCH_POINTS)
    quantile_points = (
        approx_quantiles(
            scored_df.withColumns(class_scores),
            group_cols,
            list(class_scores),
            probabilities,
            _SKETCH_ACCURACY,
        )
        .withColumn("score", F.explode("quantiles"))
        .groupBy(*group_cols, "score")
        .agg(
            *(
                F.sum(
                    F.when(F.col("column_name") == name, F.col("n")).otherwise(0)
                ).alias(name)
                for name in class_scores
            )
        )
    )
    return (
        accumulate(quantile_points, Slices(group_cols, [-score]), sums={"tp": "frauds"})
        .groupBy(*group_cols)
        .agg(
            integer_divide(F.sum("frauds"), _SKETCH_POINTS).alias("n_fraud"),
            integer_divide(F.sum("legits"), _SKETCH_POINTS).alias("n_legit"),
            F.round(_roc_auc(), 9).alias("roc_auc"),
        )
    )


def compute_decision_costs(
    decisions: DataFrame, group_cols: Sequence[str], costs: Costs = Costs()
) -> DataFrame:
    """Compute the confusion counts and `cost` of the `is_fraud` decisions per group."""
    return (
        decisions.groupBy(*group_cols)
        .agg(*alias_columns(confusion_counts()))
        .withColumn("cost", costs.of())
    )


def build_classification_report(
    scored_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return precision, recall, F1 and support per class, followed by accuracy and the macro and weighted averages."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    legit = class_metrics(tn, fn, fp)
    fraud = class_metrics(tp, fp, fn)
    n_legit, n_fraud = tn + fp, tp + fn

    def build_entry(
        metrics: Mapping[str, Column], support: Column = n_legit + n_fraud
    ) -> dict[str, Column]:
        return {**metrics, "support": support}

    entries = {
        "0": build_entry(legit, n_legit),
        "1": build_entry(fraud, n_fraud),
        "accuracy": build_entry(dict.fromkeys(fraud, accuracy())),
        "macro avg": build_entry({m: (legit[m] + fraud[m]) / 2 for m in fraud}),
        "weighted avg": build_entry(
            {
                m: safe_divide(
                    legit[m] * n_legit + fraud[m] * n_fraud, n_legit + n_fraud
                )
                for m in fraud
            }
        ),
    }
    counts = scored_df.agg(
        *alias_columns(confusion_counts(flagged("score", threshold)))
    )
    return counts.select(F.inline(struct_array("entry", entries)))


def compute_calibration_curve(
    scored_df: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and fraud rate per group and equal-width score bin. They match for calibrated scores."""
    bin_index = F.least(F.lit(num_bins - 1), (F.col("score") * num_bins).cast("int"))
    return scored_df.groupBy(*group_cols, bin_index.alias("band")).agg(
        F.count("*").alias("n_rows"),
        F.avg("score").alias("mean_score"),
        F.avg(is_fraud_label().cast("int")).alias("fraud_share"),
    )
