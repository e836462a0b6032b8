"""Confusion matrix counts and derived metrics. Label 1 is fraud; any other label is legitimate."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrisk.functions.columns import ColumnOrName, as_column
from cardrisk.functions.numbers import safe_divide

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class Costs:
    """Business cost of one false positive and one false negative, independent of the payment amount."""

    false_alarm: float = 5.0
    missed_fraud: float = 200.0

    def of(self, fp: ColumnOrName = "fp", fn: ColumnOrName = "fn") -> Column:
        """Return the total cost of `fp` false positives and `fn` false negatives."""
        return as_column(fp) * float(self.false_alarm) + as_column(fn) * float(
            self.missed_fraud
        )

    def of_decisions(self, predicted: ColumnOrName) -> Column:
        """Return an aggregate for the total cost of the `predicted` decisions against the `label` column."""
        counts = confusion_counts(predicted)
        return self.of(counts["fp"], counts["fn"])


def is_fraud_label(label: ColumnOrName = "label") -> Column:
    """Return whether the label indicates fraud, or null if the label is null."""
    return as_column(label) == 1


def flagged(score: ColumnOrName, threshold: Column | float) -> Column:
    """Return whether the score is at or above the threshold. NaN scores are never flagged."""
    return (as_column(score) >= threshold) & ~F.isnan(score)


def decision_change(before: Column, after: Column) -> Column:
    """Classify the change from an earlier decision as 'same', 'newly_flagged' or 'newly_passed'."""
    return (
        F.when(before == after, "same")
        .when(before, "newly_passed")
        .otherwise("newly_flagged")
    )


def class_counts() -> list[Column]:
    """Return the `frauds` and `legits` count aggregates over the `label` column."""
    is_fraud = is_fraud_label()
    return [F.count_if(is_fraud).alias("frauds"), F.count_if(~is_fraud).alias("legits")]


def confusion_counts(
    predicted: ColumnOrName = "is_fraud", label: ColumnOrName = "label"
) -> dict[str, Column]:
    """Return aggregates for the four confusion matrix cells, keyed by name. Unlabelled rows are excluded."""
    is_flagged = as_column(predicted)
    is_fraud = is_fraud_label(label)
    return {
        "tn": F.count_if(~is_flagged & ~is_fraud),
        "fp": F.count_if(is_flagged & ~is_fraud),
        "fn": F.count_if(~is_flagged & is_fraud),
        "tp": F.count_if(is_flagged & is_fraud),
    }


def accuracy() -> Column:
    """Compute accuracy from the `CONFUSION_CELLS` columns. 0/0 yields 0."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    return safe_divide(tp + tn, tp + tn + fp + fn)


def class_metrics(
    tp: ColumnOrName = "tp", fp: ColumnOrName = "fp", fn: ColumnOrName = "fn"
) -> dict[str, Column]:
    """Return precision, recall and F1 for a class (fraud by default), keyed by name. 0/0 yields 0."""
    tp, fp, fn = map(as_column, (tp, fp, fn))
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def log_loss(probability: Column) -> Column:
    """Compute log loss from the predicted `probability` of the observed outcome, clipped to keep the loss finite."""
    return -F.ln(F.greatest(probability, F.lit(MIN_PROBABILITY)))
