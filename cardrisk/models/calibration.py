"""Calibrate class-weighted scores into fraud probabilities using Platt scaling on their log odds."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.confusion import Costs
from cardrisk.functions.numbers import clamp, logistic
from cardrisk.operators.evaluation import count_by_score
from cardrisk.operators.joins import join_lookup_table
from cardrisk.operators.labels import join_decision_labels, verdicts
from cardrisk.runtime import stage

SCORE_RANGE = (0.000001, 0.999999)
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 200

# Optimiser state per group: the best parameters so far, the next step to try, and the objective at those parameters.
_FIT_FIELDS = ("slope", "intercept", "slope_step", "intercept_step", "objective")


def _fit_state_struct(*values: Column | float) -> Column:
    return F.struct(
        *(
            F.lit(value).alias(name)
            for name, value in zip(_FIT_FIELDS, values, strict=True)
        )
    )


def _log_odds() -> Column:
    clipped = clamp("score", *SCORE_RANGE)
    return F.ln(clipped / (1 - clipped))


def fit_calibration(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit Platt scaling per group, returning `n_rows`, `slope`, `intercept` and the minimised `objective`.

    The objective is the total log loss plus half the squared L2 norm of both parameters, so its minimum is unique even
    for a single class. All groups are fitted together, with one aggregation per Newton step, whereas MLlib's
    `LogisticRegression` would need a separate fit per group and does not regularise the intercept.
    """
    score_counts = stage(
        count_by_score(scored, group_cols).withColumn("x", _log_odds()).drop("score")
    )
    counts_with_fit = score_counts.withColumn(
        "fit", _fit_state_struct(0.0, 0.0, 0.0, 0.0, math.inf)
    )
    step = _NewtonStep(group_cols)
    for _ in range(_MAX_ITERATIONS):
        observation = Observation()
        metrics = (
            F.count_if(step.is_moving).alias("moving"),
            F.count("*").alias("groups"),
        )
        fits = stage(step.take(counts_with_fit).observe(observation, *metrics))
        if not observation.get["moving"]:
            params = (step.slope.alias("slope"), step.intercept.alias("intercept"))
            return fits.select(*group_cols, "n_rows", *params, "fit.objective")
        counts_with_fit = join_lookup_table(
            score_counts,
            fits.drop("n_rows"),
            group_cols,
            table_rows=observation.get["groups"],
        )
    raise RuntimeError(f"the calibration did not converge in {_MAX_ITERATIONS} steps")


def with_probability(
    scored: DataFrame, fits: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the calibrated fraud `probability` using `fits` from `fit_calibration`; null for groups without a fit."""
    joined = join_lookup_table(
        scored, fits.select(*group_cols, "slope", "intercept"), group_cols, "left"
    )
    calibrated = logistic(F.col("slope") * _log_odds() + F.col("intercept"))
    return joined.withColumn("probability", calibrated).drop("slope", "intercept")


def estimate_unlabelled_outcomes(
    decisions: DataFrame, reports: DataFrame, costs: Costs = Costs()
) -> DataFrame:
    """Estimate false positives, false negatives and cost for unlabelled decisions, per day and model version.

    Scores are calibrated on each version's labelled decisions; the estimates are null if it has none. They assume
    that, at a given score, fraudulent and legitimate payments are equally likely to be reported.
    """
    group_cols = ["model_version"]
    fits = fit_calibration(join_decision_labels(decisions, reports), group_cols)
    unlabelled = with_probability(
        decisions.join(verdicts(reports), "id", "left_anti"), fits, group_cols
    )
    probability = F.col("probability")
    was_flagged = F.col("is_fraud").cast("int")
    return (
        unlabelled.groupBy(clock.day("ts").alias("day"), *group_cols)
        .agg(
            F.count("*").alias("n_unlabelled"),
            F.sum(was_flagged * (1 - probability)).alias("expected_fp"),
            F.sum((1 - was_flagged) * probability).alias("expected_fn"),
        )
        .withColumn("expected_cost", costs.of("expected_fp", "expected_fn"))
    )


class _NewtonStep:
    """One Newton iteration per group, with backtracking.

    If the proposed step does not increase the objective, it is accepted and the next is computed; otherwise it is
    halved.
    """

    def __init__(self, group_cols: Sequence[str]) -> None:
        self.by = group_cols
        self.slope = F.col("fit.slope") + F.col("fit.slope_step")
        self.intercept = F.col("fit.intercept") + F.col("fit.intercept_step")
        self.is_moving = (
            F.abs("fit.slope_step") + F.abs("fit.intercept_step") > _TOLERANCE
        )
        self._sums, self._next_fit = (
            self._objective_and_derivatives(),
            self._choose_fit(),
        )

    def take(self, score_counts: DataFrame) -> DataFrame:
        """Aggregate score counts joined with their group's `fit` into one row per group with the updated `fit`."""
        sums = score_counts.groupBy(*self.by, "fit").agg(*self._sums)
        return sums.select(*self.by, "n_rows", self._next_fit.alias("fit"))

    def _objective_and_derivatives(self) -> list[Column]:
        """Return aggregates for the objective, gradient (`g_*`) and Hessian (`h_*`) at the proposed parameters.

        In the suffixes, `s` is the slope and `i` is the intercept.
        """
        x, frauds = F.col("x"), F.col("frauds")
        row_count = frauds + F.col("legits")
        margin = self.slope * x + self.intercept
        loss = (
            row_count
            * (F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))))
            - frauds * margin
        )
        residual = row_count * logistic(margin) - frauds
        curvature = row_count / (2 + 2 * F.cosh(margin))
        return [
            F.sum(row_count).alias("n_rows"),
            (F.sum(loss) + (self.slope**2 + self.intercept**2) / 2).alias("objective"),
            (F.sum(residual * x) + self.slope).alias("g_s"),
            (F.sum(residual) + self.intercept).alias("g_i"),
            (F.sum(curvature * x * x) + 1).alias("h_ss"),
            F.sum(curvature * x).alias("h_si"),
            (F.sum(curvature) + 1).alias("h_ii"),
        ]

    def _choose_fit(self) -> Column:
        objective, g_s, g_i, h_ss, h_si, h_ii = map(
            F.col, ("objective", "g_s", "g_i", "h_ss", "h_si", "h_ii")
        )
        determinant = h_ss * h_ii - h_si * h_si
        next_step = (
            (h_si * g_i - h_ii * g_s) / determinant,
            (h_si * g_s - h_ss * g_i) / determinant,
        )
        accepted = _fit_state_struct(self.slope, self.intercept, *next_step, objective)
        slope, intercept, slope_step, intercept_step, best_objective = (
            F.col("fit")[name] for name in _FIT_FIELDS
        )
        backtracked = _fit_state_struct(
            slope, intercept, slope_step / 2, intercept_step / 2, best_objective
        )
        return F.when(objective <= best_objective * (1 + 1e-10), accepted).otherwise(
            backtracked
        )
