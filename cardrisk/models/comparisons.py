"""Compare decisions across model versions, over time, and between served and rebuilt features."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.columns import quoted
from cardrisk.functions.confusion import Costs, flagged, is_fraud_label
from cardrisk.functions.numbers import is_true, safe_divide
from cardrisk.models.scoring import (
    with_decisions_per_model,
    build_input_vector,
    with_score,
)
from cardrisk.models.trees import (
    Deployment,
    FeatureArrays,
    to_feature_arrays,
    probability,
)
from cardrisk.operators.evaluation import compute_ranking_metrics
from cardrisk.operators.feature_audits import with_rebuilt_velocity
from cardrisk.operators.frames import create_values_df
from cardrisk.operators.requests import build_request_vector
from cardrisk.schemas import VELOCITY_FIELDS


def compare_decisions(
    features: DataFrame, deployments: Sequence[Deployment], costs: Costs = Costs()
) -> DataFrame:
    """Return the row count and each version's mean score and cost, grouped by label and every version's decision."""
    decision_cols = []
    mean_scores = []
    version_costs = []
    for deployment in deployments:
        score_col = f"score_{deployment.version}"
        decision_col = f"flagged_{deployment.version}"
        features = with_score(features, deployment.model, score_col)
        features = features.withColumn(
            decision_col, flagged(quoted(score_col), deployment.threshold)
        )
        decision_cols.append(quoted(decision_col))
        mean_scores.append(F.avg(quoted(score_col)).alias(f"mean_{score_col}"))
        version_costs.append(
            costs.of_decisions(quoted(decision_col)).alias(f"cost_{deployment.version}")
        )
    return features.groupBy("label", *decision_cols).agg(
        F.count("*").alias("n_rows"), *mean_scores, *version_costs
    )


def compute_weekly_quality(
    features: DataFrame, deployments: Sequence[Deployment], costs: Costs = Costs()
) -> DataFrame:
    """Compute weekly ranking metrics on labelled rows for each model version, plus the cost at its threshold."""
    labelled_df = features.filter(F.isnotnull("label")).withColumn(
        "week_start", clock.week_start("ts")
    )
    scored_df = with_decisions_per_model(
        labelled_df, deployments, ["label", "week_start"]
    )
    return (
        compute_ranking_metrics(
            scored_df, ["model_version", "week_start", "threshold"], F.col("threshold")
        )
        .select(
            "model_version",
            "week_start",
            "n_rows",
            "n_fraud",
            "roc_auc",
            "average_precision",
            "fp",
            "fn",
        )
        .withColumn("cost", costs.of())
    )


def rescore_with_history(
    requests: DataFrame, history: DataFrame, deployment: Deployment
) -> DataFrame:
    """Score and classify each parsed request twice: as `served`, and with velocity features `rebuilt` from `history`."""
    features = deployment.model.features
    input_vectors = {
        "served": build_request_vector(
            features, {field: f"served.{field}" for field in VELOCITY_FIELDS}
        ),
        "rebuilt": build_request_vector(features),
    }
    df = with_rebuilt_velocity(requests, history)
    for variant, vector in input_vectors.items():
        df = with_score(df, deployment.model, f"score_{variant}", vector)
    return df.select(
        "request_id",
        *(f"score_{variant}" for variant in input_vectors),
        *(
            flagged(f"score_{variant}", deployment.threshold).alias(
                f"is_fraud_{variant}"
            )
            for variant in input_vectors
        ),
    )


def compute_feature_ablation(
    df: DataFrame, deployment: Deployment, costs: Costs = Costs()
) -> DataFrame:
    """Measure how decisions, cost and scores change when each feature is set to 0.0. Only aggregates are shuffled."""

    def ablate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            inputs = to_feature_arrays(batch["inputs"])
            is_fraud = batch["is_fraud"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pylist(
                list(_compute_batch_ablation(deployment, inputs, is_fraud))
            )

    schema = "feature string, rows long, shift double, flagged long, passed long, more_fp long, more_fn long"
    return (
        df.select(
            build_input_vector(df, deployment.model).alias("inputs"),
            is_true(is_fraud_label()).alias("is_fraud"),
        )
        .mapInArrow(ablate_batches, schema)
        .unionByName(
            create_values_df(df.sparkSession, "feature", deployment.model.features),
            allowMissingColumns=True,
        )
        .fillna(0)
        .groupBy("feature")
        .agg(
            F.sum("flagged").alias("newly_flagged"),
            F.sum("passed").alias("newly_passed"),
            costs.of(F.sum("more_fp"), F.sum("more_fn")).alias("cost_change"),
            safe_divide(F.sum("shift"), F.sum("rows")).alias("mean_abs_score_change"),
        )
    )


def _compute_batch_ablation(
    deployment: Deployment, inputs: FeatureArrays, is_fraud: np.ndarray
) -> Iterator[dict]:
    """Yield the effect of zeroing each feature in one batch, re-evaluating only the trees that split on it."""
    model = deployment.model
    outputs = [tree.outputs(inputs) for tree in model.trees]
    scores = probability(sum(outputs))
    for feature in dict.fromkeys(model.features):
        feature_indices = {
            i for i, name in enumerate(model.features) if name == feature
        }
        ablated_inputs = [
            np.zeros_like(values) if i in feature_indices else values
            for i, values in enumerate(inputs)
        ]
        margins = sum(
            (
                output
                if feature_indices.isdisjoint(tree.split_feature)
                else tree.outputs(ablated_inputs)
            )
            for tree, output in zip(model.trees, outputs)
        )
        ablated_scores = probability(margins)
        decision_deltas = (ablated_scores >= deployment.threshold).astype(np.int64) - (
            scores >= deployment.threshold
        )
        yield {
            "feature": feature,
            "rows": len(decision_deltas),
            "shift": np.abs(ablated_scores - scores).sum(),
            "flagged": np.sum(decision_deltas > 0),
            "passed": np.sum(decision_deltas < 0),
            "more_fp": decision_deltas[~is_fraud].sum(),
            "more_fn": -decision_deltas[is_fraud].sum(),
        }
