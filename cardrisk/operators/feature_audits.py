"""Measure velocity feature skew between training, serving and monitoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.features import (
    CURRENT_WINDOW_ROWS,
    build_cold_start_window,
    find_current_window_cutoff,
    build_warm_start_window,
)
from cardrisk.operators.frames import aggregate_by_name
from cardrisk.operators.requests import FIELD_NAMES
from cardrisk.operators.velocity import (
    with_velocity_as_of,
    velocity_on_arrival,
    with_velocity,
)
from cardrisk.schemas import VELOCITY_FEATURES, VELOCITY_FIELDS

CHANGE_TOLERANCE = 0.001


def compute_cold_start_bias(
    payments: DataFrame, limit: int = CURRENT_WINDOW_ROWS
) -> DataFrame:
    """Compare the cold-start and warm-start values of each velocity feature over the latest `limit` payments."""
    cutoff = find_current_window_cutoff(payments, limit)
    return _compare_feature_versions(
        cold=build_cold_start_window(payments, cutoff),
        warm=build_warm_start_window(payments, cutoff),
    )


def compute_lookahead_bias(payments: DataFrame) -> DataFrame:
    """Compare each velocity feature's values at arrival with its final values, which include late-arriving payments."""
    return _compare_feature_versions(
        arrival=velocity_on_arrival(payments), final=with_velocity(payments)
    )


def _compare_feature_versions(**versions: DataFrame) -> DataFrame:
    """For each velocity feature, count the payments that differ between two versions and compute each version's mean."""

    def build_aggs(feature: str) -> dict[str, Column]:
        left_col, right_col = (F.col(version)[feature] for version in versions)
        return {
            "n_rows": F.count("*"),
            "n_changed": F.count_if(F.abs(left_col - right_col) > CHANGE_TOLERANCE),
            **{
                f"mean_{version}": F.avg(values)
                for version, values in zip(versions, (left_col, right_col))
            },
        }

    left_df, right_df = (
        df.select("id", F.struct(*VELOCITY_FEATURES).alias(name))
        for name, df in versions.items()
    )
    return aggregate_by_name(
        left_df.join(right_df, "id"),
        "feature",
        {name: build_aggs(name) for name in VELOCITY_FEATURES},
    )


def with_rebuilt_velocity(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Recompute the velocity fields of parsed requests from `history`, keeping the originals in a `served` struct."""
    return with_velocity_as_of(
        requests.withColumn("served", F.struct(*VELOCITY_FIELDS)), history
    )


def compute_serving_skew(requests: DataFrame, history: DataFrame) -> DataFrame:
    """For each velocity field, report how often callers send it and how far it deviates from the recomputed value."""

    def build_aggs(index: int, field: str) -> dict[str, Column]:
        served = F.col("served")[field]
        rebuilt = F.col(field)
        is_absent = F.col("absent_velocity")[index]
        return {
            "n_sent": F.count_if(served.isNotNull() & ~is_absent),
            "n_absent": F.count_if(is_absent),
            "n_null": F.count_if(served.isNull()),
            "mean_served": F.avg(served),
            "mean_rebuilt": F.avg(F.when(served.isNotNull(), rebuilt)),
            "mean_abs_diff": F.avg(F.abs(served - rebuilt)),
        }

    aggs_by_field = {
        FIELD_NAMES[field]: build_aggs(index, field)
        for index, field in enumerate(VELOCITY_FIELDS)
    }
    return aggregate_by_name(
        with_rebuilt_velocity(requests, history), "field", aggs_by_field
    )
