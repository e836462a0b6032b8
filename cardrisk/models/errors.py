"""Error analysis: break down a model's misclassifications by feature and decile band."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import numeric_array_lit, double_array, alias_columns
from cardrisk.functions.confusion import Costs, confusion_counts
from cardrisk.functions.numbers import is_finite
from cardrisk.models.scoring import with_decision
from cardrisk.models.trees import Deployment
from cardrisk.operators.quantiles import exact_quantiles

NUM_BANDS = 10

# Round before banding so that sums that differ only by floating-point error land in the same band.
_DECIMALS = 6


def compute_errors_by_band(
    datasets: Mapping[str, DataFrame],
    baseline: DataFrame,
    features: Sequence[str],
    deployment: Deployment,
    costs: Costs = Costs(),
) -> DataFrame:
    """Compute confusion counts and cost on labelled rows per `side` (the dataset name), `feature` and `band`.

    Bands 0 to 9 are bounded by the baseline's exact deciles and include their `upper_edge`. Band -1 holds missing
    and infinite values. Rows are scored once, and only counts are shuffled.
    """
    quantiles = exact_quantiles(baseline, features, NUM_BANDS)
    n_edges = NUM_BANDS - 1
    raw_edges = numeric_array_lit(
        edge for name in features for edge in quantiles.get(name, [None] * n_edges)
    )
    (rounded,) = (
        baseline.sparkSession.range(1)
        .select(F.transform(raw_edges, lambda edge: F.round(edge, _DECIMALS)))
        .first()
    )
    edges = numeric_array_lit(rounded)
    offset = F.col("place") * n_edges
    value = F.col("value")
    band = F.col("band")
    n_edges_below = sum(
        F.when(F.get(edges, offset + i) < value, 1).otherwise(0) for i in range(n_edges)
    )

    def score_and_unpivot(name: str, df: DataFrame) -> DataFrame:
        scored_df = with_decision(df.filter(F.isnotnull("label")), deployment)
        feature_values = F.posexplode(double_array(features)).alias("place", "value")
        return scored_df.select(
            F.lit(name).alias("side"), "label", "is_fraud", feature_values
        )

    return (
        reduce(
            DataFrame.union,
            (score_and_unpivot(name, df) for name, df in datasets.items()),
        )
        .withColumn("value", F.round(value, _DECIMALS))
        .groupBy(
            "side",
            "place",
            F.when(is_finite(value), n_edges_below).otherwise(-1).alias("band"),
        )
        .agg(F.struct(*alias_columns(confusion_counts())).alias("counts"))
        .select(
            "side",
            F.get(F.lit(list(features)), "place").alias("feature"),
            band,
            F.when(band.between(0, n_edges - 1), F.get(edges, offset + band)).alias(
                "upper_edge"
            ),
            "counts.*",
        )
        .withColumn("cost", costs.of())
    )
