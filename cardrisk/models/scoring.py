"""Score batch and streaming DataFrames with a `TreeModel`.

Trees are evaluated in NumPy on Arrow batches, without a shuffle. As SQL expressions, a model with a few hundred splits
would exceed the JVM's method size limit for compilation, and planning time would grow with every tree.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import double_array, struct_array
from cardrisk.functions.confusion import flagged
from cardrisk.models.trees import Deployment, Tree, TreeModel, to_feature_arrays
from cardrisk.schemas import require_columns


def build_input_vector(df: DataFrame, model: TreeModel) -> Column:
    """Build the feature array in model order. One array transfers to Python much faster than a column per feature."""
    require_columns(df, model.features, "the table to score")
    return double_array(model.features)


def to_list_array(columns: Sequence[np.ndarray]) -> pa.ListArray:
    """Stack equal-length arrays into an Arrow list array with one list per row."""
    values = np.column_stack(columns)
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, len(columns), dtype=np.int32), values.ravel()
    )


def coalesce_batches(
    min_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[dict[str, pa.Array]]:
    """Concatenate consecutive batches into column dicts of at least `min_rows` rows. The last may be smaller."""
    batch_iter = filter(len, batches)
    for first_batch in batch_iter:
        buffer, n_rows = [first_batch], len(first_batch)
        while n_rows < min_rows and (next_batch := next(batch_iter, None)) is not None:
            buffer.append(next_batch)
            n_rows += len(next_batch)
        yield {
            name: pa.concat_arrays([batch[name] for batch in buffer])
            for name in first_batch.schema.names
        }


def with_score(
    df: DataFrame,
    model: TreeModel,
    output_col: str = "score",
    inputs: Column | None = None,
) -> DataFrame:
    """Add the fraud probability. Features are read from the `inputs` array if given, otherwise by column name."""

    @F.arrow_udf("double")
    def score_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(model.scores(to_feature_arrays(vectors)))

    return df.withColumn(
        output_col,
        score_udf(build_input_vector(df, model) if inputs is None else inputs),
    )


def with_decision(
    df: DataFrame, deployment: Deployment, inputs: Column | None = None
) -> DataFrame:
    """Add `score`, `threshold`, `is_fraud` and `model_version`."""
    return with_score(df, deployment.model, inputs=inputs).withColumns(
        {
            "threshold": F.lit(deployment.threshold),
            "is_fraud": flagged("score", deployment.threshold),
            "model_version": F.lit(deployment.version),
        }
    )


def with_decisions_per_model(
    df: DataFrame, deployments: Sequence[Deployment], keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` and the `with_decision` columns, one row per input row and model, in a single pass."""
    cols_by_version = {}
    for i, deployment in enumerate(deployments):
        df = with_score(df, deployment.model, f"_score_{i}")
        cols_by_version[deployment.version] = {
            "score": F.col(f"_score_{i}"),
            "threshold": F.lit(deployment.threshold),
        }
    exploded_df = df.select(
        *keep_cols, F.inline(struct_array("model_version", cols_by_version))
    )
    return exploded_df.withColumn("is_fraud", flagged("score", F.col("threshold")))


def predict_margin(
    trees: Sequence[Tree], inputs: Column, base_margin: Column
) -> Column:
    """Return `base_margin` plus the summed outputs of the trees."""

    @F.arrow_udf("double")
    def margin_udf(vectors: pa.Array, base_margins: pa.Array) -> pa.Array:
        columns = to_feature_arrays(vectors)
        return pa.array(
            sum((tree.outputs(columns) for tree in trees), base_margins.to_numpy())
        )

    return margin_udf(inputs, base_margin)


def with_leaf_indices(df: DataFrame, model: TreeModel) -> DataFrame:
    """Add `leaves`, an array with the row's leaf index in each tree."""

    @F.arrow_udf("array<int>")
    def leaf_indices_udf(vectors: pa.Array) -> pa.Array:
        inputs = to_feature_arrays(vectors)
        return to_list_array(
            [tree.leaves(inputs).astype(np.int32) for tree in model.trees]
        )

    return df.withColumn("leaves", leaf_indices_udf(build_input_vector(df, model)))
