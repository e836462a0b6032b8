"""Adapt a model to new payments by refitting its leaf values while keeping its splits fixed."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.columns import double_array_lit
from cardrisk.functions.confusion import is_fraud_label
from cardrisk.functions.numbers import is_true, logistic
from cardrisk.models.scoring import with_leaf_indices
from cardrisk.models.trees import Tree, TreeModel
from cardrisk.operators.splits import balanced_weight
from cardrisk.runtime import create_small_dataframe, stage

_ROUNDS_PER_STAGE = 15


@dataclass(frozen=True)
class RefitResult:
    """The refitted model and the row count for each leaf of each tree."""

    model: TreeModel
    leaf_rows: Sequence[Sequence[int]]

    def leaf_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per leaf with its row count and refitted value."""
        records = (
            {
                "tree_no": tree_no,
                "leaf_no": leaf_no,
                "n_rows": n_rows,
                "leaf_value": value,
            }
            for tree_no, (tree, leaf_counts) in enumerate(
                zip(self.model.trees, self.leaf_rows), 1
            )
            for leaf_no, (n_rows, value) in enumerate(zip(leaf_counts, tree.leaf_value))
        )
        return create_small_dataframe(
            spark, records, "tree_no int, leaf_no int, n_rows bigint, leaf_value double"
        )


def refit_leaves(
    features: DataFrame, model: TreeModel, learning_rate: float = 0.05, l2: float = 1.0
) -> RefitResult:
    """Refit the trees in order from margin 0, setting each leaf to the Newton step of the class-balanced log loss.

    Leaf indices are computed once. Each round is then a single aggregation over the staged margin and the leaf indices
    of a block of trees. Margins are staged again after each block, so the cost per round does not grow with the model.
    """
    y = is_true(is_fraud_label()).cast("int")
    df = with_leaf_indices(features, model).select(
        y.alias("y"), F.lit(0.0).alias("margin"), "leaves"
    )
    refitted = []
    for block in batched(model.trees, _ROUNDS_PER_STAGE):
        leaf_cols = {f"leaf_{i}": F.col("leaves")[i] for i in range(len(block))}
        remaining_leaves = F.slice("leaves", len(block) + 1, len(model.trees))
        df = stage(df.withColumns({**leaf_cols, "leaves": remaining_leaves}))
        results, margin = _refit_tree_block(
            df, block, _newton_step(df, learning_rate, l2)
        )
        refitted += results
        df = df.select("y", margin.alias("margin"), "leaves")
    return RefitResult(
        TreeModel(model.features, [tree for tree, _ in refitted]),
        [counts for _, counts in refitted],
    )


def _newton_step(df: DataFrame, learning_rate: float, l2: float) -> Column:
    """Build the aggregate expression for a leaf's class-balanced Newton step from labels `y` and probabilities `p`."""
    y, p = F.col("y"), F.col("p")
    weight = balanced_weight(y == 1, *df.agg(F.count("*"), F.count_if(y == 1)).first())
    return -learning_rate * F.sum(weight * (p - y)) / (F.sum(weight * p * (1 - p)) + l2)


def _refit_tree_block(
    df: DataFrame, block: Sequence[Tree], newton_step: Column
) -> tuple[list[tuple[Tree, list[int]]], Column]:
    """Refit a block of trees. Return each tree with its leaf row counts, and the updated margin expression.

    Rounds differ only in array literals, which are not inlined in generated code, so Spark compiles that code once.
    To keep it identical, trees not yet refitted contribute zeros and the round index is also passed as an array.
    """
    leaf_cols = [F.col(f"leaf_{i}") for i in range(len(block))]
    outputs = [
        F.get(double_array_lit([0.0] * len(tree.leaf_value)), leaf)
        for tree, leaf in zip(block, leaf_cols)
    ]
    current_leaf = F.get(F.array(*leaf_cols), "round").alias("leaf")
    results = []
    for i, tree in enumerate(block):
        p = logistic(sum(outputs, F.col("margin")))
        scored_df = df.select("*", F.explode(F.lit([i])).alias("round")).select(
            current_leaf, "y", p.alias("p")
        )
        leaf_values = [0.0] * len(tree.leaf_value)
        leaf_counts = [0] * len(tree.leaf_value)
        for leaf, count, value in (
            scored_df.groupBy("leaf").agg(F.count("*"), newton_step).collect()
        ):
            leaf_counts[leaf], leaf_values[leaf] = count, value
        outputs[i] = F.get(double_array_lit(leaf_values), leaf_cols[i])
        results.append((replace(tree, leaf_value=leaf_values), leaf_counts))
    return results, sum(outputs, F.col("margin"))
