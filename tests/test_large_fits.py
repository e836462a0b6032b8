"""Test that training on large tables aggregates every training row in every round, in one Spark job per tree level."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cardrisk.jobs import experiments, lifecycle, training
from cardrisk.models import boosting
from cardrisk.models.boosting import BoostingSettings
from cardrisk.models.histograms import ROWS
from cardrisk.operators.splits import with_random_split, with_random_split_by_cutoffs
from cardrisk.schemas import FEATURES, VELOCITY_FEATURES
from cardrisk.sources.model_store import ModelStore
from tests.fitting import make_feature_table
from tests.support import pairwise_auc, collect_rows

SETTINGS = BoostingSettings(max_rounds=3, max_leaves=4, feature_share=1.0)


@pytest.fixture
def rows_per_tree(monkeypatch):
    """Record the root row count of every tree built from histograms during the test."""
    original_leaf_histograms = boosting.leaf_histograms
    levels = []
    root_row_counts = []

    def spy_leaf_histograms(blocks, pending, loss, width, features, tree, leaves):
        result = original_leaf_histograms(
            blocks, pending, loss, width, features, tree, leaves
        )
        levels.append(leaves)
        if tree is None:
            root_row_counts.append(result[0, ROWS, 0].sum())
        return result

    monkeypatch.setattr(boosting, "leaf_histograms", spy_leaf_histograms)
    yield root_row_counts
    assert len(levels) <= SETTINGS.depth * len(root_row_counts)


def test_published_trees_are_independent_of_file_layout(spark, tmp_path, rows_per_tree):
    def publish_and_collect_rounds(n_files: int) -> list[dict]:
        make_feature_table(spark).repartition(n_files).write.parquet(
            path := f"{tmp_path}/features{n_files}"
        )
        return collect_rows(
            training.publish(spark, path, f"{tmp_path}/models", settings=SETTINGS),
            "tree_no",
        )

    assert publish_and_collect_rounds(1) == publish_and_collect_rounds(7)
    assert rows_per_tree == [1200] * 6


def test_fit_and_tune_trains_on_all_non_validation_rows(spark, tmp_path, rows_per_tree):
    df = make_feature_table(spark)
    store = ModelStore(spark, str(tmp_path))
    training.fit_and_tune(
        df.filter("id < 1000"), df.filter("id >= 1000"), store, "v1", SETTINGS
    )
    assert rows_per_tree == [800] * 3 and 0 < store.deployment("v1").threshold < 1


def test_offline_pipeline_trains_on_all_older_non_validation_rows(
    spark, tmp_path, rows_per_tree
):
    # Synthetic payments.
    source_path = tmp_path / "payments.csv"
    source_path.write_text(
        "Time,Amount,Class\n"
        + "".join(f"{i},{i % 5},{int(i % 5 == 4)}\n" for i in range(500))
    )
    decisions = collect_rows(
        lifecycle.run_offline_pipeline(
            spark, str(source_path), str(tmp_path / "run"), settings=SETTINGS
        )
    )
    assert rows_per_tree == [320] * 3 and pairwise_auc(decisions) == 1


def test_large_throwaway_models_match_mllib(spark, sliced_spark, rows_per_tree):
    v1_with_nulls = F.when(F.col("id") % 9 > 0, F.col("v1"))
    mllib_model, histogram_model = (
        boosting.fit_throwaway(
            make_feature_table(session).withColumn("v1", v1_with_nulls),
            FEATURES,
            replace(SETTINGS, max_rounds=10),
        )
        for session in (spark, sliced_spark)
    )
    inputs = np.array(
        make_feature_table(spark)
        .withColumn("v1", v1_with_nulls)
        .select(*FEATURES)
        .collect(),
        dtype=float,
    ).T
    assert histogram_model.scores(inputs) == pytest.approx(
        mllib_model.scores(inputs), abs=1e-12
    )
    assert rows_per_tree == [1500] * 10


def test_walk_forward_trains_each_week_on_all_earlier_rows(sliced_spark, rows_per_tree):
    scored_rows = collect_rows(
        experiments.walk_forward(make_feature_table(sliced_spark, 2100), SETTINGS)
    )
    assert sorted(rows_per_tree) == [700] * 3 + [1400] * 3
    assert len(scored_rows) == 1400 and pairwise_auc(scored_rows) > 0.85


def test_cross_validation_trains_each_candidate_on_all_rows_of_other_folds(
    sliced_spark, rows_per_tree
):
    result = experiments.cross_validate(
        make_feature_table(sliced_spark), leaf_limits=(2, 4), settings=SETTINGS
    )
    assert (len(rows_per_tree), sum(rows_per_tree)) == (12 * 3, 12 * 3 * 1000)
    assert result.findings.filter("is_best").first().max_leaves == 4


def test_ablation_trains_both_models_on_all_older_rows(sliced_spark, rows_per_tree):
    df = make_feature_table(sliced_spark).withColumn(
        VELOCITY_FEATURES[0], F.col("label").cast("double")
    )
    scores = collect_rows(experiments.ablate_velocity(df, SETTINGS).scores)
    assert rows_per_tree == [1200] * 6
    assert (
        0.85
        < pairwise_auc(scores, "score_without_velocity")
        < pairwise_auc(scores, "score_full")
        == 1
    )


def test_adversarial_validation_trains_on_all_non_test_rows(
    sliced_spark, rows_per_tree
):
    df = make_feature_table(sliced_spark)
    result = experiments.run_adversarial_validation(
        df, df.withColumn("v3", F.col("v3") + 0.5), SETTINGS
    )
    assert rows_per_tree == [2400] * 3 and result.findings.first().roc_auc > 0.8


def test_adversarial_validation_does_not_materialise_input_features(
    sliced_spark, monkeypatch
):
    original_write = DataFrameWriter.parquet
    written_paths = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_paths.append(path) or original_write(writer, path),
    )
    df = make_feature_table(sliced_spark, 300)
    assert (
        experiments.run_adversarial_validation(
            df, df, replace(SETTINGS, max_rounds=1)
        ).scores.count()
        == 600
    )
    assert written_paths and not any(
        "v1" in sliced_spark.read.parquet(path).columns for path in written_paths
    )


@pytest.mark.parametrize(
    "key, strata", [("id", 3), ("nullif(id % 7, 0)", 3), ("id", 40)]
)
def test_split_by_cutoffs_matches_random_split(spark, key, strata):
    df = spark.range(500).selectExpr(
        f"nullif(id % {strata}, 0) AS label", f"{key} AS id"
    )
    assert Counter(with_random_split_by_cutoffs(df).collect()) == Counter(
        with_random_split(df).collect()
    )
