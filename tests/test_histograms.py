"""Test histogram-based training on packed rows: one job per tree level, and identical trees for any aggregation plan."""

import gc
from contextlib import closing
from dataclasses import replace
from itertools import islice

import numpy as np
import pytest
from pyspark import SparkContext

from cardrisk.models import boosting, histograms
from cardrisk.models.boosting import BoostingSettings, TrainingSet
from cardrisk.models.trees import Tree
from cardrisk.schemas import FEATURES
from tests.fitting import make_feature_table, jobs_of

SETTINGS = BoostingSettings(max_rounds=3, max_leaves=8)


def test_runs_one_job_per_tree_level(spark):
    with closing(
        TrainingSet.of(make_feature_table(spark), FEATURES).grow(SETTINGS)
    ) as trees, jobs_of(spark) as jobs:
        assert all(len(tree.leaf_value) > 4 for tree in islice(trees, 3))
    assert len(jobs) == 3 * 3


def test_small_blocks_and_multi_stage_aggregation_give_same_trees(spark, monkeypatch):
    settings = replace(SETTINGS, max_leaves=2)
    expected = boosting.fit(make_feature_table(spark), FEATURES, settings)
    monkeypatch.setattr(boosting, "_PARTITION_ROWS", (300, 300))
    monkeypatch.setattr(boosting, "_ROUNDS_PER_CACHE", 1)
    monkeypatch.setattr(histograms, "_BLOCK_ROWS", 100)
    monkeypatch.setattr(histograms, "_FAN_IN", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    assert boosting.fit(make_feature_table(session), FEATURES, settings) == expected


@pytest.mark.parametrize("bins", [255, 600])
def test_infinite_and_missing_values_stay_distinct_when_all_bins_are_used(spark, bins):
    x_expr = "CASE id % 10 WHEN 0 THEN double('inf') WHEN 1 THEN double('-inf') WHEN 2 THEN NULL ELSE id END AS x"
    df = spark.range(2000).selectExpr("id", "int(id % 10 = 0) AS label", x_expr)
    model = boosting.fit(df, ["x"], replace(SETTINGS, max_leaves=2, bins=bins))
    assert list(model.scores([np.array([np.inf, -np.inf, np.nan, 1e300])]) > 0.5) == [
        True,
        False,
        False,
        False,
    ]


def test_blocks_are_decoded_before_caching(spark, monkeypatch):
    original_leaf_histograms = boosting.leaf_histograms
    block_states = set()

    def spy_leaf_histograms(blocks, *args):
        block_states.update(
            (blocks.is_cached, block_type) for block_type in blocks.map(type).collect()
        )
        return original_leaf_histograms(blocks, *args)

    monkeypatch.setattr(boosting, "leaf_histograms", spy_leaf_histograms)
    boosting.fit(make_feature_table(spark), FEATURES, replace(SETTINGS, max_rounds=1))
    assert block_states == {(True, dict)}


def test_workers_have_few_gc_tracked_objects_per_level(spark, monkeypatch):
    original_total = histograms._total
    object_counts = []

    def spy_total(partial_sums):
        object_counts.extend(
            partial_sums.map(lambda _: len(gc.get_objects())).collect()
        )
        return original_total(partial_sums)

    monkeypatch.setattr(histograms, "_total", spy_total)
    boosting.fit(make_feature_table(spark), FEATURES, replace(SETTINGS, max_rounds=1))
    assert 0 < max(object_counts) < 25_000


@pytest.mark.parametrize(
    "highest_code, highest_limit",
    [(255, 254), (255, 255), (255, 600), (600, 254), (600, 600)],
)
def test_binned_rows_reach_same_leaves_as_raw_values(highest_code, highest_limit):
    split_values = [128, highest_limit, 1, 200]
    missing_left = [False, False, True, True]
    tree_fields = [
        [0, 1, 2, 1],
        split_values,
        missing_left,
        [1, 2, -1, -4],
        [3, -3, -2, -5],
        [1.0, 2.0, 3.0, 4.0, 5.0],
    ]
    bin_codes = np.random.default_rng(0).choice(
        [0, 1, 2, 128, 129, 200, 201, 254, highest_code], (3, 2001)
    )
    expected = Tree(*tree_fields).outputs(np.where(bin_codes == 0, np.nan, bin_codes))
    assert list(
        histograms._build_tree_predictor(*tree_fields)(
            bin_codes.astype(np.min_scalar_type(highest_code))
        )
    ) == list(expected)


def test_tasks_per_level_are_capped_at_core_count_without_changing_sums(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "_PARTITION_ROWS", (125, 125))
    training_set = TrainingSet.of(make_feature_table(spark), FEATURES)
    original_total = histograms._total
    task_counts = []
    sums = []

    def spy_total(partial_sums):
        task_counts.append(partial_sums.getNumPartitions())
        sums.append((result := original_total(partial_sums)).tobytes())
        return result

    monkeypatch.setattr(histograms, "_total", spy_total)
    for cores in (12, 5):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        training_set.fit(SETTINGS)
    assert task_counts == [12] * 9 + [4] * 9 and sums[:9] == sums[9:]
