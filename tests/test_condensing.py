"""Test that condensed counts preserve full-data statistics, using NumPy on a range of synthetic distributions."""

import numpy as np
import pyarrow as pa
import pytest

from cardrisk.operators import condensing, distances
from cardrisk.operators.condensing import (
    compute_condensed_counts,
    where_gap_may_peak,
    where_sides_may_cross,
)
from cardrisk.operators.drift import kolmogorov_smirnov_drift, wasserstein_drift
from cardrisk.operators.drift_over_time import BaselineBins
from cardrisk.operators.drift_report import DatasetComparison
from cardrisk.runtime import stage
from tests.support import assert_same_rows, collect_rows


def make_sample_columns(seed: int, size: int, shift: float) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    edge_values = rng.choice([np.nan, np.inf, -np.inf, -0.0, 0.0, 1e15, -1e-300], size)
    return {
        "steady": rng.normal(size=size),
        "moved": rng.normal(0.3 * shift, size=size),
        "widened": rng.normal(0, 1 + shift, size),
        "apart": rng.random(size) + 50 * shift,
        "money": rng.lognormal(3 + shift / 9, 2, size).round(2),
        "hot value": np.where(
            rng.random(size) < 1 / 3, 0.25, rng.normal(0.1 * shift, size=size)
        ),
        "far from zero": 1e6 + rng.normal(0.2 * shift, size=size),
        "with.odd": np.where(
            rng.random(size) < 0.2, edge_values, rng.normal(0.2 * shift, size=size)
        ),
        "five values": rng.choice(
            [0, 1e-9, 2e-9, 3, 4],
            size,
            p=[0.2 + shift / 9, 0.2, 0.2, 0.2, 0.2 - shift / 9],
        ),
        "six values": rng.choice([0, 1, 1 + 1e-9, 1 + 2e-9, 1 + 3e-9, 2], size),
        "constant": np.ones(size),
    }


BASELINE = make_sample_columns(1, 3000, 0)
CURRENT = make_sample_columns(2, 5000, 1)
COLUMN_NAMES = list(BASELINE)


def sorted_finite_values(values: np.ndarray) -> np.ndarray:
    return np.sort(values[np.isfinite(values)])


def compute_cdf_gaps_and_widths(
    baseline: np.ndarray, current: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    baseline, current = sorted_finite_values(baseline), sorted_finite_values(current)
    points = np.union1d(baseline, current)
    cdfs = [
        np.searchsorted(sample, points, "right") / len(sample)
        for sample in (baseline, current)
    ]
    return np.abs(cdfs[0] - cdfs[1]), np.diff(points, append=points[-1])


@pytest.fixture(scope="module")
def sides(sliced_spark):
    return [
        stage(sliced_spark.createDataFrame(pa.table(columns)))
        for columns in (BASELINE, CURRENT)
    ]


@pytest.fixture(params=[condensing.MAX_BINS, 100, 1])
def any_bins(request, monkeypatch):
    """Run with fine, coarse and degenerate binning, all of which must give the same result."""
    monkeypatch.setattr(condensing, "MAX_BINS", request.param)


def test_wasserstein_distances_are_exact(sides, any_bins):
    for row in collect_rows(wasserstein_drift(*sides, COLUMN_NAMES)):
        name = row["column_name"]
        distance = np.dot(*compute_cdf_gaps_and_widths(BASELINE[name], CURRENT[name]))
        assert (row["n_baseline"], row["n_current"]) == (
            len(sorted_finite_values(BASELINE[name])),
            len(sorted_finite_values(CURRENT[name])),
        )
        assert row["distance"] == pytest.approx(distance, rel=1e-9), name
        assert row["drift_score"] == pytest.approx(
            distance / max(sorted_finite_values(BASELINE[name]).std(), 0.001), rel=1e-9
        ), name


def test_ks_statistics_are_exact(sides, any_bins):
    actual = {
        row["column_name"]: row["statistic"]
        for row in collect_rows(kolmogorov_smirnov_drift(*sides, COLUMN_NAMES))
    }
    assert actual == {
        name: compute_cdf_gaps_and_widths(BASELINE[name], CURRENT[name])[0].max()
        for name in COLUMN_NAMES
    }


def test_deciles_are_exact(sides, any_bins):
    expected = {name: sorted_finite_values(values) for name, values in BASELINE.items()}
    expected = {
        name: [xs[(len(xs) * k + 9) // 10 - 1] for k in range(1, 10)]
        for name, xs in expected.items()
    }
    assert BaselineBins.of(sides[0], COLUMN_NAMES).edges == expected


def test_each_period_is_compared_with_full_baseline(sides):
    baseline_df, current_df = sides
    periods = (CURRENT["apart"] * 1000).astype(int) % 3
    current_df = current_df.selectExpr("*", "int(apart * 1000) % 3 AS period")
    counts_df = compute_condensed_counts(
        baseline_df, current_df, COLUMN_NAMES, where_sides_may_cross, periods=3
    )
    actual = collect_rows(
        distances.wasserstein_distance(counts_df, ["column_name", "period"])
    )
    assert len(actual) == 3 * len(COLUMN_NAMES)
    for row in actual:
        name = row["column_name"]
        distance = np.dot(
            *compute_cdf_gaps_and_widths(
                BASELINE[name], CURRENT[name][periods == row["period"]]
            )
        )
        assert row["distance"] == pytest.approx(distance, rel=1e-9), name


def test_condensing_preserves_drift_method_and_result(spark, sides):
    uncondensed_dfs = [
        spark.createDataFrame(pa.table(columns)) for columns in (BASELINE, CURRENT)
    ]
    condensed, uncondensed = (
        collect_rows(DatasetComparison(*dfs, COLUMN_NAMES).verdicts())
        for dfs in (sides, uncondensed_dfs)
    )
    assert_same_rows(condensed, uncondensed)
    assert {
        row["column_name"] for row in uncondensed if row["method"] == "jensen_shannon"
    } == {"five values", "constant"}


@pytest.mark.parametrize("detail", [where_sides_may_cross, where_gap_may_peak])
def test_condensing_reduces_rows_to_sort_for_drifted_column(sides, detail):
    assert (
        compute_condensed_counts(*sides, ["moved"], detail).count() < (3000 + 5000) / 3
    )
