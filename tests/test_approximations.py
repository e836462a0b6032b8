"""Test that sketch-based queries stay within their documented error bounds of the exact results."""

import bisect

import pytest

from cardrisk.plans import drift, evaluation, monitoring
from cardrisk.plans.sql import load_sql
from tests.support import run_duckdb_query, collect_rows


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def query_exact_results(data_dir: str, sql: str, *key_columns: str) -> dict:
    return {
        tuple(row[name] for name in key_columns): row
        for row in run_duckdb_query(data_dir, sql).to_pylist()
    }


def assert_within_rank_error(
    value: float, quantile: float, sorted_values: list[float]
) -> None:
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_latency_percentiles(spark, data_dir):
    sql = """SELECT date_trunc('hour', ts) AS hour, list(latency_ms ORDER BY latency_ms) AS latencies
        FROM transactions_scored WHERE latency_ms IS NOT NULL GROUP BY ALL"""
    exact_by_hour = query_exact_results(data_dir, sql, "hour")
    for row in collect_rows(monitoring.latency_percentiles_approx(spark, data_dir)):
        latencies = exact_by_hour.pop((row["hour_start"],))["latencies"]
        assert (
            row["n_latencies"] == len(latencies)
            and row["p50_ms"] <= row["p95_ms"] <= row["p99_ms"]
        )
        for percentile in (50, 95, 99):
            assert_within_rank_error(
                row[f"p{percentile}_ms"], percentile / 100, latencies
            )
    assert not exact_by_hour


def test_baseline_percentiles(spark, data_dir):
    sql = f"""WITH inputs AS (FROM features_baseline) SELECT feature, list(x ORDER BY x) AS xs
        FROM ({load_sql("shared/input_cells")}) WHERE isfinite(x) GROUP BY ALL"""
    exact_by_feature = query_exact_results(data_dir, sql, "feature")
    quantiles = collect_rows(
        drift.baseline_quantiles_approx(spark, data_dir), "feature", "percentile"
    )
    assert len(quantiles) == 99 * len(exact_by_feature)
    assert quantiles == sorted(
        quantiles, key=lambda row: (row["feature"], row["value"])
    )
    for row in quantiles:
        values = exact_by_feature[row["feature"],]["xs"]
        assert row["n_values"] == len(values)
        assert_within_rank_error(row["value"], row["percentile"] / 100, values)


def test_distinct_cards(spark, data_dir):
    sql = """SELECT day, count(*) FILTER (ts::DATE = day) AS n_decisions,
            count(DISTINCT card_id) FILTER (ts::DATE = day) AS cards,
            count(DISTINCT card_id) FILTER (ts::DATE = day AND is_fraud) AS flagged_cards,
            count(DISTINCT card_id) AS cards_7d, count(DISTINCT card_id) FILTER (is_fraud) AS flagged_cards_7d
        FROM (SELECT DISTINCT ts::DATE AS day FROM transactions_scored)
        JOIN transactions_scored ON ts::DATE BETWEEN day - 6 AND day GROUP BY day"""
    exact_by_day = query_exact_results(data_dir, sql, "day")
    for row in collect_rows(monitoring.distinct_cards_approx(spark, data_dir)):
        expected = exact_by_day.pop((row["day"],))
        assert row["n_decisions"] == expected["n_decisions"]
        for name in ("cards", "flagged_cards", "cards_7d", "flagged_cards_7d"):
            assert row[name] == pytest.approx(expected[name], rel=0.03)
    assert not exact_by_day


def test_daily_roc_auc(spark, data_dir):
    sql = f"""WITH labelled AS ({load_sql("shared/labelled")}),
        scored AS (SELECT {{'day': day, 'version': model_version}} AS grp, * FROM labelled)
        SELECT grp.day, grp.version, n_fraud, n_legit, roc_auc FROM ({load_sql("shared/ranking")})"""
    exact_by_group = query_exact_results(data_dir, sql, "day", "version")
    for row in collect_rows(evaluation.roc_auc_approx(spark, data_dir)):
        expected = exact_by_group.pop((row["day"], row["model_version"]))
        for name in ("n_fraud", "n_legit", "roc_auc"):
            assert row[name] == pytest.approx(expected[name], abs=0.003)
    assert not exact_by_group


def test_daily_drift_screen(spark, data_dir):
    sql = f"""WITH sides AS ({load_sql("shared/side_values")}),
        days AS (SELECT DISTINCT ts::DATE AS day FROM transactions_raw),
        samples AS (
            SELECT {{'day': days.day, 'name': column_name}} AS grp, is_current, x FROM days, sides WHERE NOT is_current
            UNION ALL SELECT {{'day': day, 'name': column_name}}, is_current, x FROM sides WHERE is_current
        )
        SELECT day, column_name, coalesce(n_current, 0) AS n_current, statistic
        FROM (FROM days, ({load_sql("shared/measures")}))
        LEFT JOIN ({load_sql("shared/numeric_tests")}) ON grp.day = day AND grp.name = column_name"""
    exact_by_group = query_exact_results(data_dir, sql, "day", "column_name")
    for row in collect_rows(drift.daily_drift_screen_approx(spark, data_dir)):
        expected = exact_by_group.pop((row["day"], row["column_name"]))
        assert row["n_current"] == expected["n_current"]
        assert row["ks_statistic"] == pytest.approx(expected["statistic"], abs=0.01)
    assert not exact_by_group
