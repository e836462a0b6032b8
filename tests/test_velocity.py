import math
import random

import pytest
from pyspark.sql import functions as F

from cardrisk.jobs import features
from cardrisk.operators import trailing
from cardrisk.operators.features import (
    build_cold_start_window,
    build_feature_table,
    find_current_window_cutoff,
    build_warm_start_window,
)
from cardrisk.operators.ordering import accumulate
from cardrisk.operators.velocity import (
    MONITORING_GAP_RULE,
    velocity_on_arrival,
    with_rolling_features,
    with_velocity,
)
from cardrisk.schemas import PAYMENTS_SCHEMA, VELOCITY_FIELDS, DataError
from tests.support import (
    assert_same_rows,
    make_df,
    make_payment,
    get_query_plan,
    collect_rows,
    write_rows,
)

BOUNDARY_PAYMENTS = [
    make_payment(1, 0, "A", 10),
    make_payment(2, 1800, "A", 20),
    make_payment(3, 3600, "A", 30),
    make_payment(4, 3600, "A", 40),
    make_payment(5, 86400, "A", 50),
    make_payment(6, 604800, "A", 60),
    make_payment(7, 2000000, "A", 70),
    make_payment(8, 1800, "B", 0),
]


def reference_velocity_features(
    rows: list[dict], on_arrival: bool = False
) -> list[dict]:
    results = []
    for row in rows:
        history = [
            ((row["ts"] - other["ts"]).total_seconds(), other)
            for other in rows
            if other["card_id"] == row["card_id"]
            and (other["ts"], other["id"]) <= (row["ts"], row["id"])
            and not (on_arrival and other["id"] > row["id"])
        ]
        amounts_1h, amounts_24h, amounts_7d = (
            [other["amount"] for age, other in history if age < hours * 3600]
            for hours in (1, 24, 168)
        )
        gap = min([age for age, other in history if other is not row] + [999999.0])
        mean = math.fsum(amounts_7d) / len(amounts_7d)
        values = (
            gap,
            len(amounts_1h),
            len(amounts_24h),
            math.fsum(amounts_1h),
            math.fsum(amounts_24h),
            mean,
            row["amount"] / (mean + 1e-6),
        )
        results.append(
            {"id": row["id"], **dict(zip(VELOCITY_FIELDS, map(float, values)))}
        )
    return results


def make_shuffled_payments(seed: int, size: int = 400) -> list[dict]:
    rng = random.Random(seed)
    times = [
        rng.randrange(-40, 40) * rng.choice([900, 43200])
        + rng.choice([0, 0, rng.random()])
        for _ in range(size)
    ]
    return [
        make_payment(id, time, rng.choice("AAAABCD"), rng.randrange(-999, 9999) / 100)
        for id, time in enumerate(times)
    ]


def fields(df) -> list[dict]:
    return collect_rows(df.select("id", *VELOCITY_FIELDS), "id")


def test_windows_exclude_lower_bound_and_ties_with_higher_ids(any_spark):
    rows = fields(with_velocity(make_df(any_spark, BOUNDARY_PAYMENTS, PAYMENTS_SCHEMA)))
    assert [row["time_since_prev_tx"] for row in rows] == [
        999999,
        1800,
        1800,
        0,
        82800,
        518400,
        999999,
        999999,
    ]
    assert [row["tx_count_1h"] for row in rows] == [1, 2, 2, 3, 1, 1, 1, 1]
    assert [row["tx_count_24h"] for row in rows] == [1, 2, 3, 4, 4, 1, 1, 1]
    assert [row["amount_sum_1h"] for row in rows] == [10, 30, 50, 90, 50, 60, 70, 0]
    assert [row["amount_sum_24h"] for row in rows] == [10, 30, 60, 100, 140, 60, 70, 0]
    assert [row["amount_avg_7d"] for row in rows] == [10, 15, 20, 25, 30, 40, 70, 0]


def test_48h_window_handles_tied_timestamps(any_spark):
    days = (1, 1, 2, 2, 2, 3, 4, 4, 5, 6)
    payments_df = make_df(
        any_spark,
        [make_payment(id, day * 86400, amount=id) for id, day in enumerate(days)],
        PAYMENTS_SCHEMA,
    )
    rows = collect_rows(with_rolling_features(payments_df, [48]), "id")
    assert [row["amount_sum_48h"] for row in rows] == [
        0,
        1,
        3,
        6,
        10,
        14,
        11,
        18,
        21,
        17,
    ]
    assert (rows[-1]["tx_count_48h"], rows[-1]["amount_avg_48h"]) == (2, 8.5)


def test_monitoring_gaps_default_to_zero_and_are_uncapped(spark):
    rows = fields(
        with_velocity(
            make_df(spark, BOUNDARY_PAYMENTS, PAYMENTS_SCHEMA), MONITORING_GAP_RULE
        )
    )
    assert [row["time_since_prev_tx"] for row in rows] == [
        0,
        1800,
        1800,
        0,
        82800,
        518400,
        1395200,
        0,
    ]


def test_sliced_and_unsliced_results_are_identical(spark, sliced_spark):
    rows = make_shuffled_payments(1)
    unsliced, sliced = (
        fields(with_velocity(make_df(session, rows, PAYMENTS_SCHEMA)))
        for session in (spark, sliced_spark)
    )
    assert unsliced == sliced
    assert_same_rows(unsliced, reference_velocity_features(rows))


def test_features_on_arrival_exclude_higher_ids(any_spark):
    rows = make_shuffled_payments(2)
    assert_same_rows(
        fields(velocity_on_arrival(make_df(any_spark, rows, PAYMENTS_SCHEMA))),
        reference_velocity_features(rows, True),
    )


def test_hot_card_with_single_timestamp_is_evenly_partitioned(sliced_spark):
    result_df = with_velocity(
        make_df(
            sliced_spark, [make_payment(id, 0) for id in range(1, 801)], PAYMENTS_SCHEMA
        )
    )
    assert [row["tx_count_1h"] for row in fields(result_df)] == list(range(1, 801))
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 1 and max(partition_sizes) <= 1.1 * 800 / len(
        partition_sizes
    )


def test_hot_card_time_buckets_are_evenly_partitioned(spark, sliced_spark, monkeypatch):
    rows = [
        make_payment(id, 4000 * id + (id >= 200) * 90 * 86400, amount=id % 7)
        for id in range(400)
    ]
    partition_sizes = []

    def spy_accumulate(*args, **kwargs):
        buckets_df = accumulate(*args, **kwargs)
        partition_sizes.extend(
            row["count"]
            for row in buckets_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return buckets_df

    monkeypatch.setattr(trailing, "accumulate", spy_accumulate)
    unsliced, sliced = (
        fields(
            with_velocity(make_df(session, rows, PAYMENTS_SCHEMA), MONITORING_GAP_RULE)
        )
        for session in (spark, sliced_spark)
    )
    assert unsliced == sliced
    assert len(partition_sizes) > 1 and max(partition_sizes) <= 1.1 * sum(
        partition_sizes
    ) / len(partition_sizes)


@pytest.mark.parametrize("outlier", [1e17, 1e300, math.inf])
def test_expired_outlier_does_not_affect_later_sums(any_spark, outlier):
    rows = [make_payment(0, 5, amount=outlier)] + [
        make_payment(id, 700000 + 400 * id, amount=0.1) for id in range(1, 9)
    ]
    later_rows = fields(with_velocity(make_df(any_spark, rows, PAYMENTS_SCHEMA)))[1:]
    assert [row["amount_sum_1h"] for row in later_rows] == [
        tenths / 10 for tenths in range(1, 9)
    ]


def with_huge_amounts(rows: list[dict]) -> list[dict]:
    amounts = [
        1e30,
        5e12,
        -1e30,
        2.0**24,
        -3e18,
        9.99e11,
        1e300,
        2.0**48 - 0.5,
        -1e300,
        7e25,
        123456789.25,
        -5e12,
    ]
    return [
        row | {"amount": amounts[row["id"] // 9 % 12]} if row["id"] % 9 == 0 else row
        for row in rows
    ]


@pytest.mark.parametrize("on_arrival", [False, True])
def test_huge_amounts_of_any_magnitude_and_sign_are_summed_exactly(
    any_spark, on_arrival
):
    rows = with_huge_amounts(make_shuffled_payments(4, 250))
    rows += [
        make_payment(900, 0, "Z", 1e30),
        make_payment(901, 1, "Z", 0.1),
        make_payment(902, 2, "Z", -1e30),
    ]
    rows += [make_payment(903, 20 * 86400, "Z", 5e12)]
    compute_velocity = velocity_on_arrival if on_arrival else with_velocity
    assert_same_rows(
        fields(compute_velocity(make_df(any_spark, rows, PAYMENTS_SCHEMA))),
        reference_velocity_features(rows, on_arrival),
    )


def test_infinite_amount_affects_only_windows_containing_it(any_spark):
    rows = [
        make_payment(id, 3000 * id, amount=amount)
        for id, amount in enumerate([math.inf, 1, 1, -math.inf, 1, math.inf])
    ]
    sums = [
        row["amount_sum_1h"]
        for row in fields(with_velocity(make_df(any_spark, rows, PAYMENTS_SCHEMA)))
    ]
    assert sums == [math.inf, math.inf, 2, -math.inf, -math.inf, math.inf]


def test_feature_plan_has_one_shuffle_one_sort_and_no_python_udfs(spark, sample_dir):
    plan = get_query_plan(
        build_feature_table(
            spark.read.parquet(f"{sample_dir}/transactions_raw.parquet")
        )
    )
    assert (
        plan.count("Exchange") == 1
        and plan.count("Sort ") == 1
        and "Python" not in plan
    )


def test_warm_start_window_uses_history_and_cold_start_does_not(spark):
    rows = make_shuffled_payments(3)
    latest_rows = sorted(rows, key=lambda row: (row["ts"], row["id"]))[-70:]
    latest_ids = {row["id"] for row in latest_rows}
    df = make_df(spark, rows, PAYMENTS_SCHEMA)
    cutoff = find_current_window_cutoff(df, 70)
    assert_same_rows(
        fields(build_warm_start_window(df, cutoff)),
        [row for row in reference_velocity_features(rows) if row["id"] in latest_ids],
    )
    expected = {
        row["id"]: row["tx_count_24h"]
        for row in reference_velocity_features(latest_rows)
    }
    assert {
        row["id"]: row["tx_count_24h"]
        for row in fields(build_cold_start_window(df, cutoff))
    } == expected


def test_merge_rewrites_only_changed_rows(spark, tmp_path):
    late_payments = [make_payment(9, 1000, "A", 5)]
    target_path = str(tmp_path / "features")
    features.build(
        spark,
        write_rows(tmp_path / "first.parquet", BOUNDARY_PAYMENTS, PAYMENTS_SCHEMA),
        target_path,
    )
    table = features.feature_store(spark, target_path)

    features.merge_payments(
        table, make_df(spark, late_payments, PAYMENTS_SCHEMA), "late"
    )
    features.merge_payments(
        table, make_df(spark, late_payments, PAYMENTS_SCHEMA), "repeat"
    )

    assert {row["id"] for row in collect_rows(table.read_load("late"))} == {
        2,
        3,
        4,
        5,
        6,
        9,
    }
    assert table.read_load("repeat").isEmpty()
    assert collect_rows(table.read(), "id") == collect_rows(
        build_feature_table(
            make_df(spark, BOUNDARY_PAYMENTS + late_payments, PAYMENTS_SCHEMA)
        ),
        "id",
    )


def test_out_of_order_incremental_loads_match_full_build(spark, tmp_path):
    rows = sorted(
        with_huge_amounts(make_shuffled_payments(5)), key=lambda row: row["ts"]
    )
    table = features.feature_store(spark, str(tmp_path))
    for i, batch in enumerate(
        [rows[:150:2], rows[150:380], rows[380:395], rows[1:150:2], rows[390:]]
    ):
        features.merge_payments(table, make_df(spark, batch, PAYMENTS_SCHEMA))
        if i == 2:
            table.compact()
    assert_same_rows(
        collect_rows(table.read()),
        collect_rows(build_feature_table(make_df(spark, rows, PAYMENTS_SCHEMA))),
    )


def test_small_in_order_load_does_not_recompute_hot_card_history(
    spark, tmp_path, monkeypatch
):
    rows = [make_payment(id, 120 * id, amount=id % 7) for id in range(9000)]
    table = features.feature_store(spark, str(tmp_path))
    features.merge_payments(table, make_df(spark, rows[:-3], PAYMENTS_SCHEMA))
    input_row_counts = []
    monkeypatch.setattr(
        features,
        "with_velocity",
        lambda df: input_row_counts.append(df.count()) or with_velocity(df),
    )
    features.merge_payments(table, make_df(spark, rows[-3:], PAYMENTS_SCHEMA), "last")
    assert input_row_counts[0] < 4 * 30 + 12 * 24
    assert (
        collect_rows(table.read_load("last"), "id")
        == collect_rows(
            build_feature_table(make_df(spark, rows, PAYMENTS_SCHEMA)), "id"
        )[-3:]
    )


def test_build_rejects_missing_columns(spark, tmp_path):
    make_df(spark, BOUNDARY_PAYMENTS, PAYMENTS_SCHEMA).drop("v7").write.parquet(
        str(tmp_path / "payments")
    )
    with pytest.raises(DataError, match="no column v7"):
        features.build(spark, str(tmp_path / "payments"), str(tmp_path / "features"))
