import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardrisk.operators.joins import BROADCAST_MAX_ROWS_KEY, join_lookup_table
from cardrisk.operators.ordering import (
    accumulate,
    find_time_cutoff,
    lowest_keys_predicate,
    with_global_row_number,
)
from cardrisk.operators.slicing import (
    MAX_SLICES,
    SLICE_COLUMN,
    TARGET_SLICE_ROWS,
    Slices,
    choose_slice_count,
)
from cardrisk.schemas import PAYMENTS_SCHEMA
from tests.support import (
    make_df,
    make_payment,
    get_query_plan,
    collect_rows,
    write_rows,
)

VALUES_SCHEMA = StructType().add("team", "string").add("id", "long").add("x", "long")


def make_skewed_rows(size: int) -> list[dict]:
    rng = random.Random(1)
    teams = ["hot"] * 8 + [None] * 4 + ["", "${env:HOME}", "it's", 'b"\\']
    return [
        {"team": rng.choice(teams), "id": id, "x": rng.randrange(-9, 99)}
        for id in rng.sample(range(size), size)
    ]


def test_accumulate_matches_sequential_reference_per_group(any_spark):
    rows = make_skewed_rows(600)
    df = make_df(any_spark, rows, VALUES_SCHEMA)
    actual_df = accumulate(
        df,
        Slices.plan(df, ["team"], ["id"]),
        sums={"run": "x"},
        totals={"all": "x"},
        earlier_max={"top": "x"},
    )

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda r: (repr(r["team"]), r["id"])), lambda r: r["team"]
    ):
        group_rows = list(group)
        xs = [row["x"] for row in group_rows]
        expected += [
            row
            | {
                "run": sum(xs[: i + 1]),
                "all": sum(xs),
                "top": max(xs[:i], default=None),
            }
            for i, row in enumerate(group_rows)
        ]
    assert collect_rows(actual_df, "id") == sorted(expected, key=lambda row: row["id"])


def test_skewed_group_is_split_into_balanced_slices(sliced_spark):
    df = make_df(sliced_spark, make_skewed_rows(3000), VALUES_SCHEMA)
    slices = Slices.plan(df, ["team"], ["id"])
    sizes = Counter(row[SLICE_COLUMN] for row in collect_rows(slices.assign(df)))
    assert sorted(sizes) == list(range(slices.count)) and slices.count > 1
    assert max(sizes.values()) < 1.1 * 3000 / slices.count


@pytest.mark.parametrize("has_hot_group", [False, True])
def test_groups_are_sliced_only_when_skewed(spark, has_hot_group):
    team_expr = "if(id % 3 = 0, 0, id % 1000)" if has_hot_group else "id % 1000"
    df = spark.range(600_000).selectExpr("id", f"{team_expr} AS team")
    numbered_df = accumulate(
        df, Slices.plan(df, ["team"], ["id"]), sums={"place": F.lit(1)}
    )
    assert ("Join" in get_query_plan(numbered_df)) == has_hot_group
    assert has_hot_group or get_query_plan(numbered_df).count("Exchange") == 1
    expected_df = df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY team ORDER BY id))"
    )
    assert (
        numbered_df.count() == 600_000 and numbered_df.exceptAll(expected_df).isEmpty()
    )


def test_slice_count_scales_with_input_size(spark):
    assert choose_slice_count(spark, 1000) == 1
    assert choose_slice_count(spark, 5000 * TARGET_SLICE_ROWS) == 5000
    assert choose_slice_count(spark, 10**13) == MAX_SLICES


def test_slice_assignment_handles_many_boundaries(spark):
    df = spark.range(5000)
    boundaries = [f'{{"k0":0,"k1":{id}}}' for id in range(5, 5000, 5)]
    slices = Slices((), ["id"], boundaries, "struct<k0:bigint,k1:bigint>")
    assert all(
        row[SLICE_COLUMN] == row["id"] // 5 for row in collect_rows(slices.assign(df))
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_global_row_number_is_independent_of_partitioning(spark, partitions):
    numbered_df = with_global_row_number(
        spark.range(500, numPartitions=partitions), [-F.col("id")], "place"
    )
    assert all(row["place"] == 500 - row["id"] for row in collect_rows(numbered_df))
    assert "SinglePartition" not in get_query_plan(numbered_df)


@pytest.mark.parametrize("newest", [0, 1, 45, 100, 500])
def test_time_cutoff_selects_latest_rows_and_breaks_ties_by_id(any_spark, newest):
    rows = [make_payment(id, id * 7 % 4 * 2000) for id in range(100)]
    df = make_df(any_spark, rows, PAYMENTS_SCHEMA)
    actual = collect_rows(
        df.filter(find_time_cutoff(df, lambda _: newest).is_newer).select("id")
    )
    expected = sorted(rows, key=lambda row: (row["ts"], row["id"]), reverse=True)[
        :newest
    ]
    assert {row["id"] for row in actual} == {row["id"] for row in expected}


def test_time_cutoff_pushes_id_predicate_down_to_scan(spark, tmp_path):
    rows = [make_payment(id, id * 1800) for id in range(100)] + [make_payment(100, 0)]
    df = spark.read.parquet(
        write_rows(tmp_path / "payments.parquet", rows, PAYMENTS_SCHEMA)
    ).select("id", "ts")
    latest_df = df.filter(find_time_cutoff(df, lambda _: 9).is_newer)
    assert "GreaterThanOrEqual(id,90)" in get_query_plan(latest_df)
    assert [row["id"] for row in collect_rows(latest_df, "id")] == list(range(91, 100))


def test_lowest_keys_predicate_selects_exact_row_count(any_spark):
    df = any_spark.range(-300, 300, 7)
    assert (
        df.filter(
            lowest_keys_predicate(df, "id", lambda row_count: row_count // 2)
        ).count()
        == 43
    )


def test_shuffled_lookup_join_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_MAX_ROWS_KEY, "1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(50_000, numPartitions=4).selectExpr(
        "if(id % 50 = 0, id % 99, 0) AS k", "xxhash64(id) AS x"
    )
    joined_df = join_lookup_table(
        skewed_df, session.range(99).selectExpr("id AS k", "id AS code"), ["k"]
    )
    assert len(joined_df.collect()) == 50_000 and "skew=true" in get_query_plan(
        joined_df
    )


def test_lookup_join_broadcasts_only_small_tables(spark, sliced_spark):
    for session, strategy in (
        (spark, "BroadcastHashJoin"),
        (sliced_spark, "SortMergeJoin"),
    ):
        lookup_df = session.sql(
            "SELECT * FROM VALUES ('hot', 1), (NULL, 2) AS t(team, code)"
        )
        joined_df = join_lookup_table(
            make_df(session, make_skewed_rows(99), VALUES_SCHEMA),
            lookup_df,
            ["team"],
            "left",
        )
        assert strategy in get_query_plan(joined_df)
        assert all(
            row["code"] == {"hot": 1, None: 2}.get(row["team"])
            for row in collect_rows(joined_df)
        )
