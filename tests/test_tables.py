from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cardrisk.jobs import scoring
from cardrisk.jobs.labels import LabelledLog
from cardrisk.plans import loading
from cardrisk.runtime import new_scratch_path, scratch_scope, stage
from cardrisk.schemas import (
    DECISIONS_SCHEMA,
    PAYMENTS_SCHEMA,
    POLICY_SCHEMA,
    LABEL_REPORTS_SCHEMA,
    DataError,
)
from cardrisk.sources import files
from cardrisk.sources.database import (
    build_connection_options,
    build_partition_options,
    write_database_table,
)
from cardrisk.sources.merging import (
    merge_increments,
    build_semi_join_filter,
    open_decision_log,
    log_decisions,
)
from cardrisk.sources.model_store import ModelStore
from cardrisk.sources.tables import Table, read_table
from tests.support import (
    make_decision,
    make_df,
    make_payment,
    get_query_plan,
    report,
    collect_rows,
    write_rows,
)


def make_key_value_df(spark, *rows: tuple):
    values = ", ".join(
        f"({'NULL' if key is None else key}, {value}L)" for key, value in rows
    )
    return spark.sql(f"SELECT int(k) AS k, n FROM VALUES {values} AS t(k, n)")


def collect_as_dict(df) -> dict:
    rows = df.collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["k"])
    table.replace(make_key_value_df(spark, (1, 1)))
    failing_df = spark.range(100).selectExpr(
        "int(id) AS k", "if(id = 99, raise_error('disk full'), id) AS n"
    )
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert collect_as_dict(table.read()) == {1: 1}
    assert (
        collect_as_dict(table.replace(make_key_value_df(spark, (2, 2))))
        == collect_as_dict(table.read())
        == {2: 2}
    )


def test_upserts_are_last_write_wins_and_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a [strange] name"), key=["k"])
    table.append(make_key_value_df(spark, (1, 1), (2, 1), (None, 1)), "a")
    table.append(make_key_value_df(spark, (2, 2), (3, 2), (None, 2)), "b")
    table.append(make_key_value_df(spark, (3, 3)), "c")
    table.append(make_key_value_df(spark, (1, 9)), "a")
    assert collect_as_dict(read_table(spark, table.path)) == {1: 1, 2: 2, 3: 3, None: 2}
    assert collect_as_dict(table.read("k > 1", before="c")) == {2: 2, 3: 2}
    assert collect_as_dict(table.read(before="a")) == {}


def test_counts_are_correct_after_retries_and_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["k"], fold=2)
    for load_id in ("a", "b", "b", "c", "d", "a"):
        merge_increments(
            table, make_key_value_df(spark, (1, 1), (ord(load_id), 5)), load_id
        )
    assert collect_as_dict(table.read()) == {
        1: 4,
        **{ord(load_id): 5 for load_id in "abcd"},
    }
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_small_append_cost_stays_bounded_over_100_loads(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path))
    resolve = files.resolve
    resolve_calls = []
    call_counts = []
    commit_counts = []
    table.create(make_key_value_df(spark, (0, 0)).schema)
    monkeypatch.setattr(files, "glob", lambda *_: pytest.fail("the table was listed"))
    monkeypatch.setattr(
        files, "resolve", lambda *args: resolve_calls.append(args) or resolve(*args)
    )
    for i in range(100):
        resolve_calls.clear()
        table.append(make_key_value_df(spark, (i, 1)), f"load{i}")
        call_counts.append(len(resolve_calls))
        commit_counts.append(len(table._state()["commits"]))
    assert (
        sorted(call_counts[50:])[25] == call_counts[2]
        and max(call_counts) <= 3 * call_counts[2]
        and max(commit_counts) <= 15
    )
    table.append(make_key_value_df(spark, (3, 7)), "load3")
    assert collect_as_dict(table.read()) == dict.fromkeys(range(100), 1)
    assert collect_as_dict(table.read(before="load3")) == dict.fromkeys(range(3), 1)


def test_semi_join_filter_reads_only_matching_keys(any_spark, tmp_path):
    table = Table(any_spark, str(tmp_path), key=["k"])
    for value in (1, 2):
        table.append(
            make_key_value_df(
                any_spark, *((key, value) for key in range(0, 100, value))
            )
        )
    assert collect_as_dict(
        table.read(
            build_semi_join_filter(
                make_key_value_df(any_spark, (0, 0), (99, 0), (99, 1)), "k", "k"
            )
        )
    ) == {0: 2, 99: 1}


def test_write_rejects_unmanaged_files_and_schema_mismatch(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(DataError, match="did not write"):
        Table(spark, str(tmp_path)).replace(make_key_value_df(spark, (1, 1)))
    table = Table(spark, str(tmp_path / "table"))
    table.append(make_key_value_df(spark, (1, 1)))
    with pytest.raises(DataError, match="columns"):
        table.append(spark.range(1))


def test_catalog_tables_can_be_read(spark):
    make_key_value_df(spark, (1, 2)).createOrReplaceTempView("some_pairs")
    assert collect_as_dict(read_table(spark, "catalog:some_pairs")) == {1: 2}


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope(spark):
        scoped_file, *_ = stage(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark).startswith(checkpoint_dir.rstrip("/"))
    assert not Path(scoped_file.removeprefix("file:")).exists()
    assert unscoped_df.count() == 3


def test_archive_is_partitioned_by_day_and_idempotent(spark, tiny_dir, tmp_path):
    first_run, second_run = (
        collect_rows(
            loading.archive_decision_log(spark, tiny_dir, str(tmp_path)), "min_id"
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert {folder.name for folder in tmp_path.rglob("day=*")} == {
        f"day={row['day']}" for row in first_run
    }


def test_decision_with_null_score_fails_the_write(spark, tmp_path):
    log = open_decision_log(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="score must not be null"):
        log_decisions(
            log,
            make_df(
                spark,
                [make_decision(1, 0), make_decision(2, 0, score=None)],
                DECISIONS_SCHEMA,
            ),
        )
    assert not log.exists()


def test_exported_files_are_globally_sorted_by_card_position(
    any_spark, tiny_dir, tmp_path
):
    row_count = loading.export_card_histories(
        any_spark, tiny_dir, str(tmp_path)
    ).count()
    part_files = sorted(tmp_path.rglob("part-*.parquet"))
    positions = [
        position
        for path in part_files
        for position in pq.ParquetFile(path).read()["card_position"].to_pylist()
    ]
    assert len(part_files) > 1 and positions == list(range(1, row_count + 1))


def test_handles_out_of_order_duplicate_and_early_label_reports(spark, tmp_path):
    log = LabelledLog(spark, str(tmp_path))
    log.add_decisions(make_df(spark, [make_decision(1, 0)], DECISIONS_SCHEMA))
    first_batch = [report(5, 1, 200, 1), report(6, 2, 200, 0)]
    second_batch = [report(7, 1, 100, 0), report(8, 1, 300, None)]
    for batch in (first_batch, second_batch, second_batch, first_batch + second_batch):
        log.apply_reports(make_df(spark, batch, LABEL_REPORTS_SCHEMA))
    assert [row["label_id"] for row in collect_rows(log.unmatched.read())] == [6]

    log.add_decisions(
        make_df(spark, [make_decision(1, 0), make_decision(2, 0)], DECISIONS_SCHEMA)
    )
    actual = [
        (row["verdict"], row["label_id"], row["n_reports"])
        for row in collect_rows(log.decisions.read(), "id")
    ]
    assert actual == [(1, 5, 3), (0, 6, 1)]


def test_backfill_recomputes_only_stale_partitions(spark, tiny_dir, tmp_path):
    scores_dir = tmp_path / "scores"
    history = [make_payment(day, day * 86400) for day in (0, 20, 25, 50)]

    def run_backfill(rows: list[dict], name: str) -> tuple[int, int]:
        existing_commits = set(scores_dir.glob("commit=*"))
        payments_path = write_rows(tmp_path / f"{name}.parquet", rows, PAYMENTS_SCHEMA)
        scores_df = scoring.backfill(
            spark, payments_path, tiny_dir, str(scores_dir), part_days=1
        )
        assert "Join" not in get_query_plan(
            scores_df
        ) and "Exchange" not in get_query_plan(scores_df)
        return scores_df.count(), len(
            set(scores_dir.glob("commit=*")) - existing_commits
        )

    assert run_backfill(history, "first") == (8, 8)
    assert run_backfill(history, "again") == (8, 0)
    assert run_backfill([*history, make_payment(99, 22 * 86400)], "late") == (10, 4)


def test_backfill_applies_policy_rollback_to_earlier_threshold(
    spark, tiny_dir, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    payments_path = write_rows(
        tmp_path / "p.parquet", [make_payment(1, 0)], PAYMENTS_SCHEMA
    )
    store.save("v1", ModelStore(spark, tiny_dir).model())
    for threshold in (0.3, 0.9, 0.3):
        store.set_policy(
            "v1", dict.fromkeys(POLICY_SCHEMA.names, 0) | {"best_threshold": threshold}
        )
        (scored_row,) = scoring.backfill(
            spark, payments_path, store.folder, str(tmp_path / "scores")
        ).collect()
        assert scored_row.threshold == threshold


def test_database_overwrite_rejects_empty_input(spark):
    # The JDBC URL is a placeholder; no connection is opened.
    with pytest.raises(DataError, match="no rows"):
        write_database_table(
            spark.range(0),
            "jdbc:none://db.example/payments",
            "transactions_raw",
            replace=True,
        )


def test_database_reads_are_partitioned_by_key_range():
    # The JDBC URL is a placeholder; no connection is opened.
    options = build_connection_options(
        "jdbc:postgresql://db.example/payments", "transactions_raw", {"fetchsize": "5"}
    )
    assert (options["preferTimestampNTZ"], options["fetchsize"]) == ("true", "5")
    assert build_partition_options("id", None, None, 0) == {}
    assert (
        build_partition_options("id", 1, 9_000_000, 2_500_000)["numPartitions"] == "3"
    )
