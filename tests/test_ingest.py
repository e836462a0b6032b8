from collections import Counter

import pytest

from cardrisk.jobs.ingest import load_csv, parse_and_reconcile
from cardrisk.operators.ingest import Cards, parse_lines, with_pseudo_cards
from cardrisk.plans import loading, streams
from cardrisk.plans.sql import load_sql
from cardrisk.schemas import PCA_COLUMNS, CSV_LINES_SCHEMA, DECISIONS_SCHEMA, DataError
from cardrisk.sources.csv_files import read_lines
from cardrisk.sources.tables import read_table
from tests import awkward
from tests.support import (
    assert_same_rows,
    timestamp_at,
    run_duckdb_query,
    make_df,
    collect_rows,
)


def reference_loaded_payments(data_dir: str) -> list[dict]:
    sql = f"FROM ({load_sql('shared/csv_records')}) WHERE reason IS NULL ORDER BY file_name, line_no"
    rows = run_duckdb_query(data_dir, sql).to_pylist()
    return [
        row | dict(zip(PCA_COLUMNS, row["v"])) | {"id": id}
        for id, row in enumerate(rows, 1)
    ]


def assert_loaded(payments_df, data_dir: str) -> None:
    expected = [
        {name: row[name] for name in payments_df.columns}
        for row in reference_loaded_payments(data_dir)
    ]
    assert_same_rows(collect_rows(payments_df), expected)


@pytest.mark.parametrize(
    ("header", "line", "expected"),
    [
        (
            "Time,V1,Amount,Class",
            '90.5,1.5,10,"1"',
            {
                "ts": timestamp_at(90.5),
                "v1": 1.5,
                "v2": 0.0,
                "label": 1,
                "reason": None,
            },
        ),
        (
            "ts,v1,amount,class",
            "2024-01-02 00:00:00,,5,0",
            {"ts": timestamp_at(86400), "v1": None, "reason": None},
        ),
        (
            "Time,ts,Amount,Class,note",
            "7,2030-01-01,5,0,x",
            {"ts": timestamp_at(7), "reason": None},
        ),
        ("Amount,Class", "5,0", {"ts": timestamp_at(0), "reason": None}),
        ("Time,Amount,label", "0,5,0", {"reason": "no_class_column"}),
        ("Time,Class", "0,0", {"reason": "no_amount_column"}),
        ("Time,Amount,Class", "0,,0", {"reason": "bad_amount"}),
    ],
)
def test_header_variants(spark, header, line, expected):
    lines = [
        {"file_name": "f", "line_no": line_no, "line": text}
        for line_no, text in enumerate((header, line), 1)
    ]
    (row,) = collect_rows(parse_lines(make_df(spark, lines, CSV_LINES_SCHEMA)))
    assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "sample_dir"), ("sliced_spark", "awkward_dir")]
)
def test_loaded_payments_match_sql(request, session, folder):
    data_dir = request.getfixturevalue(folder)
    assert_loaded(
        loading.ingest_csv(request.getfixturevalue(session), data_dir).drop("card_id"),
        data_dir,
    )


def test_streamed_files_match_sql_and_get_consecutive_ids(spark, awkward_dir, tmp_path):
    payments_df = streams.stream_ingest_csv(spark, awkward_dir, str(tmp_path))
    assert_loaded(payments_df.drop("id", "card_id"), awkward_dir)
    assert [row["id"] for row in collect_rows(payments_df, "id")] == list(
        range(1, payments_df.count() + 1)
    )
    quarantine_df = read_table(spark, str(tmp_path / "quarantine.parquet"))
    assert_same_rows(
        collect_rows(quarantine_df),
        run_duckdb_query(awkward_dir, load_sql("ingest_rejects")).to_pylist(),
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    for i, (name, lines) in enumerate(awkward.CSV_FILES.items()):
        (tmp_path / name.replace("é", "e")).write_text(
            "\n".join(lines) + "\n", newline="\r\n" if i % 2 else "\n"
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    expected = [
        row | {"file_name": row["file_name"].replace("é", "e")}
        for row in awkward.lines()
    ]
    assert_same_rows(collect_rows(read_lines(session, str(tmp_path))), expected)


def test_same_named_files_in_different_directories_use_own_headers(spark, tmp_path):
    csv_files = {"mon/tx.csv": "Amount,Class\n1,0", "tu e+/tx.csv": "Class,Amount\n0,2"}
    csv_files["tu e+/z.csv"] = "amount,class\n3,1"
    for name, text in csv_files.items():
        (tmp_path / "land" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "land" / name).write_text(text)
    load_csv(
        spark,
        f"{tmp_path}/land/*",
        str(tmp_path / "payments"),
        str(tmp_path / "quarantine"),
    )
    loaded_rows = collect_rows(read_table(spark, str(tmp_path / "payments")), "id")
    assert [(row["file_name"], row["amount"]) for row in loaded_rows] == list(
        zip(csv_files, (1, 2, 3))
    )


def test_missing_header_fails_load(spark):
    with pytest.raises(DataError, match="exactly one line 1"):
        parse_and_reconcile(
            make_df(
                spark,
                [{"file_name": "f", "line_no": 2, "line": "5,0"}],
                CSV_LINES_SCHEMA,
            )
        )


def test_load_is_idempotent_and_invalid_input_leaves_table_unchanged(spark, tmp_path):
    (tmp_path / "good.csv").write_text("Time,Amount,Class\n0,5,0\n1,6,1\n2,oops,0\n")
    (tmp_path / "bad.csv").write_text("Time,Amount\n0,5\n")
    table_path, quarantine_path, log_path = (
        str(tmp_path / name) for name in ("payments", "quarantine", "log")
    )

    first_load = load_csv(
        spark,
        str(tmp_path / "good.csv"),
        table_path,
        quarantine_path,
        log_path,
        Cards(3),
    )
    assert (first_load.n_rows, first_load.fraud_rate) == (2, 0.5)
    assert [
        row["line"] for row in collect_rows(read_table(spark, quarantine_path))
    ] == ["2,oops,0"]
    assert read_table(spark, log_path).columns == DECISIONS_SCHEMA.names

    load_csv(
        spark,
        str(tmp_path / "good.csv"),
        table_path,
        quarantine_path,
        log_path,
        Cards(3),
    )
    with pytest.raises(DataError, match="no loadable line"):
        load_csv(
            spark, str(tmp_path / "bad.csv"), table_path, quarantine_path, log_path
        )
    assert collect_rows(read_table(spark, table_path), "id") == collect_rows(
        first_load.payments, "id"
    )


@pytest.mark.parametrize(
    ("keep_own", "expected"), [(False, ["1", "1"]), (True, ['a,"b', "1"])]
)
def test_source_card_ids_are_optionally_preserved(spark, tmp_path, keep_own, expected):
    (tmp_path / "a.csv").write_text('card_id,Amount,Class\n"a,""b",5,0\n,6,1\n')
    source_path, table_path, quarantine_path = (
        str(tmp_path / name) for name in ("a.csv", "payments", "quarantine")
    )
    result = load_csv(
        spark,
        source_path,
        table_path,
        quarantine_path,
        cards=Cards(1, keep_own=keep_own),
    )
    assert [row["card_id"] for row in collect_rows(result.payments, "id")] == expected


def test_pseudo_cards_are_uniformly_distributed_and_depend_only_on_id(
    spark, sample_dir
):
    payments_df = loading.assign_pseudo_cards(spark, sample_dir)
    card_by_id = {row["id"]: row["card_id"] for row in collect_rows(payments_df)}
    counts = Counter(card_by_id.values())
    expected = len(card_by_id) / 5000
    assert set(counts) <= {str(card) for card in range(1, 5001)}
    assert (
        4400
        < sum((counts[str(card)] - expected) ** 2 / expected for card in range(1, 5001))
        < 5600
    )
    reassigned_df = with_pseudo_cards(payments_df.select("id").repartition(5))
    assert {
        row["id"]: row["card_id"] for row in collect_rows(reassigned_df)
    } == card_by_id
