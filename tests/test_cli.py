import json

import pytest

from cardrisk.cli import main
from cardrisk.schemas import (
    DECISIONS_SCHEMA,
    FEATURE_TABLE_SCHEMA,
    PAYMENTS_SCHEMA,
    LABEL_REPORTS_SCHEMA,
)
from cardrisk.sources.tables import read_table
from tests.support import make_decision, make_payment, report, collect_rows, write_rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_csv_ingest_to_serving(spark, tmp_path, run):
    csv_dir, requests_dir, payments_dir, features_dir, models_dir = map(
        tmp_path.joinpath, ("csv", "calls", "raw", "table", "models")
    )
    csv_dir.mkdir()
    requests_dir.mkdir()
    (csv_dir / "a.csv").write_text(
        "Time,Amount,Class\n"
        + "".join(f"{i},{i % 5},{i % 5 // 4}\n" for i in range(200))
    )
    request = {
        "request_id": 1,
        "ts": "2024-01-01T10:00:00",
        "endpoint": "/score",
        "payload": '{"amount": 4}',
    }
    (requests_dir / "1.json").write_text(json.dumps(request))

    run("ingest", csv_dir, payments_dir, tmp_path / "quarantine", "--cards", 7)
    run("features", payments_dir, features_dir)
    assert "weighted avg" in run("train", features_dir, models_dir, "--rounds", 10)
    assert "best_threshold" in run("tune", features_dir, models_dir, "--cost-fn", 50)
    assert "dataset_drift" in run(
        "drift",
        features_dir,
        payments_dir,
        models_dir,
        tmp_path / "drift",
        "--limit",
        50,
        "--warm",
    )
    assert run("champion", models_dir, "--promote", "v1").startswith("v1: ")
    run(
        "serve", requests_dir, models_dir, tmp_path / "service", "--file-format", "json"
    )

    (decision,) = read_table(
        spark, str(tmp_path / "service" / "transactions_scored.parquet")
    ).collect()
    assert (decision.id, decision.is_fraud, decision.model_version) == (1, True, "v1")
    assert "fraud_per_second" in run(
        "query", "decision_rates", tmp_path / "service", "--out", tmp_path / "rates"
    )
    assert read_table(spark, str(tmp_path / "rates" / "result")).count() == 2


def test_batch_and_streaming_csv_ingest_write_to_same_table(spark, tmp_path, run):
    payments_dir = tmp_path / "payments"
    quarantine_dir = tmp_path / "quarantine"
    for folder in ("first", "landing"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.csv").write_text("Time,Amount,Class\n1,5,0\n2,6,1\n")
    run("ingest", tmp_path / "first", payments_dir, quarantine_dir)
    run(
        "watch-csv",
        tmp_path / "landing",
        payments_dir,
        quarantine_dir,
        tmp_path / "progress",
    )
    run("features", payments_dir, tmp_path / "features")
    assert [
        row["id"]
        for row in collect_rows(read_table(spark, str(tmp_path / "features")), "id")
    ] == [1, 2, 3, 4]


def test_stream_updates_feature_table_built_in_batch(spark, tmp_path, run):
    features_dir = tmp_path / "features"
    run(
        "features",
        write_rows(
            tmp_path / "payments.parquet", [make_payment(1, 100)], PAYMENTS_SCHEMA
        ),
        features_dir,
    )
    write_rows(
        tmp_path / "landing" / "1.parquet",
        [make_payment(2, 50, label=None)],
        PAYMENTS_SCHEMA,
    )
    run("watch-payments", tmp_path / "landing", features_dir, tmp_path / "progress")
    rows = collect_rows(read_table(spark, str(features_dir)), "id")
    assert list(rows[0]) == FEATURE_TABLE_SCHEMA.names
    assert [(row["tx_count_1h"], row["label"]) for row in rows] == [(2, 0), (1, 0)]


def test_decision_log_is_monitored_and_labelled(spark, tmp_path, run):
    log_path = write_rows(
        tmp_path / "landing" / "1.parquet",
        [make_decision(1, 30, latency_ms=200.0)],
        DECISIONS_SCHEMA,
    )
    run(
        "watch-decisions", tmp_path / "landing", tmp_path / "board", "--latency-ms", 100
    )
    assert (
        read_table(spark, str(tmp_path / "board" / "alert_states"))
        .filter("state = 'firing'")
        .count()
        == 1
    )

    run(
        "label",
        log_path,
        write_rows(
            tmp_path / "reports.parquet", [report(5, 1, 99, 1)], LABEL_REPORTS_SCHEMA
        ),
        tmp_path / "labelled",
    )
    assert (
        read_table(spark, str(tmp_path / "labelled" / "decisions")).first().verdict == 1
    )


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        main(["features", str(tmp_path / "nothing"), str(tmp_path / "features")]) == 1
    )
    assert "there is no table" in capsys.readouterr().err


def test_list_prints_summary_of_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80 and all(line.endswith(".") for line in lines)


def test_list_prints_full_description_of_named_query(capsys):
    assert main(["list", "roc_auc"]) == 0
    assert "One row per version" in capsys.readouterr().out
    assert main(["list", "no_such_query"]) == 1
