"""Test streaming cases that table replay misses: cross-batch duplicates, very late data and mid-batch failures."""

import itertools
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from cardrisk.operators.alerts import AlertRules
from cardrisk.plans import streams
from cardrisk.plans.sql import load_sql
from cardrisk.schemas import (
    DECISIONS_SCHEMA,
    PAYMENTS_SCHEMA,
    LABEL_REPORTS_SCHEMA,
    REQUESTS_SCHEMA,
)
from cardrisk.sources.csv_files import read_lines_stream
from cardrisk.sources.model_store import ModelStore
from cardrisk.sources.tables import Table, read_table
from cardrisk.streaming import monitoring, payments, serving
from cardrisk.streaming.batches import Run, read_stream
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_request,
    make_decision,
    run_duckdb_query,
    make_payment,
    report,
    collect_rows,
    write_rows,
)

VALID_PAYLOAD = '{"amount": 1}'


class LandingZone:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.stream = read_stream(spark, str(folder), schema)
        self._paths = (
            folder / f"{file_index}.parquet" for file_index in itertools.count()
        )
        self._schema = schema

    def add(self, *rows: dict) -> None:
        write_rows(next(self._paths), list(rows), self._schema)


@pytest.fixture
def catch_up(tmp_path, monkeypatch):
    """Return a runner that processes all available data, crashing and restarting the query after every table write."""
    original_write = Table._write

    def write_then_crash(table, df, change):
        original_write(table, df, change)
        raise OSError("lost the connection")

    monkeypatch.setattr(Table, "_write", write_then_crash)

    def run_with_restarts(start_query) -> None:
        for attempt in range(9):
            with suppress(StreamingQueryException):
                start_query(
                    Run(str(tmp_path / "progress"), attempts=1)
                ).awaitTermination()
                assert attempt, "the failed write was swallowed"
                return
        pytest.fail("the job never caught up")

    return run_with_restarts


@pytest.fixture
def deployment(spark, tiny_dir):
    return ModelStore(spark, tiny_dir).deployment()


def test_streaming_decisions_match_batch_decisions(spark, awkward_dir):
    log_rows = collect_rows(streams.stream_score_requests(spark, awkward_dir))
    assert all(0 <= row["latency_ms"] < 600_000 for row in log_rows)
    expected = run_duckdb_query(awkward_dir, load_sql("score_requests")).to_pylist()
    assert_same_rows([row | {"latency_ms": None} for row in log_rows], expected)


def test_dashboard_is_consistent_with_service_log(spark, tiny_dir, tmp_path):
    dashboard_df = streams.serve_and_monitor(
        spark, tiny_dir, str(tmp_path / "service"), latency_limit_ms=300.0
    )
    log_rows = collect_rows(
        read_table(
            spark, serving.ScoringService(spark, str(tmp_path / "service")).log_path
        )
    )
    write_rows(tmp_path / "transactions_scored.parquet", log_rows, DECISIONS_SCHEMA)
    assert (
        len(log_rows) == run_duckdb_query(tiny_dir, load_sql("score_requests")).num_rows
    )
    sql = f"""SELECT eval_ts, coalesce(max(n_decisions), 0) AS n_decisions,
            coalesce(max(fraud_per_second), 0) AS fraud_per_second, max(p95_ms) AS p95_ms,
            max(state) FILTER (alert = 'FraudSpike') AS fraud_spike,
            max(state) FILTER (alert = 'HighLatencyP95') AS high_latency
        FROM (
            SELECT *, lag(state, 1, 'inactive') OVER (PARTITION BY alert ORDER BY eval_ts) AS earlier
            FROM ({load_sql("shared/alert_states")})
        ) LEFT JOIN ({load_sql("stream_window_metrics")}) USING (eval_ts)
        GROUP BY eval_ts HAVING count(n_decisions) > 0 OR bool_or(state <> earlier)"""
    assert_same_rows(
        collect_rows(dashboard_df), run_duckdb_query(str(tmp_path), sql).to_pylist()
    )


def test_service_logs_and_counts_each_request_exactly_once(
    spark, tmp_path, catch_up, deployment
):
    source = LandingZone(spark, tmp_path / "calls", REQUESTS_SCHEMA)
    service = serving.ScoringService(
        spark, str(tmp_path / "service"), AlertRules(latency_limit_ms=0.0)
    )
    first_batch = [
        make_request(7, 1, VALID_PAYLOAD),
        make_request(7, 1, VALID_PAYLOAD),
        make_request(8, 1, "{}"),
    ]
    for batch in (
        first_batch,
        [
            *first_batch,
            make_request(9, 2, VALID_PAYLOAD),
            make_request(1, -86400 * 400, VALID_PAYLOAD),
        ],
    ):
        source.add(*batch)
        catch_up(lambda config: service.start(source.stream, config, deployment))
    assert [
        row["id"] for row in collect_rows(read_table(spark, service.log_path), "id")
    ] == [1, 7, 9]
    assert read_table(spark, service.rejects_path).count() == 1
    dashboard_rows = collect_rows(service.dashboard(), "eval_ts")
    assert [row["n_decisions"] for row in dashboard_rows] == [1, 1, 0, 2, 2, 0]
    assert [row["high_latency"] for row in dashboard_rows] == [
        "pending",
        "firing",
        "inactive",
    ] * 2


def test_stream_does_not_modify_session_config(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "50")
    source = LandingZone(session, tmp_path / "log", DECISIONS_SCHEMA)
    source.add(make_decision(1, 0))
    monkeypatch.setattr(
        session.conf, "set", lambda *_: pytest.fail("a setting was changed")
    )
    monitoring.count_decisions(
        source.stream, Run(str(tmp_path / "run")), str(tmp_path / "out")
    ).awaitTermination()
    assert len(list((tmp_path / "run" / "state" / "0").glob("[0-9]*"))) == 8


def test_new_checkpoint_does_not_skip_or_duplicate_requests(
    spark, tmp_path, deployment
):
    source = LandingZone(spark, tmp_path / "calls", REQUESTS_SCHEMA)
    log_path = str(tmp_path / "log")
    for id in (1, 2):
        source.add(make_request(id, 0, VALID_PAYLOAD))
        config = Run(str(tmp_path / f"progress-{id}"))
        serving.score_calls(
            source.stream, config, deployment, log_path, str(tmp_path / "rejects")
        ).awaitTermination()
    assert [row["id"] for row in collect_rows(read_table(spark, log_path), "id")] == [
        1,
        2,
    ]


@pytest.mark.parametrize("failures", [1, 2])
def test_failed_write_is_retried_until_attempts_are_exhausted(
    spark, tmp_path, monkeypatch, failures
):
    original_write = Table._write
    pending_errors = [OSError("lost the connection")] * failures

    def flaky_write(table, df, change):
        if pending_errors:
            raise pending_errors.pop()
        return original_write(table, df, change)

    monkeypatch.setattr(Table, "_write", flaky_write)
    source = LandingZone(spark, tmp_path / "log", DECISIONS_SCHEMA)
    counters_table = Table(spark, str(tmp_path / "counters"))
    source.add(make_decision(1, 0))
    query = monitoring.count_decisions(
        source.stream, Run(str(tmp_path / "progress"), attempts=2), counters_table.path
    )
    if failures < 2:
        query.awaitTermination()
        assert counters_table.read().first().legit_total == 1
    else:
        with pytest.raises(StreamingQueryException, match="lost the connection"):
            query.awaitTermination()
        assert not counters_table.exists()


def test_request_counters_deduplicate_across_batches(spark, tmp_path, catch_up):
    source = LandingZone(spark, tmp_path / "calls", REQUESTS_SCHEMA)
    counters_path = str(tmp_path / "counters")
    for batch in (
        [make_request(1, 9, VALID_PAYLOAD)],
        [
            make_request(1, 9, VALID_PAYLOAD),
            make_request(2, 3, VALID_PAYLOAD),
            make_request(3, 0, None, "/health"),
        ],
    ):
        source.add(*batch)
        catch_up(
            lambda config: serving.count_requests(
                source.stream, config, str(tmp_path / "seen"), counters_path
            )
        )
    assert collect_rows(read_table(spark, counters_path)) == [
        {"endpoint": "/score", "requests_total": 2, "last_ts": timestamp_at(9)}
    ]


def test_late_decisions_update_alert_history(spark, tmp_path, catch_up):
    source = LandingZone(spark, tmp_path / "log", DECISIONS_SCHEMA)
    alert_store = monitoring.AlertBoard(spark, str(tmp_path))

    def ingest_and_get_history(*rows: dict) -> list[tuple]:
        source.add(*rows)
        catch_up(
            lambda config: monitoring.maintain_alerts(
                source.stream, config, alert_store
            )
        )
        return [
            (row["eval_ts"].minute, row["state"])
            for row in collect_rows(alert_store.history(), "eval_ts")
        ]

    assert ingest_and_get_history(make_decision(0, 30, latency_ms=900.0)) == [
        (1, "pending"),
        (2, "firing"),
        (3, "inactive"),
    ]
    assert ingest_and_get_history(make_decision(1, 150, latency_ms=900.0)) == [
        (1, "pending"),
        (2, "firing"),
        (5, "inactive"),
    ]
    late_low_latency_rows = (
        make_decision(id, 30, latency_ms=1.0) for id in range(2, 50)
    )
    assert ingest_and_get_history(*late_low_latency_rows) == [
        (3, "pending"),
        (4, "firing"),
        (5, "inactive"),
    ]


def test_label_report_can_arrive_before_decision_and_be_corrected(
    spark, tmp_path, catch_up
):
    decision_source = LandingZone(spark, tmp_path / "log", DECISIONS_SCHEMA)
    report_source = LandingZone(spark, tmp_path / "reports", LABEL_REPORTS_SCHEMA)
    matches_path = str(tmp_path / "matches")
    quality_path = str(tmp_path / "quality")

    def run_and_get_metrics() -> list[tuple]:
        catch_up(
            lambda config: monitoring.track_quality(
                decision_source.stream,
                report_source.stream,
                config,
                matches_path,
                quality_path,
            )
        )
        return [
            (row["tp"], row["fp"], row["precision"], row["cost"])
            for row in collect_rows(read_table(spark, quality_path))
        ]

    report_source.add(report(1, 7, 100, 1))
    assert run_and_get_metrics() == []
    decision_source.add(make_decision(7, 0, is_fraud=True))
    assert run_and_get_metrics() == [(1, 0, 1, 0)]
    report_source.add(report(2, 7, 200, 0), report(1, 7, 100, 1), report(3, 7, 50, 1))
    assert run_and_get_metrics() == [(0, 1, 0, 5)]


def test_files_are_ingested_exactly_once_with_contiguous_ids(spark, tmp_path, catch_up):
    landing_dir = tmp_path / "csv"
    table_path = str(tmp_path / "payments")
    quarantine_path = str(tmp_path / "quarantine")
    landing_dir.mkdir()
    lines_df = read_lines_stream(spark, str(landing_dir))
    # Synthetic files, one with a deliberately malformed amount.
    for name, text in (
        ("b.csv", "Amount,Class\n1,0\noops,0\n2,1\n"),
        ("a.csv", "class,amount\n0,3\n"),
    ):
        (landing_dir / name).write_text(text)
        catch_up(
            lambda config: payments.ingest_files(
                lines_df, config, table_path, quarantine_path
            )
        )
    assert [
        (row["id"], row["amount"])
        for row in collect_rows(read_table(spark, table_path), "id")
    ] == [(1, 1), (2, 2), (3, 3)]
    assert [
        row["reason"] for row in collect_rows(read_table(spark, quarantine_path))
    ] == ["bad_amount"]


def test_late_payment_updates_stored_features_exactly_once(spark, tmp_path, catch_up):
    source = LandingZone(spark, tmp_path / "payments", PAYMENTS_SCHEMA)
    features_path = str(tmp_path / "features")
    for batch in (
        [make_payment(1, 0), make_payment(2, 100)],
        [make_payment(2, 100), make_payment(3, 50)],
    ):
        source.add(*batch)
        catch_up(
            lambda config: payments.maintain_features(
                source.stream, config, features_path
            )
        )
    assert [
        row["tx_count_1h"]
        for row in collect_rows(read_table(spark, features_path), "id")
    ] == [1, 3, 2]


def test_card_history_survives_restarts_and_logged_features_are_immutable(
    spark, tmp_path, catch_up, deployment
):
    source = LandingZone(spark, tmp_path / "payments", PAYMENTS_SCHEMA)
    log_path = str(tmp_path / "log")
    for batch in (
        [make_payment(1, 0), make_payment(2, 100)],
        [make_payment(3, 50), make_payment(4, 200)],
    ):
        source.add(*batch)
        catch_up(
            lambda config: payments.score_payments(
                source.stream, config, deployment, log_path
            )
        )
    assert [
        row["tx_count_1h"] for row in collect_rows(read_table(spark, log_path), "id")
    ] == [1, 2, 2, 4]
