"""Tests for policy files, champion model promotion and shadow testing."""

import shutil
from pathlib import Path

import pytest

from cardrisk.cli import main
from cardrisk.plans import scoring
from cardrisk.schemas import POLICY_SCHEMA, REQUESTS_SCHEMA
from cardrisk.sources import files
from cardrisk.sources.folder import (
    BASELINE_TABLE,
    DECISIONS_TABLE,
    PAYMENTS_TABLE,
    DataFolder,
)
from cardrisk.sources.model_store import ModelStore
from cardrisk.sources.policies import read_policy, write_policy
from cardrisk.sources.tables import read_table
from tests.support import make_request, collect_rows, write_rows


def make_policy(threshold: float) -> dict:
    return dict.fromkeys(POLICY_SCHEMA.names, 0) | {"best_threshold": threshold}


def make_writable_copy(source_dir: str, target_dir: Path) -> str:
    shutil.copytree(source_dir, target_dir).chmod(0o700)
    return str(target_dir)


# The corrupt policies are synthetic.
@pytest.mark.parametrize(
    "text",
    ['{"best_threshold": 0.0}', '{"best_threshold": 0.', '{"best_threshold": NaN}'],
)
def test_valid_policy_sets_threshold_and_corrupt_policy_fails_all_but_quality_report(
    spark, tiny_dir, tmp_path, text
):
    data = DataFolder(spark, tiny_dir)
    output = DataFolder(spark, str(tmp_path))
    is_valid = text.endswith("0}")
    (tmp_path / "policy.json").write_text(text)
    write_rows(
        tmp_path / "calls" / "1.parquet",
        [make_request(1, 0, '{"amount": 1}')],
        REQUESTS_SCHEMA,
    )

    def run_cli(*args) -> bool:
        return main([*map(str, args), "--policy", str(tmp_path / "policy.json")]) == 0

    assert (
        run_cli(
            "score",
            tmp_path / "calls",
            tiny_dir,
            output.path("log"),
            output.path("rejects"),
        )
        == is_valid
    )
    assert run_cli("serve", tmp_path / "calls", tiny_dir, tmp_path) == is_valid
    assert run_cli(
        "quality",
        data.path(BASELINE_TABLE),
        data.path(PAYMENTS_TABLE),
        tiny_dir,
        output.path("report"),
    )
    assert read_table(spark, output.path("report")).first().threshold == (
        0.0 if is_valid else 0.5
    )
    for log_path in map(output.path, ("log", DECISIONS_TABLE)):
        assert (
            read_table(spark, log_path).first().is_fraud
            if is_valid
            else not files.exists(spark, log_path)
        )


def test_failed_write_preserves_previous_policy_and_champion(
    spark, tiny_dir, tmp_path, monkeypatch
):
    store = ModelStore(spark, make_writable_copy(tiny_dir, tmp_path / "data"))
    path = str(tmp_path / "policy.json")
    for threshold, version in ((0.2, "v1"), (0.3, "v2")):
        write_policy(spark, path, make_policy(threshold))
        store.promote(version)
    original_write = files.write_text

    def write_empty_file_and_fail(session, target_path, _):
        original_write(session, target_path, "")
        raise OSError("disk full")

    monkeypatch.setattr(files, "write_text", write_empty_file_and_fail)
    for update in (
        lambda: write_policy(spark, path, make_policy(0.9)),
        lambda: store.promote("v1"),
    ):
        with pytest.raises(OSError):
            update()
    assert (read_policy(spark, path), store.champion()) == (make_policy(0.3), "v2")


def test_promoting_champion_does_not_affect_score_requests_query(
    spark, tiny_dir, tmp_path
):
    data_dir = make_writable_copy(tiny_dir, tmp_path / "data")
    ModelStore(spark, data_dir).promote("v2")
    assert {
        row["model_version"]
        for row in collect_rows(scoring.score_requests(spark, data_dir))
    } == {"v1"}


def test_policy_deployment_is_idempotent(spark, tiny_dir, tmp_path):
    first, second = (
        collect_rows(scoring.deploy_tuned_policy(spark, tiny_dir, str(tmp_path)), "id")
        for _ in range(2)
    )
    assert (
        first == second
        and first[0]["threshold"]
        == read_policy(spark, f"{tmp_path}/policy.json")["best_threshold"]
    )


def test_shadow_test_accounts_for_every_request(spark, awkward_dir, tmp_path):
    scoring.shadow_test_models(spark, awkward_dir, str(tmp_path))
    total, unscored = read_table(spark, f"{tmp_path}/shadow_test/coverage").first()
    assert unscored and read_table(
        spark, f"{tmp_path}/shadow_test/decisions"
    ).count() == 2 * (total - unscored)
