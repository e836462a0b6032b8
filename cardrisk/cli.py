"""Command-line interface: one subcommand per job, plus `query` to run any named query."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardrisk import plans, schemas
from cardrisk.functions.confusion import Costs
from cardrisk.jobs import (
    features,
    ingest,
    lifecycle,
    reports,
    rollout,
    scoring,
    training,
)
from cardrisk.jobs.labels import LabelledLog
from cardrisk.models.boosting import BoostingSettings
from cardrisk.operators.alerts import AlertRules
from cardrisk.operators.drift import DriftRules
from cardrisk.operators.features import CURRENT_WINDOW_ROWS, clean_payments
from cardrisk.operators.ingest import Cards
from cardrisk.runtime import build_session, scratch_scope
from cardrisk.sources import files
from cardrisk.sources.csv_files import read_lines_stream
from cardrisk.sources.database import read_database_table, write_database_table
from cardrisk.sources.model_store import DEFAULT_VERSION, ModelStore
from cardrisk.sources.tables import Table, read_table
from cardrisk.streaming import monitoring, payments
from cardrisk.streaming.batches import Run, read_stream
from cardrisk.streaming.serving import ScoringService


def _ingest(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    log: str = "",
    cards: int = Cards.count,
    keep_cards: bool = False,
):
    """Overwrite the payments TABLE with the CSV files in SOURCE; write invalid lines to QUARANTINE."""
    ingest.load_csv(
        spark, source, table, quarantine, log or None, Cards(cards, keep_own=keep_cards)
    )


def _features(spark: SparkSession, table: str, output: str):
    """Build the feature table OUTPUT from the payments TABLE."""
    features.build(spark, table, output)


def _refresh(spark: SparkSession, arrivals: str, feature_table: str):
    """Merge the payments in ARRIVALS into FEATURE_TABLE and update the affected rows."""
    features.refresh(spark, arrivals, feature_table)


def _train(
    spark: SparkSession,
    feature_table: str,
    models: str,
    version: str = "",
    rounds: int = BoostingSettings.max_rounds,
):
    """Train a model on FEATURE_TABLE with early stopping, and save it in MODELS."""
    run = training.train(
        spark,
        feature_table,
        models,
        version or None,
        BoostingSettings(max_rounds=rounds),
    )
    return ModelStore(spark, models).report(run.version, "test_classes").read()


def _publish(
    spark: SparkSession,
    feature_table: str,
    models: str,
    version: str = "",
    rounds: int = BoostingSettings.max_rounds,
):
    """Train on the older rows of FEATURE_TABLE, validate and tune on the newer, and save the model in MODELS."""
    history = training.publish(
        spark,
        feature_table,
        models,
        version or None,
        BoostingSettings(max_rounds=rounds),
    )
    return history.select("tree_no", "valid_auc", "kept").orderBy(
        "tree_no", ascending=False
    )


def _tune(
    spark: SparkSession,
    feature_table: str,
    models: str,
    version: str = DEFAULT_VERSION,
    policy: str = "",
    cost_fp: float = Costs.false_alarm,
    cost_fn: float = Costs.missed_fraud,
):
    """Find a model's minimum-cost threshold; store it with the model, or in the JSON file --policy."""
    return training.tune(
        spark, feature_table, models, policy or None, version, Costs(cost_fp, cost_fn)
    )


def _score(
    spark: SparkSession,
    requests: str,
    models: str,
    log: str,
    rejects: str,
    version: str = "",
    policy: str = "",
):
    """Score the REQUESTS table, using a --policy file if given, and append to LOG; invalid requests go to REJECTS."""
    return scoring.score(
        spark, requests, models, log, rejects, version or None, policy or None
    )


def _deploy_policy(
    spark: SparkSession,
    feature_table: str,
    requests: str,
    models: str,
    policy: str,
    log: str,
    rejects: str,
    version: str = DEFAULT_VERSION,
    cost_fp: float = Costs.false_alarm,
    cost_fn: float = Costs.missed_fraud,
):
    """Tune a threshold, write it to the POLICY file, score REQUESTS with it, and count the changed decisions."""
    costs = Costs(cost_fp, cost_fn)
    decisions = rollout.deploy_policy(
        spark, feature_table, requests, models, policy, log, rejects, version, costs
    )
    return decisions.groupBy("change").count()


def _shadow(
    spark: SparkSession,
    requests: str,
    log: str,
    fraud_reports: str,
    models: str,
    folder: str,
    versions: str = "",
):
    """Replay REQUESTS through --versions v1,v2 or all MODELS, and write a comparison with the live LOG to FOLDER."""
    selected_versions = versions.split(",") if versions else ()
    return rollout.shadow_test(
        spark, requests, log, fraud_reports, models, folder, selected_versions
    )


def _backfill(spark: SparkSession, table: str, models: str, scores: str):
    """Score the payments TABLE with every model in MODELS, skipping results already in SCORES."""
    scoring.backfill(spark, table, models, scores)


def _label(spark: SparkSession, log: str, new_reports: str, folder: str):
    """Update the labelled copy of the decision LOG in FOLDER with NEW_REPORTS."""
    labelled_log = LabelledLog(spark, folder)
    labelled_log.add_decisions(
        schemas.conform_to_schema(read_table(spark, log), schemas.DECISIONS_SCHEMA, log)
    )
    labelled_log.apply_reports(read_table(spark, new_reports))


def _champion(spark: SparkSession, models: str, promote: str = ""):
    """Check that the champion model in MODELS loads and show its threshold; --promote sets a new champion first."""
    store = ModelStore(spark, models)
    deployment = store.deployment(promote or store.champion())
    if promote:
        store.promote(promote)
    print(
        f"{deployment.version}: {len(deployment.model.trees)} trees, threshold {deployment.threshold}"
    )


def _drift(
    spark: SparkSession,
    baseline: str,
    current: str,
    models: str,
    report: str,
    limit: int = CURRENT_WINDOW_ROWS,
    warm: bool = False,
    version: str = DEFAULT_VERSION,
):
    """Test the latest payments in CURRENT for drift from BASELINE."""
    return reports.drift(spark, baseline, current, models, report, limit, warm, version)


def _quality(
    spark: SparkSession,
    baseline: str,
    current: str,
    models: str,
    report: str,
    limit: int = CURRENT_WINDOW_ROWS,
    version: str = DEFAULT_VERSION,
    policy: str = "",
):
    """Report a model's quality on BASELINE and on the latest payments in CURRENT."""
    return reports.quality(
        spark, baseline, current, models, report, limit, version, policy or None
    )


def _alerts(
    spark: SparkSession,
    log: str,
    output: str,
    latency_ms: float = AlertRules.latency_limit_ms,
    fraud_per_second: float = AlertRules.fraud_per_second_limit,
    range_minutes: int = AlertRules.range_minutes,
    hold_minutes: int = AlertRules.hold_minutes,
):
    """Evaluate the latency and fraud-rate alerts for every minute of the decision LOG."""
    rules = AlertRules(latency_ms, fraud_per_second, range_minutes, hold_minutes)
    return reports.write_alerts(spark, log, output, rules).filter("state = 'firing'")


def _chain(
    spark: SparkSession,
    source: str,
    folder: str,
    cards: int = Cards.count,
    keep_cards: bool = False,
    rounds: int = BoostingSettings.max_rounds,
):
    """Run or resume the offline pipeline from the CSV files in SOURCE to a model and decisions in FOLDER."""
    settings = BoostingSettings(max_rounds=rounds)
    return lifecycle.run_offline_pipeline(
        spark, source, folder, Cards(cards, keep_own=keep_cards), settings
    )


def _retrain(
    spark: SparkSession,
    baseline: str,
    current: str,
    models: str,
    output: str = "",
    drift_share: float = DriftRules.dataset_share,
    rounds: int = BoostingSettings.max_rounds,
):
    """If drift is detected, train a challenger and promote it, in MODELS or --output, if its cost is lower."""
    rules = DriftRules(dataset_share=drift_share)
    settings = BoostingSettings(max_rounds=rounds)
    return lifecycle.retrain_if_drifted(
        spark, baseline, current, models, output or models, rules, settings
    )


def _watch_csv(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    every: str = "",
    cards: int = Cards.count,
    keep_cards: bool = False,
):
    """Append CSV files to TABLE as they arrive in LANDING; keep running with --every '30 seconds'."""
    lines = read_lines_stream(spark, landing)
    stream_config = Run(checkpoint, every or None)
    return payments.ingest_files(
        lines, stream_config, table, quarantine, Cards(cards, keep_own=keep_cards)
    )


def _watch_payments(
    spark: SparkSession,
    landing: str,
    feature_table: str,
    checkpoint: str,
    every: str = "",
):
    """Incrementally update FEATURE_TABLE from the Parquet payment files that arrive in LANDING."""
    new_payments = clean_payments(read_stream(spark, landing, schemas.PAYMENTS_SCHEMA))
    return payments.maintain_features(
        new_payments, Run(checkpoint, every or None), feature_table
    )


def _watch_decisions(
    spark: SparkSession,
    landing: str,
    folder: str,
    every: str = "",
    latency_ms: float = AlertRules.latency_limit_ms,
    fraud_per_second: float = AlertRules.fraud_per_second_limit,
):
    """Incrementally update the metrics and alerts in FOLDER from the Parquet decision files that arrive in LANDING."""
    decisions = read_stream(spark, landing, schemas.DECISIONS_SCHEMA)
    alert_store = monitoring.AlertBoard(
        spark, folder, AlertRules(latency_ms, fraud_per_second)
    )
    return monitoring.maintain_alerts(
        decisions, Run(f"{folder}/progress", every or None), alert_store
    )


def _serve(
    spark: SparkSession,
    landing: str,
    models: str,
    folder: str,
    version: str = "",
    policy: str = "",
    every: str = "",
    file_format: str = "parquet",
    latency_ms: float = AlertRules.latency_limit_ms,
    fraud_per_second: float = AlertRules.fraud_per_second_limit,
):
    """Score the requests that arrive in LANDING; write the decision log, metrics and alerts to FOLDER."""
    store = ModelStore(spark, models)
    requests = read_stream(spark, landing, schemas.REQUESTS_SCHEMA, file_format)
    stream_config = Run(f"{folder}/progress", every or None)
    service = ScoringService(spark, folder, AlertRules(latency_ms, fraud_per_second))
    return service.start(
        requests,
        stream_config,
        store.deployment(version or store.champion(), policy_path=policy or None),
    )


def _import_table(
    spark: SparkSession,
    url: str,
    name: str,
    table: str,
    key: str = "id",
    settings: str = "",
):
    """Overwrite TABLE with the database table NAME at the JDBC URL; --settings is a JSON file of JDBC options."""
    Table(spark, table).replace(
        read_database_table(spark, url, name, key, _read_jdbc_options(spark, settings))
    )


def _export_table(
    spark: SparkSession,
    table: str,
    url: str,
    name: str,
    replace: bool = False,
    settings: str = "",
):
    """Append TABLE to the database table NAME at the JDBC URL, or overwrite its rows with --replace."""
    write_database_table(
        read_table(spark, table),
        url,
        name,
        replace,
        _read_jdbc_options(spark, settings),
    )


def _read_jdbc_options(spark: SparkSession, path: str) -> dict[str, str]:
    return json.loads(files.read_text(spark, path)) if path else {}


def _compact(spark: SparkSession, table: str):
    """Compact the small incremental writes of TABLE into one."""
    Table(spark, table).compact()


def _get_query(name: str) -> Callable[..., DataFrame]:
    if name not in plans.catalog():
        raise schemas.DataError(f"there is no query {name}; `list` shows them all")
    return plans.catalog()[name]


def _describe_queries(name: str | None) -> str:
    """Return the named query's full docstring, or a one-line summary of every query if no name is given."""
    if name:
        return inspect.getdoc(_get_query(name))
    return "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in plans.catalog().items()
    )


def _query(spark: SparkSession, name: str, data: str, out: str = ""):
    """Run the named query on the folder DATA; write its result and auxiliary tables to --out."""
    query = _get_query(name)
    accepts_out = "out" in inspect.signature(query).parameters
    result = query(spark, data, out=out) if accepts_out and out else query(spark, data)
    return Table(spark, f"{out}/result").replace(result) if out else result


_COMMANDS = (
    _ingest,
    _features,
    _refresh,
    _train,
    _publish,
    _tune,
    _score,
    _deploy_policy,
    _shadow,
    _backfill,
    _label,
    _champion,
    _drift,
    _quality,
    _alerts,
    _chain,
    _retrain,
    _watch_csv,
    _watch_payments,
    _watch_decisions,
    _serve,
    _import_table,
    _export_table,
    _compact,
    _query,
)


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add each command parameter after `spark` as a positional argument, or as an option if it has a default."""
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, metavar=parameter.name.upper())
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            help_text = "default: %(default)s" if parameter.default else None
            parser.add_argument(
                option,
                type=parameter.annotation,
                default=parameter.default,
                help=help_text,
            )
    parser.set_defaults(command=command)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardrisk", description="Card-fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        name = command.__name__.strip("_").replace("_", "-")
        _add_arguments(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    list_parser = subparsers.add_parser(
        "list", help="List the named queries, or describe one."
    )
    list_parser.add_argument("name", nargs="?", metavar="NAME")
    list_parser.set_defaults(command=None)
    return parser


def _run(command: Callable, arguments: dict) -> None:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cardrisk").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result = command(spark, **arguments)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, DataFrame):
            result.show(40, truncate=32)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(_parser().parse_args(argv))
    command = arguments.pop("command")
    try:
        if command is None:
            print(_describe_queries(arguments["name"]))
        else:
            _run(command, arguments)
    except schemas.DataError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
