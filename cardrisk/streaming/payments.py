"""Streaming jobs over payments: ingestion, incremental feature updates, scoring and drift monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrisk.jobs.features import feature_store, merge_velocity
from cardrisk.jobs.ingest import parse_and_reconcile
from cardrisk.models.scoring import with_decision
from cardrisk.models.trees import Deployment
from cardrisk.operators.drift import DriftRules
from cardrisk.operators.drift_over_time import BaselineBins
from cardrisk.operators.ingest import (
    Cards,
    get_valid_payments,
    get_rejected_lines,
    with_pseudo_cards,
)
from cardrisk.operators.ordering import with_global_row_number
from cardrisk.operators.velocity import velocity_on_arrival
from cardrisk.schemas import (
    LOADED_PAYMENTS_SCHEMA,
    LINEAGE_COLUMNS,
    PAYMENT_COLUMNS,
    VELOCITY_FEATURES,
)
from cardrisk.sources.card_history import CardHistory
from cardrisk.sources.csv_files import in_reading_order, add_line_numbers
from cardrisk.sources.merging import open_summary_table
from cardrisk.sources.tables import Table
from cardrisk.streaming.batches import Run


def ingest_files(
    lines: DataFrame,
    config: Run,
    payments_path: str,
    quarantine_path: str,
    card_config: Cards = Cards(),
) -> StreamingQuery:
    """Append the CSV files of a `load_text_lines` stream to the payments table and quarantine invalid lines.

    Each row keeps its source file and line number, as in a batch load. New ids continue from the table's maximum id.
    Ids increase across writes, so only the latest non-empty write is read to find that maximum.
    """
    spark = lines.sparkSession
    table = Table(spark, payments_path)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        parsed = parse_and_reconcile(add_line_numbers(batch))
        Table(spark, quarantine_path).append(get_rejected_lines(parsed), load_id)
        max_ids = (df.agg(F.max("id")).first()[0] for df in table.newest_first())
        last_id = next((max_id for max_id in max_ids if max_id is not None), 0)
        numbered = with_global_row_number(
            get_valid_payments(parsed), LINEAGE_COLUMNS, "id"
        ).withColumn("id", F.col("id") + last_id)
        table.append(
            with_pseudo_cards(numbered, card_config, keys=LINEAGE_COLUMNS).select(
                *LOADED_PAYMENTS_SCHEMA.names
            ),
            load_id,
        )

    return config.start(lines, process_batch, prepare=in_reading_order)


def maintain_features(
    payments: DataFrame, config: Run, features_path: str
) -> StreamingQuery:
    """Update velocity features incrementally to match a full rebuild, recomputing rows affected by late payments.

    The stream's other columns are stored too, so a `clean_payments` stream maintains the whole feature table.
    """
    table = feature_store(payments.sparkSession, features_path)
    return config.start(
        payments.drop("arrived_at"),
        lambda batch, load_id: merge_velocity(table, batch, load_id),
    )


def score_payments(
    payments: DataFrame, config: Run, deployment: Deployment, log_path: str
) -> StreamingQuery:
    """Score each payment with its velocity features as of arrival, and write both to an append-only decision log.

    Payments must arrive in id order. The log also serves as the card history: keyed state would send a hot card to a
    single task, and would have to evict rows that a late-arriving payment still needs.
    """
    decision_log = Table(payments.sparkSession, log_path, days="sorted")
    columns = (
        *PAYMENT_COLUMNS,
        *VELOCITY_FEATURES,
        "score",
        "threshold",
        "is_fraud",
        "model_version",
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        if not decision_log.has_load(load_id):
            history = (
                CardHistory(decision_log).around(batch)
                if decision_log.exists()
                else None
            )
            decision_log.append(
                with_decision(velocity_on_arrival(batch, history), deployment).select(
                    *columns
                ),
                load_id,
            )

    return config.start(payments, process_batch)


def monitor_drift(
    payments: DataFrame,
    config: Run,
    baseline: BaselineBins,
    drift_path: str,
    rules: DriftRules = DriftRules(),
) -> StreamingQuery:
    """Upsert the drift from the baseline per day and column. State is one row of bin counts per day and column."""
    table = open_summary_table(payments.sparkSession, drift_path, "day", "column_name")
    return config.start(baseline.daily_drift(payments, rules), table.append, "update")
