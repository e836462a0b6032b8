"""Queries that ingest, validate and store payments, requests, decisions and reports."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.jobs.ingest import load_csv
from cardrisk.jobs.labels import LabelledLog
from cardrisk.operators.health import (
    compute_daily_lateness,
    summarize_dataset_health,
    repeats,
)
from cardrisk.operators.ingest import (
    summarize_files,
    summarize_load,
    get_valid_payments,
    parse_lines,
    get_rejected_lines,
    with_pseudo_cards,
)
from cardrisk.operators.labels import find_unmatched_requests
from cardrisk.operators.log_analysis import compute_daily_totals
from cardrisk.operators.ordering import (
    build_key_range_predicates,
    with_payment_position,
)
from cardrisk.operators.requests import (
    NUMERIC_COLUMNS,
    parse_unique_requests,
    build_model_input_vectors,
    get_valid_requests,
)
from cardrisk.plans.output import resolve_output_folder, publish_table
from cardrisk.runtime import stage
from cardrisk.schemas import LINEAGE_COLUMNS, PAYMENT_COLUMNS
from cardrisk.sources.folder import (
    BASELINE_TABLE,
    DECISIONS_TABLE,
    CSV_LINES_TABLE,
    PAYMENTS_TABLE,
    DataFolder,
)
from cardrisk.sources.merging import open_decision_log, log_decisions

_NUM_REPORT_BATCHES = 3


def ingest_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load a batch of CSV files into the payments table, the source for all downstream steps.

    Returns one payment per valid line. Ids are sequential from 1 in file name and line order, and cards are derived
    from the ids, so reruns produce the same table. Invalid lines are written to `quarantine`, and a failed load leaves
    the existing payments unchanged.
    """
    output_folder = resolve_output_folder(spark, out)
    source_path = DataFolder(spark, data_dir).path(CSV_LINES_TABLE)
    load_result = load_csv(
        spark,
        source_path,
        output_folder.path(PAYMENTS_TABLE),
        output_folder.path("quarantine"),
        output_folder.path(DECISIONS_TABLE),
    )
    return load_result.payments.drop(*LINEAGE_COLUMNS)


def ingest_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report rejected CSV lines and their rejection reasons so that the data provider can fix them.

    Writes and returns each invalid line with its first error: 'no_class_column', 'no_amount_column', 'field_count',
    'bad_class', 'bad_amount' or 'bad_time'. Header lines and empty lines are not errors.
    """
    return publish_table(
        get_rejected_lines(parse_lines(DataFolder(spark, data_dir).lines())),
        out,
        "quarantine",
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a CSV batch as a dry run, without writing to any table.

    Returns one row with the number of payments that would be loaded and their fraud rate.
    """
    return summarize_load(
        get_valid_payments(parse_lines(DataFolder(spark, data_dir).lines()))
    )


def ingest_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file in a CSV batch to detect schema differences and high rejection rates.

    Returns one row per file, including unusable ones, with its class, amount and time column names, its number of PCA
    components, its valid and rejected line counts, and the fraud rate of the valid lines.
    """
    return summarize_files(DataFolder(spark, data_dir).lines())


def assign_pseudo_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the card ids of stored payments by assigning each payment to one of 5,000 pseudo-cards.

    Returns one row per payment. The assignment is uniform and depends only on the seed and the payment id.
    """
    return with_pseudo_cards(
        DataFolder(spark, data_dir).payments().select(*PAYMENT_COLUMNS)
    )


def check_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for empty or single-class tables before starting an expensive training run.

    Returns one row each for the payments and the feature table, with total, unlabelled and incomplete row counts, the
    fraud rate, and a `status` of 'ok', 'empty' or 'single_class'. Fails if a table does not match its schema.
    """
    data_folder = DataFolder(spark, data_dir)
    return summarize_dataset_health(data_folder.payments(), PAYMENTS_TABLE).union(
        summarize_dataset_health(data_folder.baseline(), BASELINE_TABLE)
    )


def payment_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure payment arrival delays, which determine how long a day's features can still change.

    Returns one row per payment date, with the number of out-of-order payments, the numbers more than an hour and more
    than a day late, and the maximum delay.
    """
    return compute_daily_lateness(DataFolder(spark, data_dir).payments())


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments, which may be double charges and also inflate the card's velocity features.

    Returns one row per duplicated (card, timestamp, amount) key, with its row count, first and last id, and the total
    amount of the extra rows.
    """
    return repeats(DataFolder(spark, data_dir).payments())


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate each request body using the scoring service's rules.

    Returns one row per scoring request, with redeliveries deduplicated. Valid requests have their parsed fields, with
    absent numbers defaulting to 0.0. Invalid requests have only an `error`: 'body', 'card_id', 'amount', 'velocity' or
    'component'.
    """
    parsed_df = parse_unique_requests(DataFolder(spark, data_dir).calls(spread=False))
    return parsed_df.select("request_id", "ts", "error", "card_id", *NUMERIC_COLUMNS)


def assemble_request_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact input vector that each model version would receive for each valid request.

    Returns one row per request and version, including retired versions. Features that are not in the request schema
    default to 0.0. A velocity field sent as null stays null and is counted in `n_missing`.
    """
    data_folder = DataFolder(spark, data_dir)
    return build_model_input_vectors(
        get_valid_requests(data_folder.calls()), data_folder.models().feature_lists()
    )


def export_card_histories(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export all payments to files in which each card's history is contiguous.

    When the files are read in name order, rows are sorted by card, time and id. `card_position` is a payment's row
    number in that order, and `time_position` is its row number in time order.
    """
    time_ordered_df = with_payment_position(
        DataFolder(spark, data_dir).payments().select(*PAYMENT_COLUMNS), "time_position"
    )
    card_ordered_df = with_payment_position(
        stage(time_ordered_df), "card_position", by_card=True
    ).sortWithinPartitions("card_position")
    output_columns = ("id", "card_id", "ts", "amount", "card_position", "time_position")
    return publish_table(card_ordered_df.select(*output_columns), out, "card_histories")


def archive_decision_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Copy the decision log into an archive partitioned by day.

    Reruns insert only ids that are not already archived. Returns the archive's control totals per day and outcome: row
    count, id range, time range and amount.
    """
    archive = open_decision_log(
        spark, resolve_output_folder(spark, out).path("decision_archive")
    )
    log_decisions(archive, DataFolder(spark, data_dir).decisions())
    return compute_daily_totals(archive.read())


def merge_decision_labels(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain a copy of the decision log with each decision's current label.

    Reports are upserted in three batches; the merge is idempotent and order-independent. Returns one row per decision
    with its label, if any, and its report count. Reports for unknown decisions are written to `unmatched`.
    """
    data_folder = DataFolder(spark, data_dir)
    labelled_log = LabelledLog(
        spark, f"{resolve_output_folder(spark, out).folder}/labelled_log"
    )
    labelled_log.add_decisions(data_folder.decisions())
    reports = data_folder.reports()
    for batch_predicate in build_key_range_predicates(
        reports, "label_id", _NUM_REPORT_BATCHES
    ):
        labelled_log.apply_reports(reports.filter(batch_predicate))
    return labelled_log.decisions.read()


def find_lost_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile requests against the decision log to find decisions that were served but never logged.

    Returns the valid requests that have no decision with the same card and amount in the 60 seconds starting at the
    request timestamp.
    """
    data_folder = DataFolder(spark, data_dir)
    return find_unmatched_requests(
        stage(get_valid_requests(data_folder.calls(), ["card_id", "amount"])),
        data_folder.decisions(),
    )
