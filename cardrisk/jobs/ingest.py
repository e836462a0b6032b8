"""Load source CSV files into the payments table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators.ingest import (
    Cards,
    filter_data_lines,
    summarize_load,
    get_valid_payments,
    parse_lines,
    get_rejected_lines,
    with_pseudo_cards,
)
from cardrisk.operators.ordering import with_global_row_number
from cardrisk.runtime import cleans_up, run_concurrently, stage
from cardrisk.schemas import (
    DECISIONS_SCHEMA,
    LOADED_PAYMENTS_SCHEMA,
    LINEAGE_COLUMNS,
    DataError,
    enforce_not_null,
)
from cardrisk.sources.csv_files import read_lines
from cardrisk.sources.merging import open_decision_log
from cardrisk.sources.tables import Table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The payments table after a load, with its row count and fraud rate (mean label)."""

    payments: DataFrame
    n_rows: int
    fraud_rate: float


def create_tables(
    spark: SparkSession, payments_path: str, log_path: str | None = None
) -> None:
    """Create an empty payments table and, if `log_path` is given, an empty decision log, unless they already exist."""
    Table(spark, payments_path).create(LOADED_PAYMENTS_SCHEMA)
    if log_path:
        open_decision_log(spark, log_path).create(DECISIONS_SCHEMA)


def parse_and_reconcile(lines: DataFrame) -> DataFrame:
    """Stage the output of `parse_lines`, and fail unless each data line yields exactly one valid or rejected record."""
    parsed, n_lines = run_concurrently(
        lines.sparkSession,
        [lambda: stage(parse_lines(lines)), filter_data_lines(lines).count],
    )
    if (n_records := parsed.count()) != n_lines:
        raise DataError(
            f"{n_lines} data lines gave {n_records} records; every file needs exactly one line 1"
        )
    return parsed


@cleans_up
def load_csv(
    spark: SparkSession,
    source: str,
    payments_path: str,
    quarantine_path: str,
    log_path: str | None = None,
    cards: Cards = Cards(),
) -> LoadResult:
    """Overwrite the payments table with the valid lines of the CSV files in `source`, and quarantine the rest.

    Ids are assigned sequentially from 1 by file name and line number, and pseudo card ids are derived from them, so
    the load is idempotent. All lines are validated first; if none is valid, the load fails and leaves the existing
    payments unchanged.
    """
    create_tables(spark, payments_path, log_path)
    parsed = parse_and_reconcile(read_lines(spark, source))
    Table(spark, quarantine_path).replace(get_rejected_lines(parsed))
    valid_df = get_valid_payments(parsed)
    n_rows, fraud_rate = summarize_load(valid_df).first()
    if not n_rows:
        raise DataError(f"{source} has no loadable line; see {quarantine_path}")
    payments = with_pseudo_cards(
        with_global_row_number(valid_df, LINEAGE_COLUMNS, "id", n_rows), cards
    )
    stored_df = Table(spark, payments_path).replace(
        enforce_not_null(payments, LOADED_PAYMENTS_SCHEMA, "the payments")
    )
    _log.info("loaded %d payments with a fraud rate of %.6f", n_rows, fraud_rate)
    return LoadResult(stored_df, n_rows, fraud_rate)
