"""Build the feature table and update it incrementally as payments arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators.features import build_feature_table, clean_payments
from cardrisk.operators.trailing import HOUR_TOTAL_COLUMN
from cardrisk.operators.velocity import with_velocity
from cardrisk.runtime import cleans_up, stage
from cardrisk.schemas import (
    PAYMENTS_SCHEMA,
    VELOCITY_FEATURES,
    DataError,
    conform_to_schema,
)
from cardrisk.sources.card_history import OPEN_COLUMN, CardHistory
from cardrisk.sources.tables import Table, read_table

_log = logging.getLogger(__name__)


def feature_store(spark: SparkSession, path: str) -> Table:
    """Return the feature table at `path`."""
    return Table(spark, path, key=["id"], days="sorted")


def build(spark: SparkSession, payments_path: str, features_path: str) -> DataFrame:
    """Overwrite the feature table with the features of all stored payments, and return it."""
    payments = conform_to_schema(
        read_table(spark, payments_path), PAYMENTS_SCHEMA, payments_path
    )
    if payments.isEmpty():
        raise DataError(
            f"{payments_path} is empty; load payments before building features"
        )
    features = feature_store(spark, features_path).replace(
        build_feature_table(payments)
    )
    _log.info("wrote the features of %s to %s", payments_path, features_path)
    return features


def merge_velocity(table: Table, rows: DataFrame, load: str | None = None) -> None:
    """Upsert new payments with their velocity features, and update the existing rows they affect.

    Columns other than `id`, `ts`, `card_id` and `amount` are passed through. Only the existing payments that may
    change and those at their window boundaries are read. Ids that already exist are skipped.
    """
    if load and table.has_load(load):
        return
    columns = [*rows.columns, *VELOCITY_FEATURES]
    if not table.exists():
        table.append(with_velocity(rows).select(*columns), load)
        return
    velocity = F.struct(*VELOCITY_FEATURES)
    history = CardHistory(table).around(rows, revise=True)
    existing = stage(
        history.select(
            *rows.columns, HOUR_TOTAL_COLUMN, OPEN_COLUMN, velocity.alias("_was")
        )
    )
    new_rows = stage(
        rows.join(existing.select("id"), "id", "left_anti").withColumn(
            OPEN_COLUMN, F.lit(True)
        )
    )
    recomputed = with_velocity(existing.unionByName(new_rows, allowMissingColumns=True))
    changed = recomputed.filter(
        F.col(OPEN_COLUMN) & ~velocity.eqNullSafe(F.col("_was"))
    )
    table.append(changed.select(*columns), load)


def merge_payments(table: Table, payments: DataFrame, load: str | None = None) -> None:
    """Clean full payment records and upsert them with `merge_velocity` into the feature table written by `build`."""
    merge_velocity(table, clean_payments(payments), load)


@cleans_up
def refresh(spark: SparkSession, arrivals_path: str, features_path: str) -> DataFrame:
    """Merge the payments at `arrivals_path` into the feature table, and return it."""
    table = feature_store(spark, features_path)
    merge_payments(
        table,
        conform_to_schema(
            read_table(spark, arrivals_path), PAYMENTS_SCHEMA, arrivals_path
        ),
    )
    return table.read()
