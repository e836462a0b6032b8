"""Deduplicating appends and incremental merges. Writes are idempotent when retried with the same load ID."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.columns import ColumnOrName, alias_columns
from cardrisk.operators.joins import join_lookup_table
from cardrisk.schemas import DECISIONS_SCHEMA, enforce_not_null
from cardrisk.sources.tables import Table


def content_digest(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of `columns` that is independent of row order and partitioning."""
    return F.concat_ws(
        ".", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(28, 0)"))
    )


def compute_load_id(rows: DataFrame) -> str:
    """Compute a load ID from the row content alone, so that a later run recognises the same input."""
    return rows.agg(content_digest(rows.columns)).first()[0]


def build_range_predicate(rows: DataFrame, **columns: ColumnOrName) -> Column:
    """Build a predicate that limits each named column to the min/max range of its expression over `rows`.

    This lets a scan prune the partitions and row groups that a load cannot affect.
    """
    ranges = rows.agg(
        *(F.array(F.min(column), F.max(column)) for column in columns.values())
    ).first()
    return reduce(
        operator.and_,
        (F.col(name).between(low, high) for name, (low, high) in zip(columns, ranges)),
    )


def build_semi_join_filter(
    rows: DataFrame, scan_column: str, key_column: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a scan filter that semi-joins `scan_column` to `key_column` of staged `rows`, before versions are merged."""
    key_count, low, high = rows.agg(
        F.count("*"), F.min(key_column), F.max(key_column)
    ).first()
    keys_df = rows.select(F.col(key_column).alias(scan_column))
    return lambda scan_df: join_lookup_table(
        scan_df.filter(F.col(scan_column).between(low, high)),
        keys_df,
        [scan_column],
        "left_semi",
        key_count,
    )


def append_new_rows(
    table: Table,
    rows: DataFrame,
    key: str,
    load_id: str | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Append and return the rows whose `key` is not in the table yet. With `repeats`, also deduplicate the input.

    Keys are checked against the table itself, so duplicates are caught however late they arrive, without unbounded state.
    """
    if load_id and table.has_load(load_id):
        return table.read_load(load_id)
    new_df = rows.dropDuplicates([key]) if repeats else rows
    if table.exists():
        range_predicate = build_range_predicate(
            rows, **{key: key}, **({"day": clock.day("ts")} if table.days else {})
        )
        new_df = new_df.join(
            table.read(range_predicate).select(key), key, "left_anti"
        ).select(*rows.columns)
    return table.append(new_df, load_id)


def open_summary_table(spark: SparkSession, path: str, *key_columns: str) -> Table:
    """Open an aggregate table that a stream upserts into."""
    return Table(spark, path, key_columns)


def merge_increments(
    table: Table,
    increments_df: DataFrame,
    load_id: str,
    aggregations: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge `increments_df` into the stored rows by key and return the upserted rows.

    Columns are summed unless `aggregations` specifies a different aggregate.
    """
    table.create(increments_df.schema)
    combined_df = increments_df.withColumn("_changed", F.lit(True)).unionByName(
        table.read(before=load_id), allowMissingColumns=True
    )
    sums = {
        name: F.sum(name) for name in increments_df.columns if name not in table.key
    }
    totals_df = combined_df.groupBy(*table.key).agg(
        *alias_columns({**sums, **(aggregations or {})}),
        F.bool_or("_changed").alias("_changed")
    )
    return table.append(
        totals_df.filter("_changed").select(*increments_df.columns), load_id
    )


def open_decision_log(spark: SparkSession, path: str) -> Table:
    """Open the decision log at `path`. It is partitioned by day in place of a timestamp index."""
    return Table(spark, path, days="folders")


def log_decisions(
    decision_log: Table,
    decisions_df: DataFrame,
    load_id: str | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Append and return the decisions whose ID is not logged yet. A null in a required column fails the whole write."""
    return append_new_rows(
        decision_log,
        enforce_not_null(decisions_df, DECISIONS_SCHEMA, "the decisions"),
        "id",
        load_id,
        repeats,
    )
