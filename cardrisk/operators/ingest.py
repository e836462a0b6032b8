"""Parse raw CSV lines into payments, using each file's own header."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.csv_cells import (
    parse_number_cell,
    parse_timestamp_cell,
    split_cells,
    unquoted,
)
from cardrisk.functions.numbers import draw, finite
from cardrisk.operators.frames import with_column_evaluated_once
from cardrisk.operators.joins import join_lookup_table
from cardrisk.schemas import PCA_COLUMNS

# The epoch of the `Time` column (in seconds), and the default timestamp for files without a time column.
TIME_ORIGIN = datetime.datetime(2024, 1, 1)

# Accepted header names for each field, in priority order. PCA components match `V<n>`, falling back to `v<n>`.
COLUMN_ALIASES = {
    "class": ["Class", "class"],
    "amount": ["Amount", "amount"],
    "time": ["Time", "ts"],
    "card": ["card_id"],
}


@dataclass(frozen=True)
class Cards:
    """Settings for synthetic card ids '1'..'count'.

    Most source files are anonymized, but velocity features need a card id to group by. With `keep_own`, existing card
    ids are preserved and only missing ones are filled.
    """

    count: int = 5000
    seed: int = 42
    keep_own: bool = False

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError("there must be at least one card")


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return one row per file with `n_fields`, `<field>_column`, `<field>_at` and `components_at`.

    `<field>_column` is the matched header name and `<field>_at` its zero-based index. Both are null if the file lacks
    that column.
    """
    header = F.transform(split_cells(F.col("line")), unquoted)
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", header.alias("names")
    )
    header_names = F.col("names")

    def resolve_alias(aliases: Column) -> Column:
        return F.get(F.array_intersect(aliases, header_names), 0)

    def index_of(name: Column) -> Column:
        return F.array_position(header_names, name).cast("int") - 1

    resolved_names = {
        field: resolve_alias(F.lit(aliases))
        for field, aliases in COLUMN_ALIASES.items()
    }
    component_indices = F.transform(
        F.lit(list(PCA_COLUMNS)),
        lambda name: index_of(resolve_alias(F.array(F.upper(name), name))),
    )
    return headers.select(
        "file_name",
        F.size(header_names).alias("n_fields"),
        *(name.alias(f"{field}_column") for field, name in resolved_names.items()),
        *(
            index_of(name).alias(f"{field}_at")
            for field, name in resolved_names.items()
        ),
        component_indices.alias("components_at"),
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and empty lines."""
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into `ts`, an optional `card_id`, `amount`, the PCA components and `label`.

    `reason` is null for valid lines. Otherwise it names the first failed check and `line` holds the raw text. A
    component is 0.0 if its column is missing and null if its value is not a finite number; neither rejects the line.
    """
    line = F.col("line")
    cells = F.col("cells")
    components = F.col("components")

    def parse_component(index: Column) -> Column:
        return F.when(index.isNull(), 0.0).otherwise(
            parse_number_cell(F.get(cells, index))
        )

    records = join_lookup_table(
        filter_data_lines(lines), infer_file_layouts(lines), ["file_name"]
    )
    parsed_cols = {
        "label": parse_number_cell(F.get(cells, "class_at")).try_cast("int"),
        "amount": parse_number_cell(F.get(cells, "amount_at")),
        "seconds": parse_number_cell(F.get(cells, "time_at")),
        "written_time": parse_timestamp_cell(F.get(cells, "time_at")),
        "card_id": F.nullif(unquoted(F.get(cells, "card_at")), F.lit("")),
        "components": F.transform(
            F.transform("components_at", parse_component), finite
        ),
    }
    return (
        with_column_evaluated_once(records, "cells", split_cells(line))
        .withColumns(parsed_cols)
        .withColumn("ts", _parse_event_time())
        .withColumn("reason", _rejection_reason())
        .select(
            "file_name",
            "line_no",
            "reason",
            F.when(F.isnotnull("reason"), line).alias("line"),
            "ts",
            "card_id",
            "amount",
            *(components[index].alias(name) for index, name in enumerate(PCA_COLUMNS)),
            "label",
        )
    )


def _parse_event_time() -> Column:
    """Derive the event time from the file's time column. Null if unparseable or outside the years 1..9999."""
    time_column = F.col("time_column")
    seconds = F.col("seconds")
    parsed_ts = F.col("written_time")
    min_seconds, max_seconds = (
        (bound - TIME_ORIGIN).total_seconds()
        for bound in (datetime.datetime.min, datetime.datetime.max)
    )
    origin = clock.timestamp_ntz_lit(TIME_ORIGIN)
    offset_micros = (seconds.cast("decimal(18, 6)") * clock.SECOND).cast("long")
    return (
        F.when(time_column.isNull(), origin)
        .when(time_column == "ts", F.when(F.year(parsed_ts) >= 1, parsed_ts))
        .when(
            (seconds >= min_seconds) & (seconds < max_seconds),
            clock.add_micros(origin, offset_micros),
        )
    )


def _rejection_reason() -> Column:
    return (
        F.when(F.isnull("class_at"), "no_class_column")
        .when(F.isnull("amount_at"), "no_amount_column")
        .when(F.size("cells") != F.col("n_fields"), "field_count")
        .when(F.isnull("label"), "bad_class")
        .when(finite("amount").isNull(), "bad_amount")
        .when(F.isnull("ts"), "bad_time")
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their rejection reasons."""
    return parsed_df.filter(F.isnotnull("reason")).select(
        "file_name", "line_no", "reason", "line"
    )


def get_valid_payments(parsed_df: DataFrame) -> DataFrame:
    """Return the payments that passed validation. Ids are not assigned yet."""
    return parsed_df.filter(F.isnull("reason")).drop("reason", "line")


def with_pseudo_cards(
    payments: DataFrame, config: Cards = Cards(), keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Set `card_id` to a uniformly distributed synthetic id, derived from the seed and the `keys` columns."""
    pseudo_card_id = (F.pmod(draw(config.seed, *keys), F.lit(config.count)) + 1).cast(
        "string"
    )
    return payments.withColumn(
        "card_id",
        F.coalesce("card_id", pseudo_card_id) if config.keep_own else pseudo_card_id,
    )


def summarize_load(payments: DataFrame) -> DataFrame:
    """Return one row with the payment count and fraud rate."""
    return payments.agg(
        F.count("*").alias("n_rows"), F.avg("label").alias("fraud_rate")
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header variant, loaded and rejected line counts, and fraud rate."""
    is_valid = F.isnull("reason")
    file_stats = (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_valid).alias("n_loaded"),
            F.count_if(~is_valid).alias("n_rejected"),
            F.avg(F.when(is_valid, F.col("label"))).alias("fraud_rate"),
        )
    )
    n_components = F.size(F.array_compact("components_at")).alias("n_components")
    layouts = infer_file_layouts(lines).select(
        "file_name", "class_column", "amount_column", "time_column", n_components
    )
    return layouts.join(file_stats, "file_name", "left").fillna(
        0, ["n_lines", "n_loaded", "n_rejected"]
    )
