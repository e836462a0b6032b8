"""Read the subset of a stored payments table that a new load's velocity features depend on.

Window lengths are whole hours, so a payment's window boundaries fall in four of its card's hourly buckets. Every other
bucket is fully inside or outside each window and is read as one pre-aggregated row, regardless of its payment count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import clock
from cardrisk.functions.columns import alias_columns
from cardrisk.operators.joins import join_lookup_table
from cardrisk.operators.money import BASE, Ledger
from cardrisk.operators.trailing import HOUR_TOTAL_COLUMN
from cardrisk.operators.velocity import MAX_LOOKBACK_MICROS, WINDOW_HOURS
from cardrisk.runtime import stage
from cardrisk.sources.tables import Table

# Flags stored payments whose features may need to be recomputed because of the load.
OPEN_COLUMN = "_open"

_CARD_HOUR_KEY = ["card_id", "hour"]


@dataclass(frozen=True)
class CardHistory:
    """A payments table (`card_id`, `ts`, `amount`) stored by day, with hourly totals per card in a subdirectory.

    The totals are derived data. They are refreshed before each use, regardless of which job wrote to the table.
    """

    payments: Table

    @property
    def totals(self) -> Table:
        """The aggregate table holding the latest payment timestamp `ts` and exact sums per card and hour."""
        return Table(
            self.payments.spark,
            f"{self.payments.path}/hourly",
            key=_CARD_HOUR_KEY,
            days="sorted",
        )

    def around(self, load_df: DataFrame, revise: bool = False) -> DataFrame:
        """Return stored payments for the staged load's window boundary hours, and `HOUR_TOTAL_COLUMN` for other hours.

        With `revise`, also cover the windows of stored payments that follow the load's, flagged by `OPEN_COLUMN`.
        """
        self._catch_up()
        card_ranges_df = stage(
            load_df.groupBy("card_id").agg(
                F.min("ts").alias("first"), F.max("ts").alias("last")
            )
        )
        start = clock.add_micros("first", -MAX_LOOKBACK_MICROS)
        end = clock.add_micros(
            "last", (MAX_LOOKBACK_MICROS if revise else 0) + clock.HOUR
        )
        card_count, *day_range = card_ranges_df.agg(
            F.count("*"), clock.day(F.min(start)), clock.day(F.max(end))
        ).first()

        def join_card_ranges(df: DataFrame) -> DataFrame:
            return join_lookup_table(
                df, card_ranges_df, ["card_id"], table_rows=card_count
            )

        def filter_to_time_range(scan_df: DataFrame) -> DataFrame:
            candidates_df = join_card_ranges(
                scan_df.filter(F.col("day").between(*day_range))
            )
            return candidates_df.filter(
                F.col("hour").between(clock.hour_start(start), end)
            )

        hourly_df = join_card_ranges(self.totals.read(filter_to_time_range))
        hourly_df = stage(
            hourly_df.withColumn(
                OPEN_COLUMN, F.lit(revise) & (F.col("ts") >= F.col("first"))
            ).drop("first", "last")
        )
        target_hours_df = _select_card_hours(load_df).union(
            hourly_df.filter(OPEN_COLUMN).select(*_CARD_HOUR_KEY)
        )
        boundary_hours = F.array(
            *(
                clock.add_micros("hour", -window_hours * clock.HOUR)
                for window_hours in (0, *WINDOW_HOURS)
            )
        )
        boundary_df = (
            target_hours_df.withColumn("hour", F.explode(boundary_hours))
            .distinct()
            .withColumn("is_ragged", F.lit(True))
        )
        hourly_df = stage(hourly_df.join(boundary_df, _CARD_HOUR_KEY, "left"))
        needs_raw_rows = F.col("is_ragged").isNotNull() | F.col("has_huge")
        aggregated_df = hourly_df.filter(~needs_raw_rows).select(
            "card_id", "ts", HOUR_TOTAL_COLUMN, OPEN_COLUMN
        )
        return self._rows_in(
            hourly_df.filter(needs_raw_rows).select(*_CARD_HOUR_KEY, OPEN_COLUMN)
        ).unionByName(aggregated_df, allowMissingColumns=True)

    def _rows_in(self, card_hours_df: DataFrame) -> DataFrame:
        """Return stored payments joined to `card_hours_df` on card and hour, scanning only the matching days."""
        key_count, days = card_hours_df.agg(
            F.count("*"), F.collect_set(clock.day("hour"))
        ).first()

        def join_card_hours(df: DataFrame, how: str) -> DataFrame:
            return join_lookup_table(
                df.withColumn("hour", clock.hour_start("ts")),
                card_hours_df,
                _CARD_HOUR_KEY,
                how,
                key_count,
            ).drop("hour")

        payments_df = self.payments.read(
            lambda scan_df: join_card_hours(
                scan_df.filter(F.col("day").isin(days)), "left_semi"
            )
        )
        return join_card_hours(payments_df, "inner")

    def _catch_up(self) -> None:
        """Recompute totals for changed hours. The totals' load ID records the last payments commit processed."""
        (latest_commit, _), (_, processed_commit) = (
            self.payments.last_write(),
            self.totals.last_write(),
        )
        if processed_commit == str(latest_commit):
            return
        appended_df = self.payments.appended_since(int(processed_commit or 0))
        if appended_df is None:
            self.totals.replace(
                _aggregate_hourly_totals(self.payments.read()), str(latest_commit)
            )
        else:
            self.totals.append(
                _aggregate_hourly_totals(
                    self._rows_in(stage(_select_card_hours(appended_df).distinct()))
                ),
                str(latest_commit),
            )


def _select_card_hours(payments_df: DataFrame) -> DataFrame:
    return payments_df.select("card_id", clock.hour_start("ts").alias("hour"))


def _aggregate_hourly_totals(payments_df: DataFrame) -> DataFrame:
    """Aggregate payments per card and hour.

    `has_huge` flags hours whose amounts need more sum components than are stored. These are always read as raw rows.
    """
    sums = {
        name: F.sum(component)
        for name, component in Ledger().split(F.col("amount")).items()
    }
    return payments_df.groupBy("card_id", clock.hour_start("ts").alias("hour")).agg(
        F.max("ts").alias("ts"),
        F.struct(*alias_columns(sums)).alias(HOUR_TOTAL_COLUMN),
        F.bool_or(F.abs("amount") >= BASE).alias("has_huge"),
    )
