"""Joins against lookup tables whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.frames import unique_column_name
from cardrisk.runtime import stage

BROADCAST_MAX_ROWS_KEY = "spark.cardrisk.broadcast.maxRows"
_DEFAULT_BROADCAST_MAX_ROWS = 200_000


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join `df` to a narrow `lookup_df` on the `on` columns, using null-safe equality.

    The lookup table is counted unless `table_rows` gives an upper bound on its size. A small table is broadcast, so
    skewed keys in `df` are never shuffled. A large one is staged and sort-merge joined: with a plain scan on that
    side, adaptive query execution can split skewed partitions.
    """
    max_broadcast_rows = int(
        df.sparkSession.conf.get(
            BROADCAST_MAX_ROWS_KEY, str(_DEFAULT_BROADCAST_MAX_ROWS)
        )
    )
    should_broadcast = (
        lookup_df.count() if table_rows is None else table_rows
    ) <= max_broadcast_rows
    join_key = F.struct(*on)
    key_name = unique_column_name(df, "_on")
    lookup_df = lookup_df.withColumn(key_name, join_key).drop(*on)
    lookup_df = (
        F.broadcast(lookup_df) if should_broadcast else stage(lookup_df).hint("merge")
    )
    return (
        df.withColumn(key_name, join_key).join(lookup_df, key_name, how).drop(key_name)
    )
