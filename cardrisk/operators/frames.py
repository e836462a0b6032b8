"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.columns import struct_array


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_column_evaluated_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    During predicate pushdown, Catalyst inlines a projection into every filter pushed below it, which would repeat a
    parse for each field tested. A filter cannot be pushed below the generator that produces its input.
    """
    return df.withColumn(name, F.explode(F.array(column)))


def aggregate_by_name(
    df: DataFrame, name_col: str, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute named sets of aggregates in one pass. Return one row per name in `name_col`, even if `df` is empty."""
    return df.agg(struct_array(name_col, aggregates).alias("rows")).select(
        F.inline("rows")
    )


def create_values_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame of `values`, so that a report can include values that have no data."""
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )
