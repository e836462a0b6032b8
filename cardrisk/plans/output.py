"""Helpers for writing the output of named queries."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.runtime import new_scratch_path
from cardrisk.sources.folder import DataFolder
from cardrisk.sources.tables import Table


def resolve_output_folder(spark: SparkSession, out: str | None) -> DataFolder:
    """Return the folder at `out`, defaulting to a new folder in shared scratch space."""
    return DataFolder(spark, out or new_scratch_path(spark, "output"))


def publish_table(df: DataFrame, out: str | None, table_name: str) -> DataFrame:
    """Overwrite `table_name` in the output folder with `df` and return the stored table."""
    spark = df.sparkSession
    return Table(spark, resolve_output_folder(spark, out).path(table_name)).replace(df)
