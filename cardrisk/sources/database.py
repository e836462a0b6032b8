"""Read and write relational database tables over JDBC. The JDBC driver must be on Spark's classpath."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardrisk.runtime import stage
from cardrisk.schemas import DataError

JDBC_BATCH_SIZE = 20_000
MAX_CONNECTIONS = 32
_ROWS_PER_PARTITION = 1_000_000


def build_connection_options(
    url: str, table: str, settings: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build JDBC options for reading and writing `table`. `settings` adds credentials and overrides."""
    return {
        "url": url,
        "dbtable": table,
        "preferTimestampNTZ": "true",
        "fetchsize": str(JDBC_BATCH_SIZE),
        "batchsize": str(JDBC_BATCH_SIZE),
        "numPartitions": str(MAX_CONNECTIONS),
        **(settings or {}),
    }


def build_partition_options(
    partition_column: str,
    lower_bound: int | None,
    upper_bound: int | None,
    row_count: int,
) -> dict[str, str]:
    """Build JDBC options for a parallel read, range-partitioned on the numeric `partition_column`."""
    if not row_count:
        return {}
    num_partitions = min(MAX_CONNECTIONS, math.ceil(row_count / _ROWS_PER_PARTITION))
    return {
        "partitionColumn": partition_column,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": str(num_partitions),
    }


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "id",
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a full table in parallel. The bounds query on `partition_column` is pushed down to the database."""
    bounds_query = f"(SELECT min({partition_column}) AS low, max({partition_column}) AS high, count(*) AS n FROM {table}) extent"
    lower_bound, upper_bound, row_count = (
        spark.read.format("jdbc")
        .options(**build_connection_options(url, bounds_query, settings))
        .load()
        .first()
    )
    options = {
        **build_connection_options(url, table, settings),
        **build_partition_options(
            partition_column, lower_bound, upper_bound, row_count
        ),
    }
    return spark.read.format("jdbc").options(**options).load()


def write_database_table(
    df: DataFrame,
    url: str,
    table: str,
    replace: bool = False,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Append to a table. With `replace`, truncate it first, preserving its indexes and constraints.

    The table is truncated only after the new rows are materialized, and never for empty input. The write is not
    transactional: if the database fails partway through, it must be rerun.
    """
    if replace and (df := stage(df)).isEmpty():
        raise DataError(f"there are no rows to replace {table} with")
    writer = df.write.format("jdbc").options(
        **build_connection_options(url, table, settings), truncate="true"
    )
    writer.mode("overwrite" if replace else "append").save()
