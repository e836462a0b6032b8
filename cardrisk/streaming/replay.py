"""Replay a stored table through a streaming job, to backfill its output or to test it before deployment.

The table's rows are written unchanged to a landing folder in a few batches. After each batch, the job restarts from
its checkpoint, processes all available data and stops.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrisk.operators.ordering import build_key_range_predicates
from cardrisk.runtime import SCRATCH_OPTIONS, new_scratch_path
from cardrisk.sources.csv_files import load_text_lines
from cardrisk.streaming.batches import Run, read_stream

NUM_BATCHES = 3


def land_batches(df: DataFrame, predicates: Sequence[Column]) -> Iterator[DataFrame]:
    """Write one batch per predicate to a landing folder, yielding a stream over the folder after each write."""
    spark = df.sparkSession
    landing_path = new_scratch_path(spark, "landing")
    for batch_index, predicate in enumerate(predicates):
        df.filter(predicate).write.options(**SCRATCH_OPTIONS).parquet(
            f"{landing_path}/{batch_index}"
        )
        yield read_stream(spark, landing_path, df.schema)


def land_batches_in_order(df: DataFrame, key: str = "id") -> Iterator[DataFrame]:
    """Run `land_batches` on a table in id order, which is the original arrival order of its rows."""
    return land_batches(df, build_key_range_predicates(df, key, NUM_BATCHES))


def land_csv_batches(
    lines: DataFrame, num_batches: int = NUM_BATCHES
) -> Iterator[DataFrame]:
    """Land numbered lines as their original CSV files. Each is a folder of part files, to allow parallel writes."""
    spark = lines.sparkSession
    landing_path = new_scratch_path(spark, "landing")
    # File names can contain any character, so hex-encode them for the partition folder name.
    folder_name = F.concat(F.lit("x"), F.hex("file_name"))
    file_name = F.unhex(
        F.regexp_extract("_metadata.file_path", "/name=x([0-9A-F]*)/[^/]*$", 1)
    ).cast("string")
    for batch_index in range(num_batches):
        batch = lines.filter(
            F.pmod(F.xxhash64("file_name"), F.lit(num_batches)) == batch_index
        )
        keyed_lines = batch.select(folder_name.alias("name"), "line_no", "line")
        sorted_lines = (
            keyed_lines.repartitionByRange("name", "line_no")
            .sortWithinPartitions("name", "line_no")
            .drop("line_no")
        )
        sorted_lines.write.partitionBy("name").text(f"{landing_path}/{batch_index}")
        yield load_text_lines(
            spark.readStream.option("recursiveFileLookup", "true"),
            landing_path,
            file_name,
        )


def replay(
    spark: SparkSession,
    batches: Iterable[Any],
    start_query: Callable[[Any, Run], StreamingQuery],
) -> None:
    """Start the query on the stream or streams of each batch, and wait until it has processed all available data."""
    config = Run(new_scratch_path(spark, "progress"))
    for stream in batches:
        start_query(stream, config).awaitTermination()


def replay_live(
    df: DataFrame, key: str, start_query: Callable[[DataFrame, Run], StreamingQuery]
) -> None:
    """Like `replay`, but land each batch while the query is already running, so latency excludes restart time."""
    spark = df.sparkSession
    config = Run(new_scratch_path(spark, "progress"), every="100 milliseconds")
    batches = land_batches(
        df, [F.lit(False), *build_key_range_predicates(df, key, NUM_BATCHES)]
    )
    stream = next(batches)
    for _ in range(NUM_BATCHES):
        query = start_query(stream, config)
        try:
            query.processAllAvailable()
            next(batches)
            query.processAllAvailable()
        finally:
            query.stop()
