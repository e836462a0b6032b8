"""Read streams from landing directories and write their micro-batches to tables."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardrisk.runtime import clone_session, rebind_to_session, scratch_scope, stage

_log = logging.getLogger(__name__)

# A stream permanently keeps one state store per shuffle partition. A cluster's thousands are excessive for this state.
_STREAM_SETTINGS = {"spark.sql.shuffle.partitions": "8"}


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files arriving anywhere under `landing_dir`, adding each file's modification time as `arrived_at`."""
    stream_df = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .format(file_format)
        .load(landing_dir)
    )
    return stream_df.select(
        *schema.names, F.col("_metadata.file_modification_time").alias("arrived_at")
    )


@dataclass(frozen=True)
class Run:
    """Checkpoint, trigger and retry settings for a streaming job.

    Attributes:
        checkpoint: The job's checkpoint directory.
        every: The processing-time trigger interval, for example '10 seconds'. If unset, the job processes all available
            input and stops.
        attempts: The maximum number of write attempts per micro-batch, with exponential backoff, before the job fails.
    """

    checkpoint: str
    every: str | None = None
    attempts: int = 3

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], object],
        output_mode: str = "append",
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls `write_batch(df, load_id)` per micro-batch. A restart replays the unfinished batch.

        `load_id` identifies the batch and is stable across retries, so table writes are idempotent. The batch is staged
        first, so the streaming plan runs and commits its state exactly once, however often `write_batch` reads it.
        """
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_id = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}.{batch_id}"
            with scratch_scope(spark):
                staged_df = stage(prepare(batch_df) if prepare else batch_df, spark)
                self._insist(lambda: write_batch(staged_df, load_id))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = rebind_to_session(
            stream_df, clone_session(spark, _STREAM_SETTINGS)
        ).writeStream.outputMode(output_mode)
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def _insist(self, write: Callable[[], object]) -> None:
        for attempt in range(self.attempts - 1):
            try:
                write()
                return
            except (OSError, Py4JJavaError) as error:
                _log.warning("a write failed and will be tried again: %s", error)
                time.sleep(2**attempt)
        write()
