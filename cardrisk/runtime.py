"""Utilities for Spark sessions, shared scratch space and concurrent actions."""

import contextvars
import functools
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Concatenate

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardrisk.sources import files

# Applied to sessions that the library creates itself. These settings do not affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column operation makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

# Lets a caller in local mode set the scratch directory for sessions that it does not create itself.
LOCAL_SCRATCH_ENV_VAR = "CARDRISK_LOCAL_SCRATCH"

# Scratch data is mostly doubles and is read once or twice; attempting dictionary encoding costs a third of write time.
SCRATCH_OPTIONS = {"parquet.enable.dictionary": "false"}

_scratch_scope: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch_scope", default=None
)


def build_session(app_name: str = "cardrisk") -> SparkSession:
    """Get or create a session for the CLI. The master, memory and checkpoint directory come from the cluster config."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply `settings` to the clone, leaving the caller's config unchanged."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return `df` bound to `session`, so that it is planned and executed with that session's config."""
    view_name = f"cardrisk_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Falls back to the warehouse, the only path all executors are known to reach."""
    sc = spark.sparkContext
    is_local = sc.master.partition("[")[0] == "local"
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or (is_local and os.environ.get(LOCAL_SCRATCH_ENV_VAR))
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    )
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str = "work") -> str:
    """A path that nothing has used yet, inside the shared folder named by `spark.checkpoint.dir`."""
    return f"{_scratch_scope.get() or _get_checkpoint_dir(spark)}/cardrisk-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch data to a new directory and delete that directory on exit.

    DataFrames staged inside the block cannot be used after it exits.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        file_system, path = files.resolve(spark, scope_dir)
        file_system.delete(path, True)


def cleans_up[**P, R](
    job: Callable[Concatenate[SparkSession, P], R],
) -> Callable[Concatenate[SparkSession, P], R]:
    """Decorate a job to run in a `scratch_scope`. Its result must be read from its outputs, not from staged data."""

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args: P.args, **kwargs: P.kwargs) -> R:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `df` as Parquet in shared scratch space and read it back, using `spark` if given.

    The staged copy survives executor loss, and downstream steps can count rows from file footers and prune columns.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.options(**SCRATCH_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Like `stage`, but let Spark delete the shuffle files of `df` immediately instead of on garbage collection."""
    cleanup_session = clone_session(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    )
    return stage(rebind_to_session(df, cleanup_session), df.sparkSession)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage to truncate its lineage. Unlike `stage`, this preserves partitions and order."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[dict[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from small driver-side data, such as model parameters or metrics."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
