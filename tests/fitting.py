"""Helpers for model training tests: synthetic payments and tracking of the Spark jobs that a fit triggers."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardrisk.schemas import FEATURES


def make_feature_table(spark: SparkSession, num_rows: int = 1500) -> DataFrame:
    """Build a three-week feature table in which the fraud label depends mostly on `v1` and `v2`."""

    def uniform_expr(name: str) -> str:
        return f"pmod(xxhash64(id, '{name}'), 1000) / 1000"

    ts_expr = (
        "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(int(id % 21)) AS ts"
    )
    df = spark.range(num_rows).selectExpr(
        "id",
        ts_expr,
        "'card' AS card_id",
        *(f"{uniform_expr(n)} AS {n}" for n in FEATURES),
    )
    return df.selectExpr(
        "*", f"int(v1 + v2 + {uniform_expr('noise')} / 2 > 1.5) AS label"
    )


@contextmanager
def jobs_of(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs run inside the `with` block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
