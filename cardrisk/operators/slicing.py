"""Split ordered groups into equally sized slices, so that no window partition holds an entire large group.

Spark assigns each window partition to one task and cannot split a skewed one. Order-dependent operators therefore run
their windows per slice and add the contributions of the other slices. The slice number is an order-preserving salt.

Slice boundaries are sampled once and embedded in the plan as literals. Unlike the bounds of `repartitionByRange`, they
are the same in every branch and every retry, so nothing has to be materialised to keep the branches consistent.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cardrisk.functions.columns import ColumnOrName, as_column
from cardrisk.operators.frames import with_column_evaluated_once

SLICE_COLUMN = "_slice"

MAX_SLICES = 32_768
TARGET_SLICE_ROWS = 2_000_000
SINGLE_SLICE_MAX_ROWS_KEY = "spark.cardrisk.slices.wholeRows"
_DEFAULT_SINGLE_SLICE_MAX_ROWS = 100_000
_SAMPLES_PER_SLICE = 32
_MIN_SAMPLES = 4_000

# A group that fills at most this fraction of a slice is too small to cause a straggler task.
_SKEW_THRESHOLD_FRACTION = 0.25


def get_single_slice_max_rows(spark: SparkSession) -> int:
    """Return the row count up to which sorting in a single task is faster than distributing the work."""
    return int(
        spark.conf.get(SINGLE_SLICE_MAX_ROWS_KEY, str(_DEFAULT_SINGLE_SLICE_MAX_ROWS))
    )


def choose_slice_count(
    spark: SparkSession, row_count: int, slice_rows: int = TARGET_SLICE_ROWS
) -> int:
    """Return 1 for a small input, otherwise enough slices to keep the cores busy and stay near the target size."""
    single_slice_limit = min(get_single_slice_max_rows(spark), slice_rows)
    if row_count <= single_slice_limit:
        return 1
    parallelism = min(
        spark.sparkContext.defaultParallelism, 8 * row_count // single_slice_limit
    )
    return min(MAX_SLICES, max(2, parallelism, math.ceil(row_count / slice_rows)))


def _slice_boundaries_json(sorted_keys: Column, num_slices: int) -> Column:
    """Return the keys that divide `sorted_keys` into `num_slices` equal ranges, as JSON strings."""
    indices = F.transform(
        F.sequence(F.lit(1), F.lit(num_slices - 1)),
        lambda i: (i / num_slices * F.size(sorted_keys)).cast("int"),
    )
    return F.array_compact(
        F.transform(indices, lambda index: F.to_json(F.get(sorted_keys, index)))
    )


def _has_group_larger_than(sorted_keys: Column, size: int) -> Column:
    """Check whether more than `size` of the sorted keys belong to one group."""
    return (
        F.size(
            F.filter(
                sorted_keys,
                lambda key, index: key["k0"] == F.get(sorted_keys, index + size)["k0"],
            )
        )
        > 0
    )


@dataclass(frozen=True, eq=False)
class Slices:
    """A range partitioning on the key (group hash, sort order). Without boundaries, no group is split.

    Attributes:
        by: The grouping columns.
        order: The ascending sort order within a group.
        cuts: The slice boundaries: the start key of each slice after the first, as JSON and in ascending order.
        key_type: The Spark type of the boundary keys.
        partitions: The number of hash partitions to use when there are no boundaries. By default Spark decides.
    """

    by: Sequence[str]
    order: Sequence[ColumnOrName]
    cuts: Sequence[str] = ()
    key_type: str = ""
    partitions: int | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[ColumnOrName],
        row_count: int | None = None,
        slice_rows: int = TARGET_SLICE_ROWS,
    ) -> "Slices":
        """Choose slice boundaries from a sample of the keys of `df`, unless the sample shows no skewed group.

        The sample has 32 keys per slice, with a minimum of 4,000. It affects only the partitioning, never the result.
        Pass `row_count` to avoid a count if the size is known, and lower `slice_rows` for wide rows.
        """
        row_count = df.count() if row_count is None else row_count
        num_slices = max(
            choose_slice_count(df.sparkSession, row_count, slice_rows), 1 if by else 2
        )
        unsliced = cls(by, order)
        if num_slices == 1 or row_count == 0:
            return unsliced
        sample_fraction = min(
            1.0, max(_MIN_SAMPLES, _SAMPLES_PER_SLICE * num_slices) / row_count
        )
        sample_df = df.sample(sample_fraction, seed=0).select(
            unsliced._key().alias("key")
        )
        skew_threshold = max(
            get_single_slice_max_rows(df.sparkSession),
            _SKEW_THRESHOLD_FRACTION * row_count / num_slices,
        )
        keys = F.col("keys")
        boundaries, has_large_group = (
            sample_df.agg(F.sort_array(F.collect_list("key")).alias("keys"))
            .select(
                _slice_boundaries_json(keys, num_slices),
                _has_group_larger_than(keys, int(sample_fraction * skew_threshold)),
            )
            .first()
        )
        if by and not has_large_group:
            # Hash partitioning is uneven, so use more partitions than cores to balance the load.
            return cls(by, order, partitions=2 * num_slices)
        return cls(
            by,
            order,
            tuple(dict.fromkeys(boundaries)),
            sample_df.schema["key"].dataType.simpleString(),
        )

    @property
    def count(self) -> int:
        """The number of slices."""
        return len(self.cuts) + 1

    @property
    def window(self) -> WindowSpec:
        """An unordered window partitioned by slice and group."""
        return Window.partitionBy(SLICE_COLUMN, *self.by)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number, using a binary search over the boundaries with one projection per step."""
        if not self.cuts:
            return df.withColumn(SLICE_COLUMN, F.lit(0))
        key, index = F.col("_key"), F.col("_found")
        df = df.withColumns({"_key": self._key(), "_found": F.lit(0)})
        for step in reversed(range(len(self.cuts).bit_length())):
            midpoints = self.cuts[2**step - 1 :: 2 ** (step + 1)]
            pivots = F.from_json(
                F.lit(f"[{','.join(midpoints)}]"), f"array<{self.key_type}>"
            )
            df = df.withColumn(
                "_found",
                2 * index + F.when(key >= F.get(pivots, index), 1).otherwise(0),
            )
        # Block predicate pushdown: a filter on the slice would double in size at each of these projections.
        return with_column_evaluated_once(df, SLICE_COLUMN, index).drop(
            "_key", "_found"
        )

    def shuffle(self, assigned_df: DataFrame) -> DataFrame:
        """Send slice i to partition i, or hash-partition by group. Aggregates over `window` need no further shuffle."""
        if self.cuts:
            return assigned_df.repartitionById(self.count, SLICE_COLUMN)
        return (
            assigned_df.repartition(self.partitions, *self.by)
            if self.partitions
            else assigned_df
        )

    def cut_groups(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that span a boundary (at most one group per boundary), with their slice number."""
        group_hashes = sorted({json.loads(boundary)["k0"] for boundary in self.cuts})
        return self.assign(df.filter(self._group_hash().isin(group_hashes)))

    def _group_hash(self) -> Column:
        return F.xxhash64(*self.by) if self.by else F.lit(0).cast("long")

    def _key(self) -> Column:
        key_columns = (self._group_hash(), *map(as_column, self.order))
        return F.struct(
            *(column.alias(f"k{i}") for i, column in enumerate(key_columns))
        )
