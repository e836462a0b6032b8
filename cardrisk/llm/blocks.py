"""Block-wise similarity self-join of a sorted table, pruning block pairs that are provably too far apart.

Every row has a few coordinates (`place`) whose differences give a lower bound on the distance between rows. Each range
of consecutive blocks is summarized by its bounding box. Ranges with nearby boxes are recursively split and retested,
down to single blocks, so one test can prune a distant pair of large ranges.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import ColumnOrName
from cardrisk.functions.numbers import integer_divide
from cardrisk.operators.joins import join_lookup_table
from cardrisk.operators.ordering import accumulate
from cardrisk.operators.slicing import MAX_SLICES, Slices
from cardrisk.runtime import stage

_FAN_OUT = 32
_BLOCKS_PER_SLICE = 4
_PAIRS_PER_TASK = 8

Block = dict[str, pa.Array]


def compare_blocks(
    points: DataFrame,
    order: Sequence[ColumnOrName],
    place: Sequence[Column],
    may_link: Callable[[Column], Column],
    compare: Callable[[Block, Block], pa.Table],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Run `compare` on every pair of blocks that may contain matching rows. Each task holds two blocks at a time.

    Args:
        points: Input rows, which should be cheap to rescan. Blocks include all of their columns.
        order: A unique sort key that keeps nearby rows together.
        place: The coordinates of a row.
        may_link: Takes the array of per-dimension gaps between two bounding boxes and returns whether rows can match.
        compare: Called once per block pair. When comparing a block with itself, both arguments are the same object.
        schema: The output schema of `compare`.
        block_rows: Maximum rows per block. A block is shuffled once for each pair it belongs to, so the size is
            reduced only when there would otherwise be too few pairs to keep all cores busy.
    """
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    n_rows = points.count()
    slices = Slices.plan(
        points, (), order, n_rows, slice_rows=_BLOCKS_PER_SLICE * block_rows
    )
    block_rows = min(block_rows, n_rows // math.isqrt(4 * parallelism) + 1)
    blocks = stage(
        accumulate(points, slices, sums={"position": F.lit(1)})
        .groupBy(integer_divide(F.col("position") - 1, block_rows).alias("block"))
        .agg(
            *_bounding_box(place, place),
            F.sort_array(F.collect_list(F.struct("position", *points.columns))).alias(
                "rows"
            ),
        )
        .select(
            "block", "low", "high", *(F.col(f"rows.{name}") for name in points.columns)
        )
    )
    pairs = find_candidate_block_pairs(
        blocks, math.ceil(n_rows / block_rows), len(place), may_link
    )
    n_partitions = min(
        MAX_SLICES, max(2 * parallelism, pairs.count() // _PAIRS_PER_TASK)
    )
    column_names = points.columns

    def compare_pair(pair: pa.Table) -> pa.Table:
        pair_blocks = [
            {name: pair[name][i].values for name in column_names}
            for i in range(len(pair))
        ]
        return compare(pair_blocks[0], pair_blocks[-1])

    return (
        pairs.withColumn("block", F.explode(F.array_distinct(F.array("left", "right"))))
        .join(blocks.drop("low", "high").hint("merge"), "block")
        .repartition(n_partitions, "left", "right")
        .groupBy("left", "right")
        .applyInArrow(compare_pair, schema)
    )


def find_candidate_block_pairs(
    boxes: DataFrame, n_blocks: int, n_dims: int, may_link: Callable[[Column], Column]
) -> DataFrame:
    """Return the block id pairs (`left` <= `right`) whose bounding boxes (`low`, `high`) satisfy `may_link`."""
    spark = boxes.sparkSession
    corners = [[F.col(corner)[i] for i in range(n_dims)] for corner in ("low", "high")]
    max_lows = F.zip_with("left_low", "right_low", lambda x, y: F.greatest(x, y))
    min_highs = F.zip_with("left_high", "right_high", lambda x, y: F.least(x, y))
    gaps = F.zip_with(
        max_lows, min_highs, lambda low, high: F.greatest(low - high, F.lit(0))
    )
    range_sizes = [1]
    while range_sizes[0] * _FAN_OUT < n_blocks:
        range_sizes.insert(0, range_sizes[0] * _FAN_OUT)

    pairs = spark.range(0, 1, numPartitions=1).select(
        F.col("id").alias("left"), F.col("id").alias("right")
    )
    for range_size in range_sizes:
        range_boxes = boxes.groupBy(integer_divide(F.col("block"), range_size)).agg(
            *_bounding_box(*corners)
        )
        range_boxes = (
            range_boxes if range_size > 1 else boxes.select("block", "low", "high")
        )
        for side in ("left", "right"):
            child_ids = F.explode(
                F.sequence(F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1)
            )
            side_boxes = range_boxes.toDF(side, f"{side}_low", f"{side}_high")
            pairs = join_lookup_table(
                pairs.withColumn(side, child_ids),
                side_boxes,
                [side],
                table_rows=n_blocks // range_size * n_dims,
            )
        pairs = pairs.filter((F.col("left") <= F.col("right")) & may_link(gaps)).select(
            "left", "right"
        )
        pairs = (
            pairs.repartition(spark.sparkContext.defaultParallelism, "left", "right")
            if range_size > 1
            else pairs
        )
    return stage(pairs)


def _bounding_box(
    lows: Sequence[Column], highs: Sequence[Column]
) -> tuple[Column, Column]:
    return F.array(*map(F.min, lows)).alias("low"), F.array(*map(F.max, highs)).alias(
        "high"
    )
