"""Conversions between Arrow list arrays and NumPy matrices, and distributed matrix sums."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a float64 matrix with one row per list."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64, copy=False)
        .reshape(len(list_array), -1)
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def sum_batch_matrices(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `batch_fn` to every Arrow batch of `df` and sum the resulting matrices.

    Each partition computes a partial sum, and the partial sums are aggregated element-wise across the cluster. The
    driver therefore collects a single matrix regardless of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.flat[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    matrix = np.zeros(shape)
    matrix.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return matrix
