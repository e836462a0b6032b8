"""Near-duplicate detection for embeddings using the epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other, and so do their
projections onto the leading principal axes. Vectors are sorted by their cell in a grid of that width. Intervals of the
sorted sequence are joined recursively, first as ranges of blocks across the cluster and then by bisection within a
task. A pair of intervals is pruned when their bounding boxes are more than epsilon apart, so no match is missed.

Pruning efficiency depends on the data: little can be pruned when vectors are spread uniformly over all directions.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.numbers import is_finite, is_true, or_zero
from cardrisk.llm.blocks import Block, compare_blocks
from cardrisk.llm.components import (
    SpanningForest,
    connected_components,
    with_component_root,
)
from cardrisk.llm.matrices import as_lists, as_matrix, sum_batch_matrices
from cardrisk.operators.joins import join_lookup_table
from cardrisk.runtime import stage

# Prevents rounding errors from pruning a pair that lies exactly on the threshold.
_FLOAT_TOLERANCE = 1e-9
# Maximum number of vector elements per block. Bounds task memory regardless of the embedding dimension.
_BLOCK_VALUES = 2**21


@dataclass(frozen=True)
class GridSettings:
    """Similarity threshold and tuning parameters for the join. Only `min_cosine` affects the result.

    Attributes:
        min_cosine: Minimum cosine similarity for two vectors to match.
        axes: Number of principal axes in the grid.
        block_rows: Maximum number of vectors per block. Each task holds two blocks.
        leaf_rows: Intervals up to this size are compared by matrix multiplication instead of being split further.
    """

    min_cosine: float = 0.9
    axes: int = 8
    block_rows: int = 32_768
    leaf_rows: int = 512

    def __post_init__(self):
        if not -1 <= self.min_cosine <= 1:
            raise ValueError("min_cosine must lie between -1 and 1")

    @property
    def epsilon(self) -> float:
        """Maximum Euclidean distance between matching unit vectors."""
        return math.sqrt(2 - 2 * self.min_cosine + _FLOAT_TOLERANCE)


def find_near_duplicate_vectors(
    vectors_df: DataFrame, settings: GridSettings = GridSettings()
) -> DataFrame:
    """Cluster rows of `vec_id` and `embedding` by double-precision cosine similarity.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows it matches directly),
    `component_id` (the smallest id in its connected component) and `kept` (true for the row with that id). Identical
    vectors are deduplicated before comparison, but every copy counts towards `n_links`.

    A row matches nothing if its id is null or its vector is null, zero or contains a null or non-finite element.
    Vectors of different lengths never match. Rows that share an id belong to the same component.
    """
    vector = F.col("embedding")
    is_valid = (
        F.forall(vector, is_finite)
        & F.exists(vector, lambda x: x != 0)
        & F.col("vec_id").isNotNull()
    )
    digest = F.struct(
        F.xxhash64(vector).alias("high"),
        F.xxhash64(F.size(vector), vector).alias("low"),
    )
    hashed_df = vectors_df.select(
        "vec_id", vector, F.when(is_valid, digest).alias("digest")
    )
    distinct_df = stage(
        hashed_df.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first(vector).alias("embedding"),
        )
    )
    edges_df = stage(_similarity_join(distinct_df, settings))
    match_counts_df = edges_df.groupBy("digest").agg(
        F.sum("partners").alias("partners")
    )
    matched_df = (
        distinct_df.join(match_counts_df, "digest", "left")
        .select(
            "digest",
            "node",
            (F.col("copies") - 1 + or_zero("partners")).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    matched_df = stage(
        with_component_root(
            matched_df,
            "node",
            connected_components(edges_df.select("node", "root")),
            "root",
        )
    )
    component_id = F.coalesce("root", "vec_id")
    return join_lookup_table(
        hashed_df.drop("embedding"), matched_df, ["digest"], "left"
    ).select(
        "vec_id",
        or_zero("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (~is_true(component_id != F.col("vec_id"))).alias("kept"),
    )


def _similarity_join(distinct_df: DataFrame, settings: GridSettings) -> DataFrame:
    axes = principal_axes(distinct_df, settings.axes)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return as_lists(_to_unit_vectors(vectors, len(axes)) @ axes)

    def is_within_epsilon(gaps: Column) -> Column:
        return (
            F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)
            <= settings.epsilon**2
        )

    coords = [F.col("place")[axis] for axis in range(axes.shape[1])]
    return compare_blocks(
        stage(
            distinct_df.withColumns(
                {"node": F.col("node").cast("long"), "place": project("embedding")}
            )
        ),
        order=[
            *(F.floor(coord / settings.epsilon) for coord in coords),
            coords[0],
            "digest.high",
            "digest.low",
        ],
        place=coords,
        may_link=is_within_epsilon,
        compare=functools.partial(_find_block_edges, settings=settings),
        schema="digest struct<high: long, low: long>, node long, root long, partners long",
        block_rows=min(settings.block_rows, math.ceil(_BLOCK_VALUES / len(axes))),
    )


def principal_axes(vectors_df: DataFrame, num_axes: int) -> np.ndarray:
    """Return the top principal axes of the unit vectors as orthonormal columns of the most common vector length."""
    dim = (
        vectors_df.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 1
    )

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(len(batch)), _to_unit_vectors(batch["embedding"], dim)]
        )
        return augmented.T @ augmented

    moments = sum_batch_matrices(
        vectors_df.select("embedding"), compute_moments, (dim + 1, dim + 1)
    )
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_axes].copy()


def _group_by_length(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector length to its row indices and values, with values scaled by powers of two to avoid overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    groups = {}
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        values = as_matrix(vectors.take(indices))
        groups[length] = indices, np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
    return groups


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalise vectors, then truncate or zero-pad to `dim`, which never moves equal-length vectors further apart."""
    unit_vectors = np.zeros((len(vectors), dim))
    for length, (indices, values) in _group_by_length(vectors).items():
        unit_vectors[indices, :length] = (
            values / np.linalg.norm(values, axis=1, keepdims=True)
        )[:, :dim]
    return unit_vectors


def find_candidate_intervals(
    left: np.ndarray, right: np.ndarray, settings: GridSettings, same: bool = False
) -> Iterator[tuple[slice, slice]]:
    """Bisect two sequences of projected points and yield the leaf interval pairs that survive bounding-box pruning."""
    stack = [(0, len(left), 0, len(right))]
    while stack:
        a, b, c, d = stack.pop()
        lows = np.maximum(left[a:b].min(0), right[c:d].min(0))
        highs = np.minimum(left[a:b].max(0), right[c:d].max(0))
        if (same and a >= d) or np.linalg.norm(
            np.maximum(lows - highs, 0)
        ) > settings.epsilon:
            continue
        if max(b - a, d - c) <= settings.leaf_rows:
            yield slice(a, b), slice(c, d)
        elif b - a >= d - c:
            stack += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            stack += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def _find_similar_rows(
    left: Block, right: Block, settings: GridSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    left_groups = _group_by_length(left["embedding"])
    right_groups = _group_by_length(right["embedding"])
    for length in left_groups.keys() & right_groups.keys():
        (left_rows, x), (right_rows, y) = left_groups[length], right_groups[length]
        x_norms = np.linalg.norm(x, axis=1)
        y_norms = np.linalg.norm(y, axis=1)
        x_units = (x / x_norms[:, None]).astype(np.float32)
        y_units = (y / y_norms[:, None]).astype(np.float32)
        # Twice the worst-case float32 rounding error. Pairs this close to the threshold are recomputed in float64.
        margin = (length + 3) * float(np.finfo(np.float32).eps)
        projections = (
            as_matrix(left["place"])[left_rows],
            as_matrix(right["place"])[right_rows],
        )
        for left_slice, right_slice in find_candidate_intervals(
            *projections, settings, same=left is right
        ):
            cosines = (x_units[left_slice] @ y_units[right_slice].T).ravel()
            candidates = np.flatnonzero(cosines >= settings.min_cosine - margin)
            if len(candidates):
                i, j = np.divmod(candidates, right_slice.stop - right_slice.start)
                i = i + left_slice.start
                j = j + right_slice.start
                cosines = cosines[candidates].astype(np.float64)
                borderline = cosines < settings.min_cosine + margin
                cosines[borderline] = np.vecdot(x[i[borderline]], y[j[borderline]]) / (
                    x_norms[i[borderline]] * y_norms[j[borderline]]
                )
                is_match = (cosines >= settings.min_cosine) & (
                    (i < j) | (left is not right)
                )
                yield left_rows[i[is_match]], right_rows[j[is_match]]


def _find_block_edges(left: Block, right: Block, settings: GridSettings) -> pa.Table:
    """Return the matching row count and one spanning forest edge for each vector with a match between the blocks."""
    blocks = [left] if left is right else [left, right]
    nodes = pa.concat_tables(
        pa.table({name: block[name] for name in ("digest", "node", "copies")})
        for block in blocks
    )
    copies = nodes["copies"].to_numpy()
    forest = SpanningForest(nodes["node"].to_numpy())
    match_counts = np.zeros(len(nodes), np.int64)
    for left_rows, right_rows in _find_similar_rows(left, right, settings):
        right_rows = right_rows + len(nodes) - len(right["node"])
        forest.link(left_rows, right_rows)
        np.add.at(match_counts, left_rows, copies[right_rows])
        np.add.at(match_counts, right_rows, copies[left_rows])
    edges = pa.table(
        {
            "digest": nodes["digest"],
            "node": nodes["node"],
            "root": forest.roots(),
            "partners": match_counts,
        }
    )
    return edges.filter(match_counts > 0)
