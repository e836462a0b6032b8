import math

import numpy as np
import pytest

from cardrisk.llm import queries
from cardrisk.llm.grid_join import (
    GridSettings,
    find_near_duplicate_vectors,
    find_candidate_intervals,
)
from tests.llm.corpus import (
    sort_by_repr,
    brute_force_component_ids,
    read_parquet_rows,
    collect_sorted_tuples,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_clusters(rows: list[tuple], min_cosine: float = 0.9) -> list[tuple]:
    def is_valid(vec_id, vector) -> bool:
        return (
            vec_id is not None
            and any(vector or [])
            and all(x is not None and math.isfinite(x) for x in vector)
        )

    vectors = [np.array(row[1]) if is_valid(*row) else None for row in rows]
    norms = [vector is not None and math.sqrt(vector @ vector) for vector in vectors]

    def has_edge(i: int, j: int) -> bool:
        comparable = (
            i != j and norms[i] and norms[j] and len(vectors[i]) == len(vectors[j])
        )
        return bool(
            comparable and vectors[i] @ vectors[j] / (norms[i] * norms[j]) >= min_cosine
        )

    ids = [row[0] for row in rows]
    degrees = [sum(has_edge(i, j) for j in range(len(rows))) for i in range(len(rows))]
    return sort_by_repr(
        (i, degree, root, i == root)
        for i, degree, root in zip(
            ids, degrees, brute_force_component_ids(ids, has_edge)
        )
    )


def test_degrees_and_components_match_brute_force(any_spark):
    points = np.random.default_rng(0).normal(size=(200, 6)) * [3, 3, 2, 2, 1, 1]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [math.nan] * 6,
        [math.inf, 1.0],
        [1.0, 2.0],
        [2.0, 4.1],
        [0.0] * 6,
    ]
    vectors = [*points.tolist(), *[points[0].tolist()] * 80, *edge_cases]
    rows = [*enumerate(vectors), (5, vectors[5]), (None, vectors[7])]
    df = with_clashing_columns(any_spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(
            df, GridSettings(axes=3, block_rows=16, leaf_rows=4)
        )
    ) == brute_force_clusters(rows)


def test_cosine_threshold_is_inclusive_and_scale_invariant(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1.000001]),
    ]
    rows += [(4, [0.0, 1e300, 0.0, 0.0]), (5, [0.0, 1e-300, 0.0, 0.0])]
    result_df = find_near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted_tuples(result_df, "vec_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 4),
    ]


@pytest.mark.parametrize("width", [2, 768])
def test_borderline_cosines_are_compared_in_double_precision(spark, width):
    x_axis, y_axis = np.linalg.qr(
        np.random.default_rng(width).normal(size=(width, 2))
    ).Q.T
    angles = 0.0, math.acos(0.9 + 1e-11), -math.acos(0.9 - 1e-11)
    rows = [
        (i, (math.cos(angle) * x_axis + math.sin(angle) * y_axis).tolist())
        for i, angle in enumerate(angles)
    ]
    result_df = find_near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted_tuples(result_df, "vec_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_distant_intervals_are_pruned():
    points = np.linspace(-1, 1, 1024)[:, None]
    intervals = find_candidate_intervals(
        points, points, GridSettings(min_cosine=0.999, leaf_rows=16), same=True
    )
    assert len(list(intervals)) < 64 * 64 / 20


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_rejects_min_cosine_above_one():
    with pytest.raises(ValueError):
        GridSettings(min_cosine=1.5)


def test_query_on_sample_data(spark, tiny_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_rows(tiny_dir, "embeddings")
    ]
    assert collect_sorted_tuples(
        queries.embedding_duplicates(spark, tiny_dir)
    ) == brute_force_clusters(rows)
