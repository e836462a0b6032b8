"""Tests for the quality and toxicity classifiers. The low-quality texts and insults are synthetic test data."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import queries
from cardrisk.llm.block_max import BlockMaxIndex, tfidf_unit_vector
from cardrisk.llm.calibration import Isotonic
from cardrisk.llm.quality import (
    FourierFeatures,
    KernelSettings,
    QualityModel,
    document_statistics,
    score_quality,
)
from cardrisk.llm.toxicity import NeighbourSettings, score_toxicity
from cardrisk.schemas import DataError
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    prose,
    read_parquet_rows,
    collect_sorted_tuples,
    with_clashing_columns,
    with_edge_case_rows,
)
from tests.support import pairwise_auc, collect_rows

INSULTS = ["blockhead", "dolt", "nitwit", "oaf", "twerp"]


def make_labeled_text(i: int) -> str:
    """Generate the text of document `i`. Every third text is both low-quality and toxic."""
    rng = random.Random(i)
    return (
        prose(i)
        if i % 3
        else " ### ".join(prose(i).split() + rng.choices(INSULTS, k=rng.randint(1, 6)))
    )


ROWS = [(i, make_labeled_text(i)) for i in range(240)]


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, mark int")


def make_partial_labels(spark):
    return make_labels_df(
        spark,
        [(i, int(i % 3 == 0)) for i in range(180)]
        + [(0, 0), (0, 1), (None, 1), (200, None), (-7, 1)],
    )


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_unlabeled_and_edge_case_rows_are_scored_by_text_only(spark, score):
    rows = with_edge_case_rows(ROWS) + [
        (5000 + i, make_labeled_text(i), "fr", "other") for i in range(6)
    ]
    actual = collect_sorted_tuples(
        score(
            with_clashing_columns(make_documents_df(spark, rows)),
            make_partial_labels(spark),
            "mark",
        ),
        "doc_id",
        "score",
    )
    scores = dict(actual)
    assert len(actual) == len(rows) and all(0 <= value <= 1 for _, value in actual)
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(180, 240))
    assert [scores[5000 + i] for i in range(2, 6)] == [
        scores[i] for i in range(2, 6)
    ] and scores[9000] == scores[9001]


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
@pytest.mark.parametrize(
    ("rows", "marks", "expected"), [(9, [], [0.5]), (9, [1, 1], [1.0]), (0, [0, 1], [])]
)
def test_insufficient_training_data_gives_constant_score(
    spark, score, rows, marks, expected
):
    scored = score(
        make_documents_df(spark, ROWS[:rows]),
        make_labels_df(spark, list(enumerate(marks))),
        "mark",
    )
    assert [row.score for row in scored.collect()] == expected * rows


@pytest.mark.parametrize(
    ("query", "column", "least_auc"),
    [
        (queries.quality_scores, "quality", 0.95),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_held_out_auc_accuracy_and_calibration_meet_thresholds(
    spark, data_root, query, column, least_auc
):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row[column] for row in read_parquet_rows(data_dir, "labels")
    }
    rows = [
        row | {"label": true_labels.get(row["doc_id"])}
        for row in collect_rows(query(spark, data_dir))
    ]
    held_out = [row for row in rows if row["held_out"] and row["label"] is not None]
    assert pairwise_auc(held_out) > least_auc
    assert np.mean([row["predicted"] == row["label"] for row in held_out]) > 0.96
    assert np.mean([row["score"] - row["label"] for row in held_out]) == pytest.approx(
        0, abs=0.02
    )


def test_calibration_pools_adjacent_violators(spark):
    df = spark.createDataFrame(
        [(0.1, 0), (0.2, 1), (0.4, 0), (0.5, 1), (7.0, 1)], "raw double, label int"
    )
    actual = df.select(Isotonic.fit(df).probability(F.col("raw"))).collect()
    assert [value for (value,) in actual] == pytest.approx(
        [0, 0.25, 0.5 + 0.5 / 7, 0.5 + 1 / 7, 1]
    )


def test_random_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 5))
    features = FourierFeatures.draw(
        np.zeros(5), np.ones(5), KernelSettings(features=20_000, bandwidth=2)
    ).of(points)
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), abs=0.04
    )


def test_aggregated_normal_equations_match_closed_form_ridge_solution(spark):
    label = (F.col("doc_id") % 3 == 0).cast("int")
    examples = document_statistics(make_documents_df(spark, ROWS, 5)).withColumn(
        "label", label
    )
    model = QualityModel.fit(examples, KernelSettings(features=32))
    rows = collect_rows(examples)
    z = model.features.of(np.array([r["statistics"] for r in rows]))
    y = np.array([r["label"] for r in rows])
    assert model.weights == pytest.approx(
        np.linalg.solve(z.T @ z + 0.5 * np.eye(32), z.T @ (y - y.mean()))
    )


def test_block_max_index_prunes_blocks_without_missing_neighbours(monkeypatch):
    rng = np.random.default_rng(0)
    idf = rng.uniform(1, 5, 40)
    vectors = [
        tfidf_unit_vector(rng.integers(0, 40, rng.integers(1, 7)), idf)
        for _ in range(3000)
    ]
    dense = np.zeros((3000, 40))
    for row, (terms, weights) in zip(dense, vectors):
        row[terms] = weights
    index = BlockMaxIndex.build(vectors, 40, block_rows=16)
    original_score = BlockMaxIndex._score
    visited_blocks = []
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: visited_blocks.extend(args[-1]) or original_score(*args),
    )
    for query in range(200):
        cosines = (dense @ dense[query]).round(12)
        assert (
            index.nearest(*vectors[query], 10)[0].tolist()
            == np.argsort(-cosines, kind="stable")[:10].tolist()
        )
    assert len(visited_blocks) < 0.6 * 200 * index.maxima.shape[1]


def test_neighbours_match_brute_force_tfidf_search(spark):
    term_counts = [
        Counter(word for word in text.split() if word in INSULTS) for _, text in ROWS
    ]
    idf = {
        word: 1
        + math.log(
            (1 + len(term_counts)) / (1 + sum(word in counts for counts in term_counts))
        )
        for word in INSULTS
    }
    dense = np.array(
        [
            [(1 + math.log(counts[w])) * idf[w] if w in counts else 0 for w in INSULTS]
            for counts in term_counts
        ]
    )
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    for row in collect_rows(
        score_toxicity(
            make_documents_df(spark, ROWS), make_partial_labels(spark), "mark"
        )
    ):
        cosines = (dense[:180] @ dense[row["doc_id"]]).round(12)
        nearest = [
            i for i in np.argsort(-cosines, kind="stable")[:15] if cosines[i] > 0
        ]
        assert row["terms"] == sorted(term_counts[row["doc_id"]])
        assert [neighbour["doc_id"] for neighbour in row["neighbours"]] == nearest
        assert [
            neighbour["cosine"] for neighbour in row["neighbours"]
        ] == pytest.approx(cosines[nearest])


def test_near_duplicates_of_toxic_text_do_not_add_benign_words_to_toxic_terms(spark):
    rows = ROWS + [
        (1000 + i, apply_random_edits(prose(999, 300), i) + " dolt") for i in range(40)
    ]
    labels = make_labels_df(spark, [(i, int(i % 3 == 0 or i >= 1000)) for i, _ in rows])
    scored = score_toxicity(make_documents_df(spark, rows), labels, "mark").collect()
    assert {term for row in scored for term in row.terms} == set(INSULTS)


def test_neighbours_include_overlapping_examples_but_exclude_duplicates(spark):
    overlapping = [
        (1000 + i, f"{prose(1000 + i, 40)} dolt {prose(999, 80)}") for i in range(30)
    ]
    duplicates = [(2000 + i, text.upper()) for i, (_, text) in enumerate(overlapping)]
    labels = make_labels_df(
        spark,
        [(i, int(i % 3 == 0 or i >= 1000)) for i, _ in ROWS + overlapping + duplicates],
    )
    scored = score_toxicity(
        make_documents_df(spark, ROWS + overlapping + duplicates),
        labels,
        "mark",
        NeighbourSettings(neighbours=999),
    )
    neighbour_ids = {
        neighbour.doc_id
        for neighbour in scored.filter("doc_id = 1000").first().neighbours
        if neighbour.doc_id >= 1000
    }
    assert len(neighbour_ids) == 30 and max(neighbour_ids) < 2000


def test_index_enforces_size_limits(spark):
    docs = make_documents_df(spark, ROWS)
    scored = score_toxicity(
        docs,
        make_partial_labels(spark),
        "mark",
        NeighbourSettings(neighbours=999, max_examples=90),
    )
    assert 0 < scored.agg(F.max(F.size("neighbours"))).first()[0] < 45
    with pytest.raises(DataError):
        score_toxicity(
            docs,
            make_partial_labels(spark),
            "mark",
            NeighbourSettings(max_indexed_words=10),
        )
