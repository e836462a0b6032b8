"""The email address in these documents is synthetic test data."""

import pytest

import corpus_pipeline
from cardrisk.runtime import stage
from tests.llm.corpus import (
    make_documents_df,
    prose,
    collect_sorted_tuples,
    with_clashing_columns,
    with_edge_case_rows,
)

CLEAN_ROWS = [
    (i, prose(i), "en", "big" if i % 4 else f"small{i % 12}") for i in range(200)
]
DIRTY_ROWS = [
    (300, prose(3).upper()),
    (301, "12 34 !!"),
    (302, f"{prose(302)} ann@example.org"),
]


def test_each_stage_transforms_previous_stage_output(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, with_edge_case_rows(CLEAN_ROWS + DIRTY_ROWS))
    )
    results = []
    for _, transform in corpus_pipeline.STAGES:
        results.append(docs := stage(transform(spark, docs, "")))
    filtered, deduped, redacted, sampled = (
        collect_sorted_tuples(result, "doc_id", "text") for result in results[:-1]
    )

    assert all(
        result.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        for result in results[:-1]
    )
    assert {row[:2] for row in CLEAN_ROWS} | {DIRTY_ROWS[0]} <= set(
        filtered
    ) and DIRTY_ROWS[1] not in filtered
    assert set(filtered) - set(deduped) == {DIRTY_ROWS[0]} and len(set(deduped)) == len(
        deduped
    )
    assert set(redacted) ^ set(deduped) == {
        DIRTY_ROWS[2],
        (302, f"{prose(302)} [EMAIL]"),
    }
    assert set(sampled) < set(redacted) and len(sampled) == pytest.approx(
        len(redacted) / 2, rel=0.25
    )
    assert set(collect_sorted_tuples(results[-1], "doc_id")) == {
        row[:1] for row in sampled
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
