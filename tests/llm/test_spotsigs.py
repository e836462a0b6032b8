from itertools import groupby

import pytest
import regex
from pyspark.sql import functions as F

from cardrisk.llm import queries
from cardrisk.llm.spotsigs import SpotSigs, fingerprint, jaccard
from cardrisk.llm.texts import sanitize_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_by_repr,
    brute_force_component_ids,
    prose,
    read_parquet_rows,
    collect_sorted_tuples,
    with_clashing_columns,
    with_edge_case_rows,
)
from tests.support import get_query_plan


def reference_signatures(text: str | None, spots: SpotSigs) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    runs = [list(run) for _, run in groupby(words, lambda word: word in spots.anchors)]
    flagged_words = [
        (word, len(run) >= min(spots.min_bare_run, len(words)))
        for run in runs
        for word in run
    ]
    signatures, next_words = set(), []
    for word, is_in_long_run in reversed(flagged_words):
        if word in spots.anchors or is_in_long_run:
            signatures.add((word, *next_words[spots.distance - 1 :: spots.distance]))
        if word not in spots.anchors:
            next_words = [word, *next_words][: spots.chain * spots.distance]
    return signatures or {text} - {None, ""}


def reference_jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def reference_components(rows: list[tuple], spots: SpotSigs) -> list[tuple]:
    ids = [row[0] for row in rows]
    signature_sets = [reference_signatures(row[1], spots) for row in rows]

    def has_edge(i: int, j: int) -> bool:
        return (
            ids[i] == ids[j]
            or reference_jaccard(signature_sets[i], signature_sets[j])
            >= spots.threshold
        )

    return sort_by_repr(zip(ids, brute_force_component_ids(ids, has_edge)))


@pytest.mark.parametrize(
    "spots", [SpotSigs(), SpotSigs(chain=2, distance=2, threshold=0.5)]
)
def test_signatures_and_jaccard_similarity_match_reference(spark, spots):
    anchorless_text = prose(3, common="shop")
    pairs = [(prose(1), apply_random_edits(prose(1), i, i)) for i in range(12)] + [
        (prose(1), prose(2)),
        (anchorless_text, apply_random_edits(anchorless_text, 0)),
    ]
    pairs += [
        (text_a, text_b) for text_a in EDGE_CASE_TEXTS for text_b in EDGE_CASE_TEXTS
    ] + [(prose(4, 30_000), prose(4, 20_000))]
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "i int, a string, b string"
    )
    a, b = F.col("a"), F.col("b")
    result_df = pairs_df.withColumns(
        {name: spots.signatures(sanitize_text(name)) for name in "ab"}
    ).select(
        "i",
        F.size(a),
        jaccard(a, b),
        spots.are_near(a, b),
        fingerprint(a) == fingerprint(b),
    )
    assert "Python" not in get_query_plan(result_df)
    for i, *actual in result_df.collect():
        left, right = (reference_signatures(text, spots) for text in pairs[i])
        similarity = reference_jaccard(left, right)
        assert actual == [
            len(left),
            similarity,
            similarity >= spots.threshold,
            left == right,
        ]


def test_navigation_boilerplate_does_not_change_fingerprint(spark):
    docs = make_documents_df(
        spark, [(1, "the " + prose(1)), (2, "Home | Shop | Contact\nThe " + prose(1))]
    )
    assert (
        docs.select(fingerprint(SpotSigs().signatures(sanitize_text())))
        .distinct()
        .count()
        == 1
    )


def test_anchorless_run_signatures_are_independent_of_surrounding_text(spark):
    anchorless_run = " ".join(f"item{i}" for i in range(40))
    texts = [
        anchorless_run,
        f"{anchorless_run} the {prose(1)}",
        f"{prose(2, 500)} the {anchorless_run} of {prose(3)}",
    ]
    signatures_df = make_documents_df(spark, list(enumerate(texts))).withColumn(
        "spots", SpotSigs().signatures(sanitize_text())
    )
    standalone, *within_prose = (
        set(signatures)
        for _, signatures in collect_sorted_tuples(signatures_df, "doc_id", "spots")
    )
    # The chains of the last four words extend past the end of the run, so only 36 of the 40 signatures match.
    assert [len(standalone & signatures) for signatures in within_prose] == [36, 36]


@pytest.mark.parametrize("spots", [SpotSigs(), SpotSigs(chain=2, threshold=0.6)])
def test_components_match_brute_force(spark, spots):
    revisions = [prose(0, 120)]
    for step in range(25):
        revisions.append(apply_random_edits(revisions[-1], step, 1 + step % 3))
    texts = (
        revisions
        + [prose(5, num_words) for num_words in range(20, 200, 15)]
        + [prose(6) + prose(i, 12) for i in range(30)]
    )
    rows = with_edge_case_rows([(i * 37 % 101, text) for i, text in enumerate(texts)])
    result_df = spots.near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "component_id"
    ) == reference_components(rows, spots)


def test_empty_input_returns_no_rows(spark):
    assert SpotSigs().near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_on_sample_data(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(tiny_dir, "documents")
    ]
    result_df = queries.spot_signature_duplicates(spark, tiny_dir)
    assert collect_sorted_tuples(
        result_df, "doc_id", "component_id"
    ) == reference_components(rows, SpotSigs())
