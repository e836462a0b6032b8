"""All names, numbers, addresses and credentials in this module are synthetic test data."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardrisk.llm import pii, queries
from cardrisk.llm.pii_candidates import BASE_KINDS, RULE_BASED_KINDS, find_candidates
from cardrisk.llm.weak_labels import LabelModel
from tests.llm.corpus import (
    make_documents_df,
    sort_by_repr,
    prose,
    read_parquet_rows,
    collect_sorted_tuples,
    with_clashing_columns,
    with_edge_case_rows,
)

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.-+( )5é🙂\n٣",
    "a@b.c",
    "1.2.3.4",
    "256",
    "0007",
    "4111111111111111",
    "+1 (555) 010-0199",
    "00000",
]

MASKING_CASES = {
    "🙂 Write to ann@example.org or 10.0.0.1.": "🙂 Write to [EMAIL] or [IP].",
    "+4111 1111 1111 14, 1.2.3.4@example.org1.2.3.4": "[PHONE], [EMAIL]",
    "4111-1111-1111-1111": "[CARD]",
    "10.0.0.1 4111 1111 1111 1111": "[IP] [ADJOINING]",
    "4111111111111111 4111111111111111": "[ADJOINING] [ADJOINING]",
    "as Dr. Maria Garcia said": "as Dr. [NAME] said",
    "please call (212) 555-0187 today": "please call [NUMBER] today",
    "ssn: 078-05-1120": "ssn: [NUMBER]",
    "she lives at 12 Quiet Street, Smalltown 12345": "she lives at [ADDRESS], Smalltown 12345",
    'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
    "mail bob [at] example [dot] org now": "mail [SPELLED_EMAIL] now",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "The order 123456789 of 2024-01-15 cost 1 250 000.",
    "See commit 0123456789abcdef0123456789abcdef01234567 and 999.1.1.1.",
    "Erin Erin Erin Erin. Look at the dot on the Green Table.",
]


def reference_base_spans(text: str) -> list[tuple[int, int, str]]:
    def is_valid(kind: str, matched_text: str) -> bool:
        digits = [int(char) for char in matched_text if char in "0123456789"]
        luhn_sum = sum(
            digit if i % 2 == 0 else sum(divmod(2 * digit, 10))
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in matched_text.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((*match.span(), kind) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[0],
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_and_none_remain_after_masking(text):
    assert [
        span[:3] for span in find_candidates(text) if span[2] in BASE_KINDS
    ] == reference_base_spans(text)
    masked_positions = {
        pos
        for span in find_candidates(text)
        if span[2] in RULE_BASED_KINDS
        for pos in range(*span[:2])
    }
    assert not reference_base_spans(
        "".join(
            "#" if pos in masked_positions else char for pos, char in enumerate(text)
        )
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1", "Aa ", "A", "a-", "x at "]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_candidates(unit * 100_000 + "@ dot 1")
    assert time.process_time() - start_time < 5


def test_expectation_maximisation_recovers_label_model_parameters():
    on_positive = np.array([0.85, 0.6, 0.3, 0.5, 0.03])
    on_negative = np.array([0.02, 0.1, 0.18, 0.03, 0.6])
    rng = np.random.default_rng(0)
    votes = rng.random((200_000, 5)) < np.where(
        rng.random((200_000, 1)) < 0.2, on_positive, on_negative
    )
    model = LabelModel.fit(
        np.bincount(votes @ 2 ** np.arange(5), minlength=32),
        [True, True, True, True, False],
    )
    estimates = [model.positive_share, *model.on_positive, *model.on_negative]
    assert estimates == pytest.approx([0.2, *on_positive, *on_negative], abs=0.02)


def test_redact_masks_pii_and_preserves_other_data(spark):
    rows = with_edge_case_rows(
        list(enumerate([*MASKING_CASES, *NON_PII_TEXTS, *map(prose, range(20))]))
    )
    docs = with_clashing_columns(make_documents_df(spark, rows))
    redacted_df = pii.redact(docs)
    expected_texts = [(row[0], MASKING_CASES.get(row[1], row[1])) for row in rows]
    assert redacted_df.columns == docs.columns
    expected = sort_by_repr(
        (doc_id, text, len(text or ""), "mine") for doc_id, text in expected_texts
    )
    assert (
        collect_sorted_tuples(redacted_df, "doc_id", "text", "n_chars", "spans")
        == expected
    )


def test_secrets_of_any_length_are_masked(spark):
    # These keys are synthetic test data.
    rows = [
        (length, f'token = "{("aB3x" * length)[:length]}" ends')
        for length in (200, 201, 100_000)
    ]
    assert (
        collect_sorted_tuples(pii.redact(make_documents_df(spark, rows)), "text")
        == [('token = "[SECRET]" ends',)] * 3
    )


def test_classifier_generalises_beyond_labeling_functions(spark):
    person_names = [
        f"{first} {last}"
        for first in ("Anna", "John", "Luis", "Wei")
        for last in ("Chen", "Doe", "Khan", "Lee")
    ]
    place_names = [
        f"{adjective} {noun}"
        for adjective in ("Big", "Old", "Red", "Far")
        for noun in ("Park", "Lake", "Hill", "Gate")
    ]
    texts = [f"patient {name} recovered" for name in person_names] + [
        f"near {name} lies" for name in place_names
    ]
    classifier = pii.SpanClassifier.fit(
        make_documents_df(spark, list(enumerate(texts * 30)))
    )
    held_out_df = make_documents_df(
        spark, [(1, "patient Zorvan Quill recovered"), (2, "near Zorvan Quill lies")]
    )
    scores = {
        row.doc_id: row.spans[0].score
        for row in pii.with_pii_spans(held_out_df, classifier, threshold=0).collect()
    }
    assert scores[1] > 10 * scores[2]


def test_redacts_text_with_many_spans(spark):
    redacted_df = pii.redact(make_documents_df(spark, [(1, "é a@b.c " * 20_000)]))
    assert redacted_df.first().text == "é [EMAIL] " * 20_000


def test_empty_input_returns_no_rows(spark):
    assert pii.redact(make_documents_df(spark, [])).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc in read_parquet_rows(sample_dir, "documents"):
        spans, row = reference_base_spans(doc["text"]), results_by_id.pop(doc["doc_id"])
        expected_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [
            sum(s[2] == kind for s in spans) for kind in BASE_KINDS
        ]
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        for kind, start, end in (
            span.split(":")
            for span in row.spans.split(",")
            if span and span not in expected_spans
        ):
            assert kind == "secret" or (
                kind == "adjoining"
                and reference_base_spans(doc["text"][int(start) : int(end)])
            )
    assert not results_by_id
