"""The languages and websites in this module are synthetic test data."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import language, queries
from cardrisk.llm.language import UNDETERMINED, TextModel
from tests.llm.corpus import (
    make_documents_df,
    sort_by_repr,
    prose,
    read_parquet_rows,
    collect_sorted_tuples,
    with_clashing_columns,
    with_edge_case_rows,
)
from tests.support import collect_rows


def make_english_text(seed: int) -> str:
    return prose(seed) + " hotel"


def make_german_text(seed: int) -> str:
    return (
        prose(seed, 50, syllables="sch ung ö pf ge zu ach ü", common="der die und")
        + " hotel"
    )


CORPUS = [(i, make_english_text(i), "en") for i in range(30)] + [
    (100 + i, make_german_text(i), "DE ") for i in range(30)
]


def make_html_page(text: str, lang_tag: str | None = None) -> str:
    lang_attr = f' lang="{lang_tag}"' if lang_tag else ""
    return f"<html{lang_attr}><script>{make_german_text(1)}</script><!-- {make_german_text(2)} --><p>{text}&nbsp;</p></html>"


@pytest.fixture(scope="module")
def model(spark):
    return TextModel.fit(make_documents_df(spark, CORPUS))


def test_metadata_disambiguates_short_texts_but_does_not_override_long_texts(
    any_spark, model
):
    background_pages = [
        ("https://de.example.com/", make_html_page(make_german_text(i)))
        for i in range(20)
    ]
    background_pages += [
        ("https://en.example.com/", make_html_page(make_english_text(i)))
        for i in range(40)
    ]
    background_pages += [
        ("http://user@a.example.co.zz:80/x", make_html_page(make_german_text(i)))
        for i in range(20)
    ]
    cases = [
        ("https://de.example.com/short", make_html_page("hotel"), "de"),
        ("HTTPS://EN.example.com/short", make_html_page("hotel"), "en"),
        ("https://new.example.co.zz/", make_html_page("hotel"), "de"),
        ("https://example.de/", make_html_page("hotel"), "de"),
        ("https://example.co.uk/", make_html_page("hotel"), "en"),
        (None, make_html_page("hotel", "de-AT"), "de"),
        ("no address", make_html_page("hotel", "EN"), "en"),
        (
            "https://de.example.com/long",
            make_html_page(make_english_text(99), "de"),
            "en",
        ),
        (
            "https://de.example.com/other",
            make_html_page("Совсем другой язык, которого модель не знает", "xx"),
            UNDETERMINED,
        ),
        ("https://de.example.com/empty", make_html_page("12 + 3", "de"), UNDETERMINED),
        (None, None, UNDETERMINED),
    ]
    rows = [(i, *row[:2]) for i, row in enumerate(cases + background_pages)]
    pages = with_clashing_columns(
        any_spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    predictions = collect_rows(
        language.detect_language(
            language.extract_page_signals(pages, F.col("page_id")), model
        ),
        "key",
    )
    assert [row["language"] for row in predictions[: len(cases)]] == [
        case[2] for case in cases
    ]
    assert len(predictions) == len(rows) and all(
        0.5 < row["confidence"] <= 1 for row in predictions
    )


def test_posterior_is_text_likelihood_times_smoothed_host_prior(spark, model):
    docs = make_documents_df(
        spark,
        [
            (0, "hotel", None, "a"),
            (1, make_german_text(1), None, "a"),
            (2, make_english_text(2), None, "b"),
        ],
    )
    log_likelihoods = np.array(
        [
            row[1]
            for row in collect_sorted_tuples(
                docs.select("doc_id", model.log_likelihoods(F.col("text")))
            )
        ]
    )
    text_probs = np.exp(log_likelihoods) / np.exp(log_likelihoods).sum(
        axis=1, keepdims=True
    )
    posterior = text_probs[0] * (text_probs[1] + 5 * (text_probs.sum(axis=0) + 1) / 6)
    predictions = collect_rows(
        language.detect_language(
            language.extract_document_signals(docs, F.col("doc_id")), model
        ),
        "key",
    )
    assert predictions[0]["confidence"] == pytest.approx(
        posterior.max() / posterior.sum()
    )


def test_filter_keeps_clean_documents_unchanged(spark, model):
    rows = with_edge_case_rows(CORPUS) + [
        (None, ""),
        (500, make_english_text(5) * 3000, None),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    clean_rows = [row[:2] for row in rows if (row[1] or "").count(" ") > 40]
    filtered_df = language.filter_by_language(docs)
    assert filtered_df.columns == docs.columns and collect_sorted_tuples(
        filtered_df, "doc_id", "text"
    ) == sort_by_repr(clean_rows)
    assert collect_sorted_tuples(
        language.filter_by_language(docs, ["de"], model=model), "doc_id"
    ) == [(100 + i,) for i in range(30)]


def test_long_tail_languages_are_detected_and_kept(spark):
    def make_text(lang_index: int, seed: int) -> str:
        alphabet = [chr(0x4E00 + 64 * lang_index + i) for i in range(6)]
        return prose(seed, 30, syllables=" ".join(alphabet), common=alphabet[0])

    rows = [
        (10 * n + i, make_text(n, i), f"x{n}")
        for n in range(150)
        for i in range(3 if n < 64 else 2)
    ]
    docs = make_documents_df(spark, rows)
    held_out_df = make_documents_df(
        spark, [(n, make_text(n, 99), f"x{n}") for n in range(150)]
    )
    predictions_df = language.detect_language(
        language.extract_document_signals(held_out_df, F.col("lang")),
        TextModel.fit(docs),
    )
    assert (
        sum(
            label == predicted
            for label, predicted in collect_sorted_tuples(
                predictions_df, "key", "language"
            )
        )
        == 150
    )
    assert language.filter_by_language(docs).count() == len(rows)


@pytest.mark.parametrize("rows", [[], [(1, make_english_text(1), None)]])
def test_filter_returns_no_rows_without_language_labels(spark, rows):
    assert language.filter_by_language(make_documents_df(spark, rows)).collect() == []


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = queries.table(spark, sample_dir)
    signals_df = language.extract_document_signals(
        docs.filter(queries.is_held_out()), F.col("lang")
    )
    predictions = collect_rows(
        language.detect_language(
            signals_df, TextModel.fit(docs.filter(~queries.is_held_out()))
        )
    )
    assert np.mean([row["language"] == row["key"] for row in predictions]) > 0.98


def test_query_on_sample_data(spark, sample_dir):
    declared_langs = {
        row["page_id"]: re.search('lang="(..)"', row["html"])[1]
        for row in read_parquet_rows(sample_dir, "pages")
    }
    predictions = collect_rows(queries.identify_languages(spark, sample_dir))
    page_predictions = [row for row in predictions if row["doc_id"] is None]
    assert len(predictions) == len(declared_langs) + len(
        read_parquet_rows(sample_dir, "documents")
    )
    assert {
        row["page_id"]: row["declared"] for row in page_predictions
    } == declared_langs
    assert (
        np.mean([row["language"] == row["declared"] for row in page_predictions]) > 0.96
    )
    assert np.mean([row["kept"] for row in predictions]) > 0.99
