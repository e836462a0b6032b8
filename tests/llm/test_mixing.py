from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import mixing, queries
from cardrisk.llm.mixing import OTHER, Mixture
from tests.llm.corpus import (
    make_documents_df,
    prose,
    collect_sorted_tuples,
    with_clashing_columns,
    with_edge_case_rows,
)
from tests.support import collect_rows

TARGETS = {
    "source": {"a": 5, "b": 3, OTHER: 2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"law": 1, "general": 2},
}


@pytest.fixture(scope="module")
def profile(spark):
    rng = np.random.default_rng(0)
    topics = ["general", "law"]
    sources = rng.choice(["a", "b", "c", None], 12_000, p=[0.65, 0.2, 0.1, 0.05])
    rows = [
        (
            i,
            source,
            "en" if x < 0.5 + 0.3 * (source == "a") else "de",
            topics[int(y < 0.3)],
            int(20 + 200 * z),
        )
        for i, (source, (x, y, z)) in enumerate(zip(sources, rng.random((12_000, 3))))
    ]
    return spark.createDataFrame(
        rows, "doc_id long, source string, lang string, topic string, n_tokens long"
    )


def fit_mixture(profile, targets, token_share, max_rate=1.0) -> Mixture:
    return Mixture.rake(
        mixing.sum_tokens_by_stratum(profile, list(targets)),
        targets,
        token_share,
        max_rate,
    )


def count_tokens_by(rows: list[dict], dimension: str, weight_col: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[dimension] if row[dimension] in TARGETS[dimension] else OTHER] += (
            row["n_tokens"] * row[weight_col]
        )
    return totals


def collect_sampling_results(profile, mixture: Mixture) -> list[dict]:
    return collect_rows(
        profile.withColumns(
            {"rate": mixture.rate(), "copies": mixture.copies(), "once": F.lit(1)}
        )
    )


@pytest.mark.parametrize(("token_share", "max_rate"), [(0.3, 1), (0.6, 1), (2.0, 6)])
def test_marginals_match_targets_in_expectation_and_approximately_in_sample(
    profile, token_share, max_rate
):
    mixture = fit_mixture(profile, TARGETS, token_share, max_rate)
    rows = collect_sampling_results(profile, mixture)
    token_budget = token_share * sum(row["n_tokens"] for row in rows)
    for dimension, weights in TARGETS.items():
        target_tokens = {
            value: token_budget * weight / sum(weights.values())
            for value, weight in weights.items()
        }
        assert count_tokens_by(rows, dimension, "rate") == pytest.approx(
            target_tokens, rel=1e-6
        )
        assert count_tokens_by(rows, dimension, "copies") == pytest.approx(
            target_tokens, rel=0.08
        )
    assert max(row["rate"] for row in rows) <= max_rate
    sampled_counts = Counter(
        row.doc_id for row in mixture.sample(profile.repartition(5)).collect()
    )
    assert sampled_counts == {
        row["doc_id"]: row["copies"] for row in rows if row["copies"]
    }


def test_undersized_source_is_fully_sampled_and_unlisted_sources_are_excluded(profile):
    rows = collect_sampling_results(
        profile, fit_mixture(profile, {"source": {"a": 1, "b": 9, "absent": 3}}, 0.5)
    )
    input_tokens = count_tokens_by(rows, "source", "once")
    expected_tokens = count_tokens_by(rows, "source", "rate")
    assert expected_tokens == pytest.approx(
        {
            "a": input_tokens.total() / 2 - input_tokens["b"],
            "b": input_tokens["b"],
            OTHER: 0,
        }
    )


def test_first_dimension_takes_precedence_when_targets_conflict(profile):
    correlated_df = profile.withColumn("lang", F.col("source"))
    rows = collect_sampling_results(
        correlated_df,
        fit_mixture(
            correlated_df, {"source": {"a": 1, "b": 1}, "lang": {"a": 9, "b": 1}}, 0.2
        ),
    )
    expected_tokens = count_tokens_by(rows, "source", "rate")
    assert (
        expected_tokens["a"] == pytest.approx(expected_tokens["b"])
        and expected_tokens["a"] > 0
    )


def test_tempering_is_applied_per_value(profile):
    input_tokens = Counter()
    for row in collect_rows(profile):
        input_tokens[row["source"] or OTHER] += row["n_tokens"]
    targets = mixing.tempered_targets(
        mixing.sum_tokens_by_stratum(profile, ["source"]), "source", 0.5
    )
    assert dict(collect_sorted_tuples(targets, "value", "weight")) == pytest.approx(
        {value: n**0.5 for value, n in input_tokens.items()}
    )


def test_long_tail_sources_are_upweighted(any_spark):
    rows = [(i, f"site{i}", "en", "general", 10**6 // i) for i in range(1, 1001)]
    docs = any_spark.createDataFrame(
        rows, "doc_id long, source string, lang string, topic string, n_tokens long"
    )
    mixture = mixing.tempered_mixture(docs)
    assert mixture.sample(docs).filter("doc_id > 256").count() == 744
    _, tokens, rates = np.array(
        sorted(
            collect_sorted_tuples(mixture.with_rate(docs), "doc_id", "n_tokens", "rate")
        )
    ).T
    assert rates == pytest.approx(np.minimum(rates[0] * (tokens[0] / tokens) ** 0.5, 1))
    assert rates @ tokens == pytest.approx(tokens.sum() / 2)


def test_distributed_raking_matches_in_memory_rates(spark, monkeypatch):
    rows = [("a", "en", 2700), ("a", "de", 1800), ("b", "en", 1200), ("b", "de", 800)]
    docs = spark.createDataFrame(
        [*rows, (None, "de", 2), ("empty", "en", 0)], ["source", "lang", "n_tokens"]
    )

    def compute_rates() -> dict:
        rates_df = mixing.tempered_mixture(
            docs, {"source": 0.5, "lang": 0.7}
        ).with_rate(docs)
        return {
            (source, lang): rate
            for source, lang, rate in collect_sorted_tuples(
                rates_df, "source", "lang", "rate"
            )
        }

    in_memory_rates = compute_rates()
    monkeypatch.setattr(mixing, "MAX_CELLS", 2)
    assert compute_rates() == pytest.approx(in_memory_rates)
    assert (
        in_memory_rates[None, "de"] == pytest.approx(1)
        and in_memory_rates["empty", "en"] == 0
    )


def test_assigns_topic_with_most_keyword_matches(spark):
    texts = [
        "The COURT read the contract of the bank.",
        "tax and statute",
        "nothing special",
        None,
    ]
    actual = collect_sorted_tuples(
        mixing.with_token_count_and_topic(
            make_documents_df(spark, list(enumerate(texts)))
        ),
        "doc_id",
        "n_tokens",
        "topic",
    )
    assert actual == [
        (0, 8, "law"),
        (1, 3, "finance"),
        (2, 2, "general"),
        (3, 0, "general"),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None, None, None)],
        with_edge_case_rows([(i, prose(i)) for i in range(40)]),
    ],
)
def test_sampling_handles_empty_and_edge_case_input(spark, rows):
    docs = with_clashing_columns(make_documents_df(spark, rows))
    profiled_df = mixing.with_token_count_and_topic(docs)
    sample_df = mixing.tempered_mixture(profiled_df).sample(profiled_df)
    assert sample_df.columns == docs.columns
    assert Counter(collect_sorted_tuples(sample_df, "doc_id", "text")) <= Counter(
        row[:2] for row in rows
    )


def test_query_on_sample_data(spark, sample_dir):
    rows = collect_rows(queries.mix_sources(spark, sample_dir))
    for dimension, exponent in mixing.TEMPERING_EXPONENTS.items():
        input_tokens, expected_tokens = Counter(), Counter()
        for row in rows:
            input_tokens[row[dimension]] += row["n_tokens"]
            expected_tokens[row[dimension]] += row["n_tokens"] * row["probability"]
        scale = (
            input_tokens.total()
            / 2
            / sum(tokens**exponent for tokens in input_tokens.values())
        )
        assert expected_tokens == pytest.approx(
            {value: scale * tokens**exponent for value, tokens in input_tokens.items()},
            rel=1e-4,
        )
