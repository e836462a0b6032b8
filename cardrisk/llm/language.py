"""Language identification that combines text content with HTML and URL signals.

    P(language | all evidence) ~ P(text | language) * P(declared | language) * P(language | suffix, domain, host)

The first factor is naive Bayes over byte trigrams. The others are estimated from the corpus itself by summing the
text-only posteriors per declared tag, suffix, domain and host. Each level of the hostname is smoothed towards its
parent, so an unseen host backs off to its domain and an unseen domain to its suffix. The text likelihood dominates for
long texts; the other signals disambiguate short ones.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import double_array_lit, let
from cardrisk.functions.numbers import or_zero
from cardrisk.llm.matrices import as_lists
from cardrisk.llm.texts import (
    document_key,
    concat_text_bytes,
    slice_by_bytes,
    sanitize_text,
    exclude_documents,
)
from cardrisk.operators.frames import with_column_evaluated_once
from cardrisk.operators.joins import join_lookup_table
from cardrisk.runtime import stage

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.5

# Country-code top-level domains, keyed by their predominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_NUM_BUCKETS = 2**16
_CHUNK_BYTES = 2**18
# Fraction of a language's trigrams modelled as uniform noise, such as names and quotations.
_NOISE_RATE = 0.02
# Prior probability that a declared tag or country suffix is correct, before updating on the corpus.
_HINT_WEIGHT = 0.8
# Weight of the parent level when smoothing a group's estimate, as a pseudo-count of documents.
_PRIOR_DOCUMENTS = 5.0

_SPACE = ord(" ")
_CASE_FOLD_TABLE = np.uint32(
    [
        ord(bytes([b]).lower()) if b > 127 or chr(b).isalpha() else _SPACE
        for b in range(256)
    ]
)

_HOST_PATTERN = r"^\s*(?:[a-z]++:)?//(?:[^/?#@]*+@)?([^/?#:\s]*+)"
_SUFFIX_PATTERN = r"\.([^.]++)$"
# The registered domain of a hostname, including its suffix: example.org or example.co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
)
_HIDDEN_MARKUP_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,8};"
_DECLARED_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte (`_NUM_BUCKETS` for non-letters) and the text offsets."""
    data, offsets = concat_text_bytes(texts)
    letters = _CASE_FOLD_TABLE.take(np.pad(data, 1))
    buckets = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(
        2654435761
    ) >> 16
    return (
        np.where(letters[1:-1] == _SPACE, _NUM_BUCKETS, buckets).astype(np.intp),
        offsets[:-1],
    )


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield trigram bucket counts for each batch of `tag` and `text`, processing one tag at a time."""
    for batch in batches:
        for tag in batch["tag"].unique():
            texts = batch["text"].filter(pc.equal(batch["tag"], tag))
            counts = np.zeros(_NUM_BUCKETS + 1, np.int64)
            for rows in slice_by_bytes(texts, 4 * _CHUNK_BYTES):
                counts += np.bincount(
                    _hash_trigrams(texts[rows])[0], minlength=len(counts)
                )
            seen_buckets = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "tag": pa.repeat(tag, len(seen_buckets)),
                    "bucket": seen_buckets,
                    "count": counts[seen_buckets],
                }
            )


@dataclass(frozen=True)
class TextModel:
    """Per-language trigram log-likelihood ratios relative to a uniform baseline.

    The last language, `UNDETERMINED`, is the baseline itself, so it scores highest for text unlike any known language.
    For every other language, `log_ratios` is sparse: it holds only the observed buckets and their log ratios.
    """

    languages: Sequence[str]
    log_ratios: Sequence[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, docs_df: DataFrame) -> "TextModel":
        """Fit on the trigram counts of all documents with a `lang`. Every tag becomes a language, however rare."""
        tag = F.lower(F.trim(sanitize_text("lang")))
        counts_by_tag = (
            docs_df.select(
                tag.alias("tag"), _pad_with_spaces(sanitize_text()).alias("text")
            )
            .filter(~F.col("tag").isin("", UNDETERMINED))
            .mapInArrow(_count_trigrams, "tag string, bucket int, count long")
            .groupBy("tag", "bucket")
            .agg(F.sum("count").alias("count"))
            .groupBy("tag")
            .agg(
                F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias(
                    "counts"
                )
            )
            .toArrow()
            .sort_by("tag")
        )
        log_ratios = []
        for bucket_counts in counts_by_tag["counts"]:
            # Texts are padded with spaces, so the last entry is always the non-letter bucket. Drop it.
            buckets, counts = (
                field.to_numpy()[:-1] for field in bucket_counts.values.flatten()
            )
            ratios = _NUM_BUCKETS * (counts / max(counts.sum(), 1))
            log_ratios.append(
                (
                    buckets.astype(np.uint16),
                    np.log(_NOISE_RATE + (1 - _NOISE_RATE) * ratios).astype(np.float32),
                )
            )
        return cls([*counts_by_tag["tag"].to_pylist(), UNDETERMINED], log_ratios)

    def log_likelihoods(self, text: Column) -> Column:
        """Return the text's log-likelihood ratio per language, divided by three because each byte is in three trigrams."""
        log_ratios = self.log_ratios

        @F.arrow_udf("array<double>")
        def score_texts(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(log_ratios) + 1))
            default_log_ratios = np.pad(
                np.full(_NUM_BUCKETS, np.log(_NOISE_RATE), np.float32), (0, 1)
            )
            for rows in slice_by_bytes(texts, _CHUNK_BYTES):
                buckets, offsets = _hash_trigrams(texts[rows])
                for language_index, (seen_buckets, seen_log_ratios) in enumerate(
                    log_ratios
                ):
                    lookup_table = default_log_ratios.copy()
                    lookup_table[seen_buckets] = seen_log_ratios
                    scores[rows, language_index] = np.add.reduceat(
                        lookup_table.take(buckets), offsets
                    )
            return as_lists(scores / 3)

        return score_texts(_pad_with_spaces(text))


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Extract the first capture group, or return null if it is empty or the pattern does not match."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def extract_page_signals(pages_df: DataFrame, key: Column) -> DataFrame:
    """Extract the `detect_language` inputs from `url` and `html`: visible text, `<html lang>` tag and host."""
    html = sanitize_text("html")
    return pages_df.select(
        key.alias("key"),
        F.regexp_replace(html, _HIDDEN_MARKUP_PATTERN, " ").alias("text"),
        F.lower(_regexp_extract_or_null(html, _DECLARED_LANG_PATTERN)).alias(
            "declared"
        ),
        _regexp_extract_or_null(F.lower("url"), _HOST_PATTERN).alias("host"),
    )


def extract_document_signals(docs_df: DataFrame, key: Column) -> DataFrame:
    """Extract the `detect_language` inputs from plain documents, with a null declared tag and `source` as the host."""
    columns = (
        key,
        sanitize_text(),
        F.lit(None).cast("string"),
        F.col("source").cast("string"),
    )
    return docs_df.select(*columns).toDF("key", "text", "declared", "host")


def detect_language(signals_df: DataFrame, model: TextModel) -> DataFrame:
    """Detect the language of each row of `key`, `text`, `declared` and `host`.

    Returns `key`, `declared`, `host`, `language`, `confidence` (its posterior probability) and `text_language` (the
    text-only prediction). A null tag or host is ignored, and each row is left out of its own group priors. Text without
    letters is `UNDETERMINED` with confidence 1. Ties are broken alphabetically.
    """
    languages = list(model.languages)
    text = sanitize_text()
    scored_df = signals_df.select(
        "key",
        "declared",
        "host",
        _regexp_extract_or_null(F.col("host"), _DOMAIN_PATTERN).alias("domain"),
        _regexp_extract_or_null(F.col("host"), _SUFFIX_PATTERN).alias("suffix"),
        text.rlike(r"\p{L}").alias("has_letters"),
        model.log_likelihoods(text).alias("likelihoods"),
    )
    text_probs = F.when(F.col("has_letters"), _softmax(F.col("likelihoods"))).otherwise(
        double_array_lit([0.0] * len(languages))
    )
    scored_df = stage(scored_df.withColumn("own", text_probs))

    votes = F.array(*(or_zero(F.sum(F.col("own")[i])) for i in range(len(languages))))
    global_counts = np.array(scored_df.agg(votes).first()[0]) + 1
    global_prior = double_array_lit(global_counts / global_counts.sum())
    joined_df = scored_df
    for level in ("declared", "suffix", "domain", "host"):
        votes_df = stage(
            scored_df.filter(F.col(level).isNotNull())
            .groupBy(level)
            .agg(votes.alias(f"{level}_votes"))
        )
        joined_df = join_lookup_table(
            joined_df,
            votes_df,
            [level],
            "left",
            table_rows=votes_df.count() * len(languages),
        )

    def prior_from_hint(hint: Column) -> Column:
        def interpolate(language: Column, base_rate: Column) -> Column:
            return (
                _HINT_WEIGHT * (language == hint).cast("double")
                + (1 - _HINT_WEIGHT) * base_rate
            )

        return F.when(
            hint.isin(languages),
            F.zip_with(F.lit(languages), global_prior, interpolate),
        ).otherwise(global_prior)

    prior = prior_from_hint(
        F.coalesce(
            *(
                F.when(F.col("suffix").isin(*tlds), lang)
                for lang, tlds in COUNTRY_SUFFIXES.items()
            )
        )
    )
    for level in ("suffix", "domain", "host"):
        prior = _smooth_language_shares(level, prior)
    tag_ratios = F.zip_with(
        _smooth_language_shares("declared", prior_from_hint(F.col("declared"))),
        global_prior,
        lambda prob, base_rate: prob / base_rate,
    )
    log_prior = F.zip_with(prior, tag_ratios, lambda prob, ratio: F.log(prob * ratio))
    posterior = _softmax(F.zip_with("likelihoods", log_prior, lambda x, y: x + y))

    def argmax_language(probs_col: str) -> Column:
        top_language = F.element_at(
            F.lit(languages),
            F.array_position(probs_col, F.array_max(probs_col)).cast("int"),
        )
        return F.when(F.col("has_letters"), top_language).otherwise(UNDETERMINED)

    return with_column_evaluated_once(joined_df, "posterior", posterior).select(
        "key",
        "declared",
        "host",
        argmax_language("posterior").alias("language"),
        F.when(F.col("has_letters"), F.array_max("posterior"))
        .otherwise(1.0)
        .alias("confidence"),
        argmax_language("own").alias("text_language"),
    )


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_value: F.transform(
                values, lambda value: F.exp(value - max_value)
            ),
        )

    return _normalise(let(logits, shifted_exp))


def _smooth_language_shares(level: str, parent_prior: Column) -> Column:
    """Return the leave-one-out language distribution of a row's group, smoothed towards `parent_prior`."""
    votes = F.coalesce(f"{level}_votes", "own")
    other_votes = F.zip_with(
        votes, "own", lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    return _normalise(
        F.zip_with(
            other_votes,
            parent_prior,
            lambda count, prob: count + _PRIOR_DOCUMENTS * prob,
        )
    )


def is_accepted(
    languages: Sequence[str] | None = None, min_confidence: float = MIN_CONFIDENCE
) -> Column:
    """Check that a `detect_language` row meets `min_confidence` and is in `languages` (default: any known language)."""
    is_allowed = (
        F.col("language") != UNDETERMINED
        if languages is None
        else F.col("language").isin(list(languages))
    )
    return is_allowed & (F.col("confidence") >= min_confidence)


def filter_by_language(
    docs_df: DataFrame,
    languages: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    model: TextModel | None = None,
) -> DataFrame:
    """Return the documents that satisfy `is_accepted`, unchanged. By default the model is fitted on their `lang`.

    In that case, if no document has a `lang`, the model knows no languages and every document is filtered out.
    """
    predictions_df = detect_language(
        extract_document_signals(docs_df, document_key()),
        model or TextModel.fit(docs_df),
    )
    return exclude_documents(
        docs_df,
        stage(
            predictions_df.filter(~is_accepted(languages, min_confidence)).select("key")
        ),
    )
