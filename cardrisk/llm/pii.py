"""Detect and mask PII using weak supervision (Ratner et al., 2016).

Well-formed email addresses, IP addresses, card numbers and international phone numbers are always treated as PII.
Labelers vote on the ambiguous candidates. Expectation-maximisation over the votes of the whole corpus estimates each
labeler's reliability, and from that each candidate's probability of being PII. These soft labels train the span
classifier, which uses a span's words, shape and context, and so can learn signals that no labeler covers.

Spans are stored in an array column on the document row. Only aggregated vote and feature counts are shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import numeric_array_lit, let
from cardrisk.functions.numbers import logistic, or_zero
from cardrisk.llm.pii_candidates import RULE_BASED_KINDS, candidates
from cardrisk.llm.pii_labelers import LABELERS, vote_mask
from cardrisk.llm.texts import sanitize_text
from cardrisk.llm.weak_labels import LabelModel, fit_logistic
from cardrisk.models.trees import probability
from cardrisk.operators.frames import unique_column_name
from cardrisk.runtime import stage

THRESHOLD = 0.5

# Each (kind, vote mask) pair has a dedicated weight. All other features are hashed into the indices that follow.
_VOTE_MASKS_PER_KIND = 2 ** max(map(len, LABELERS.values()))
_VOTE_MASK_FEATURES = len(LABELERS) * _VOTE_MASKS_PER_KIND
_HASHED_FEATURES = 2**14
# Vote mask weights are initialised to this fraction of their log odds. Training fits the remainder using all features.
_VOTE_PRIOR_WEIGHT = 0.5


def _feature_indices(span: Column) -> Column:
    """Return a span's indices into the weight vector, starting with the vote mask index."""
    shape = span["text"]
    for char_pattern, symbol in ((r"\p{Lu}++", "A"), (r"\p{Ll}++", "a"), (r"\d", "9")):
        shape = F.regexp_replace(shape, char_pattern, symbol)
    first_word = r"(\p{L}++)"
    last_word = r"(\p{L}++)\P{L}*+\z"
    field_patterns = (
        ("text", first_word),
        ("text", last_word),
        ("before", last_word),
        ("after", first_word),
    )
    features = [
        shape,
        *(
            F.lower(F.regexp_extract(span[field], pattern, 1))
            for field, pattern in field_patterns
        ),
    ]
    buckets = (
        F.pmod(F.hash(span["kind"], F.lit(i), feature), F.lit(_HASHED_FEATURES))
        for i, feature in enumerate(features)
    )
    vote_index = (
        F.array_position(F.lit(list(LABELERS)), span["kind"]) - 1
    ) * _VOTE_MASKS_PER_KIND + vote_mask(span)
    return F.array(
        vote_index.cast("int"), *(_VOTE_MASK_FEATURES + bucket for bucket in buckets)
    )


@dataclass(frozen=True)
class SpanClassifier:
    """A label model for each ambiguous span kind, and the logistic regression weights trained on their soft labels."""

    label_models: Mapping[str, LabelModel]
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_examples: int = 50_000) -> "SpanClassifier":
        """Fit the label models on all ambiguous candidates in `docs`, then train the classifier.

        Candidates with identical features are aggregated into one weighted example. If there are more than
        `max_examples`, training uses a hash-based sample. With no candidates, all labelers are equally reliable.
        """
        spans_df = docs.select(F.explode(candidates(sanitize_text())).alias("span"))
        features_df = spans_df.filter(
            ~F.col("span.kind").isin(*RULE_BASED_KINDS)
        ).select(_feature_indices(F.col("span")).alias("slots"))
        examples_df = stage(features_df.groupBy("slots").count())

        counts = np.zeros(_VOTE_MASK_FEATURES)
        log_odds = np.zeros(_VOTE_MASK_FEATURES + _HASHED_FEATURES)
        label_models = {}
        for vote_index, count in (
            examples_df.groupBy(F.col("slots")[0]).sum("count").collect()
        ):
            counts[vote_index] = count
        for kind_index, (kind, labelers) in enumerate(LABELERS.items()):
            kind_slice = slice(
                kind_index * _VOTE_MASKS_PER_KIND,
                kind_index * _VOTE_MASKS_PER_KIND + 2 ** len(labelers),
            )
            label_models[kind] = LabelModel.fit(
                counts[kind_slice], [labeler.in_favour for labeler in labelers]
            )
            log_odds[kind_slice] = label_models[kind].log_odds()

        weights = _VOTE_PRIOR_WEIGHT * log_odds
        if (
            sample := examples_df.orderBy(F.xxhash64("slots"))
            .limit(max_examples)
            .collect()
        ):
            indices, sample_weights = map(np.array, zip(*sample))
            weights = fit_logistic(
                indices, sample_weights, probability(log_odds[indices[:, 0]]), weights
            )
        return cls(label_models, weights)

    def accepted(self, candidate_spans: Column, threshold: float = THRESHOLD) -> Column:
        """Score an array of candidates and keep those with `score` >= `threshold`. Rule-based kinds always score 1."""
        weights = numeric_array_lit(self.weights.round(6))

        def score_span(span: Column) -> Column:
            margin = F.aggregate(
                _feature_indices(span),
                F.lit(0.0),
                lambda acc, index: acc + F.get(weights, index),
            )
            score = F.when(span["kind"].isin(*RULE_BASED_KINDS), 1.0).otherwise(
                logistic(margin)
            )
            return F.struct(
                *(span[field].alias(field) for field in ("start", "end", "kind")),
                score.alias("score"),
            )

        return F.filter(
            F.transform(candidate_spans, score_span),
            lambda span: span["score"] >= threshold,
        )


def with_pii_spans(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = THRESHOLD,
    output_col: str = "spans",
) -> DataFrame:
    """Add an array column of PII spans: `start` and exclusive `end` in code points, `kind` and `score`.

    Spans are sorted by start, then kind, and may overlap. Null or empty text yields an empty array. If no classifier
    is given, one is fitted on `docs`.
    """
    classifier = classifier or SpanClassifier.fit(docs)
    return docs.withColumn(output_col, candidates(sanitize_text())).withColumn(
        output_col, classifier.accepted(F.col(output_col), threshold)
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a tag such as [EMAIL]. Overlapping spans are merged under the first one's tag.

    With start and end offsets sorted independently, the unmasked text is the gap between each end and the next start.
    """

    def build_masked_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        ends = inputs["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")),
                "",
            )

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = or_zero(F.get(ends, index - 1))
            tag = F.format_string("[%S]", span["kind"])
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            slice_text(F.array_max(ends), F.size(characters)),
        )

    inputs = F.struct(
        F.split(text, "").alias("characters"), F.sort_array(spans["end"]).alias("ends")
    )
    return F.when(F.size(spans) > 0, let(inputs, build_masked_text)).otherwise(text)


def redact(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Mask PII in every document and update `n_chars` if present. Rows without PII are unchanged."""
    spans_col = unique_column_name(docs, "spans")
    redacted_df = with_pii_spans(docs, classifier, threshold, spans_col).withColumn(
        "text", mask_spans(F.col("text"), F.col(spans_col))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted_df = redacted_df.withColumn(
            "n_chars", F.when(F.size(spans_col) > 0, length).otherwise(F.col("n_chars"))
        )
    return redacted_df.drop(spans_col)
