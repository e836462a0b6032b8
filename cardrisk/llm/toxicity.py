"""Score toxicity with a k-nearest-neighbour classifier, returning the neighbours as evidence.

Texts are TF-IDF vectors over the words associated with the toxic label, a standard feature selection step for kNN text
classifiers (Yang and Pedersen, 1997). With the full vocabulary, a few insults would have negligible weight and the
nearest neighbour would just share the topic. The search is exact. The index is built from a bounded sample of the
labelled documents and broadcast, so the corpus is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardrisk.functions.columns import let
from cardrisk.functions.numbers import draw, or_zero
from cardrisk.llm.block_max import BlockMaxIndex, tfidf_unit_vector
from cardrisk.llm.calibration import Isotonic, binary_labels
from cardrisk.llm.spotsigs import jaccard
from cardrisk.llm.texts import document_key, sanitize_text, split_words
from cardrisk.runtime import stage
from cardrisk.schemas import DataError

_NEIGHBOURS_SCHEMA = "array<struct<doc_id: long, cosine: double, label: int>>"
# Each vote has weight cosine / (distance + _WEIGHT_SMOOTHING). A non-toxic prior vote of weight 1 is always added.
_WEIGHT_SMOOTHING = 0.1
_MIN_HASHES = 4
_SHINGLE_WORDS = 5
# Minimum Jaccard similarity between the shingle sets of near-duplicates.
_NEAR_DUPLICATE_SIMILARITY = 0.8


@dataclass(frozen=True)
class NeighbourSettings:
    """Sampling, feature selection and voting settings for the kNN classifier.

    Attributes:
        neighbours: Number of nearest neighbours that vote on each text.
        max_examples: Maximum number of labelled documents, sampled by a hash of their ids.
        max_terms: Maximum vocabulary size.
        min_evidence: Minimum G statistic for a word to be selected. The default corresponds to p = 0.0001.
        min_lift: Ratio of toxic to non-toxic document frequency that a word must exceed, since large samples make
            tiny effects significant.
        max_indexed_words: Fitting fails if the examples contain more occurrences of vocabulary terms than this.
        seed: Random seed for sampling.
    """

    neighbours: int = 15
    max_examples: int = 50_000
    max_terms: int = 4096
    min_evidence: float = 15.14
    min_lift: float = 4.0
    max_indexed_words: int = 10_000_000
    seed: int = 42


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Fit on the documents labelled in `column`, then score every document using only its text.

    Returns `doc_id`, `score` (the probability of label 1), the raw `vote`, and as evidence the vocabulary `terms` in
    the text and its `neighbours`, nearest first with ties broken by lowest id. Document frequencies are computed over
    all documents. Near-duplicate examples count once. Votes are calibrated on leave-one-out predictions for the
    examples.

    A text with no vocabulary terms, such as an empty one, scores the same as examples with none. With a single class
    every score equals that class, and with no examples it is 0.5. See `binary_labels` for null and duplicate labels.
    """
    sample = (
        binary_labels(labels, column)
        .orderBy(draw(settings.seed, "doc_id"))
        .limit(settings.max_examples)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    sample = F.broadcast(
        stage(_deduplicate_examples(texts.join(F.broadcast(sample), "doc_id")))
    )
    vocabulary = select_discriminative_words(texts.join(sample, "doc_id"), settings)
    terms = [row.term for row in vocabulary]
    vocabulary_words = F.filter(
        split_words(F.col("text")), lambda word: word.isin(terms)
    )
    bags = stage(texts.select("doc_id", F.sort_array(vocabulary_words).alias("bag")))
    examples = stage(
        bags.join(sample, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("bag").alias("bag"))
    )
    search_udf = _build_neighbour_search(
        terms, _compute_idf(bags, terms), examples, settings
    )

    fragile_terms = [row.term for row in vocabulary if row.is_fragile]
    leave_one_out_bag = F.filter(
        "bag", lambda word: (F.col("label") == 0) | ~word.isin(fragile_terms)
    )
    leave_one_out = examples.withColumn(
        "neighbours", search_udf(leave_one_out_bag, F.col("doc_id").cast("long"))
    )
    calibration = Isotonic.fit(
        leave_one_out.withColumn("raw", _weighted_vote(F.col("neighbours")))
    )

    with_neighbours = bags.withColumn(
        "neighbours", search_udf("bag", F.lit(None).cast("long"))
    )
    return with_neighbours.withColumn(
        "vote", _weighted_vote(F.col("neighbours"))
    ).select(
        "doc_id",
        calibration.probability(F.col("vote")).alias("score"),
        "vote",
        F.array_distinct("bag").alias("terms"),
        "neighbours",
    )


def _shingles(text: Column) -> Column:
    """Return a text's distinct shingle hashes. A text that is too short, or has no words, forms a single shingle."""

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - _SHINGLE_WORDS, F.lit(0))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(words, start + i) for i in range(_SHINGLE_WORDS))
            ),
        )
        return F.when(F.size(words) > 0, F.array_distinct(hashes)).otherwise(
            F.array(F.xxhash64(text))
        )

    return let(split_words(text), hash_shingles)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return `doc_id` and `label`, dropping near-duplicates of an example with the same label and a smaller id.

    Duplicates are not independent evidence: many copies of one toxic text would make all of its words look toxic.
    Examples are bucketed by each MinHash of their shingles and by a hash of the whole shingle array. Buckets only
    generate candidate pairs: an example is dropped if its Jaccard similarity to the first example in a bucket is at
    least `_NEAR_DUPLICATE_SIMILARITY`.
    """

    def bucket_hashes(hashes: Column) -> Column:
        seeds = F.lit(list(range(_MIN_HASHES)))
        minhashes = F.transform(
            seeds,
            lambda seed: F.array_min(
                F.transform(hashes, lambda x: F.xxhash64(x, seed))
            ),
        )
        return F.concat(minhashes, F.array(F.xxhash64(hashes)))

    examples = examples.withColumn("member", document_key())
    shingles = _shingles(F.col("text"))
    bucket_keys = ["label", "pos", "col"]
    members = stage(
        examples.select("member", "label", F.posexplode(let(shingles, bucket_hashes)))
    )
    leaders = members.groupBy(*bucket_keys).agg(
        F.min("member").alias("leader"), F.count("*").alias("size")
    )
    pairs = members.join(
        F.broadcast(leaders.filter(F.col("size") > 1)), bucket_keys
    ).select("leader", "member")
    pairs = stage(
        pairs.filter(F.col("leader.doc_id") < F.col("member.doc_id")).distinct()
    )

    candidate_ids = pairs.select(
        F.explode(F.array("leader.doc_id", "member.doc_id")).alias("doc_id")
    ).distinct()
    shingle_sets = examples.join(F.broadcast(candidate_ids), "doc_id").select(
        "member", shingles.alias("shingles")
    )
    shingle_sets = stage(shingle_sets.dropDuplicates(["member"]))
    for side in ("leader", "member"):
        pairs = pairs.join(shingle_sets.toDF(side, f"{side}_set"), side)
    duplicates = pairs.filter(
        jaccard(F.col("leader_set"), F.col("member_set")) >= _NEAR_DUPLICATE_SIMILARITY
    ).select("member")
    return (
        members.join(F.broadcast(stage(duplicates)), "member", "left_anti")
        .select("member.doc_id", "label")
        .distinct()
    )


def select_discriminative_words(
    examples: DataFrame, settings: NeighbourSettings = NeighbourSettings()
) -> list[Row]:
    """Return the words that are significantly more common in positive examples, by descending G statistic.

    `is_fragile` marks a `term` that would not have been selected had it appeared in one fewer positive example.
    """
    total, positives = examples.agg(F.count("*"), or_zero(F.sum("label"))).first()

    def g_statistic(pos_count: Column, neg_count: Column) -> Column:
        def entropy_terms(*counts: Column | int) -> Column:
            return sum(or_zero(F.lit(count) * F.log(F.lit(count))) for count in counts)

        cells = entropy_terms(
            pos_count,
            neg_count,
            positives - pos_count,
            total - positives - neg_count,
            total,
        )
        marginals = entropy_terms(
            pos_count + neg_count,
            total - pos_count - neg_count,
            positives,
            total - positives,
        )
        exceeds_min_lift = (
            pos_count * (total - positives) > settings.min_lift * neg_count * positives
        )
        return F.when(exceeds_min_lift, 2 * (cells - marginals)).otherwise(0.0)

    pos_count = F.sum("label")
    neg_count = F.sum(1 - F.col("label"))
    return (
        examples.select(
            "label",
            F.explode(F.array_distinct(split_words(F.col("text")))).alias("term"),
        )
        .groupBy("term")
        .agg(
            g_statistic(pos_count, neg_count).alias("evidence"),
            (g_statistic(pos_count - 1, neg_count) < settings.min_evidence).alias(
                "is_fragile"
            ),
        )
        .filter(F.col("evidence") >= settings.min_evidence)
        .orderBy(F.desc("evidence"), "term")
        .limit(settings.max_terms)
        .collect()
    )


def _compute_idf(bags: DataFrame, terms: Sequence[str]) -> np.ndarray:
    doc_freqs = dict(
        bags.select(F.explode(F.array_distinct("bag")).alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    return 1 + np.log(
        (1 + bags.count())
        / (1 + np.array([doc_freqs.get(term, 0) for term in terms], np.float64))
    )


def _build_neighbour_search(
    terms: Sequence[str],
    idf: np.ndarray,
    examples: DataFrame,
    settings: NeighbourSettings,
):
    """Build a UDF that takes a bag of terms and a document id to exclude, and returns the nearest examples."""
    if (
        examples.agg(F.sum(F.size("bag"))).first()[0] or 0
    ) > settings.max_indexed_words:
        raise DataError(
            "the examples are too large to index; lower max_examples or max_terms"
        )
    indexed = examples.filter(F.size("bag") > 0).toArrow().sort_by("doc_id")
    vocabulary = pa.array(terms, pa.string())
    vectors = [
        tfidf_unit_vector(bag, idf)
        for bag in _to_term_ids(indexed["bag"].combine_chunks(), vocabulary)
    ]
    ids = indexed["doc_id"].to_numpy().astype(np.int64)
    labels = indexed["label"].to_numpy()
    broadcast_index = examples.sparkSession.sparkContext.broadcast(
        vars(BlockMaxIndex.build(vectors, len(terms)))
    )
    k = settings.neighbours

    @F.arrow_udf(_NEIGHBOURS_SCHEMA)
    def find_neighbours(bags: pa.Array, excluded_ids: pa.Array) -> pa.Array:
        index = BlockMaxIndex(**broadcast_index.value)
        cache = {b"": (np.zeros(0, np.int64), np.zeros(0))}
        rows = []
        for bag, excluded_id in zip(
            _to_term_ids(bags, vocabulary), excluded_ids.to_pylist()
        ):
            if (key := bag.tobytes()) not in cache:
                cache[key] = index.nearest(*tfidf_unit_vector(bag, idf), k + 1)
            indices, cosines = cache[key]
            mask = slice(None) if excluded_id is None else ids[indices] != excluded_id
            rows.append((indices[mask][:k], cosines[mask][:k]))
        indices, cosines = map(np.concatenate, zip(*rows))
        neighbours = pa.StructArray.from_arrays(
            [ids[indices], cosines, labels[indices]], ["doc_id", "cosine", "label"]
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *(len(row) for row, _ in rows)], dtype=np.int32), neighbours
        )

    return find_neighbours


def _to_term_ids(bags: pa.Array, vocabulary: pa.Array) -> list[np.ndarray]:
    """Map each bag's terms to their vocabulary indices."""
    term_ids = pc.index_in(bags.flatten().cast(pa.string()), vocabulary).to_numpy()
    return np.split(term_ids, np.cumsum(bags.value_lengths().to_numpy()))[:-1]


def _weighted_vote(neighbours: Column) -> Column:
    def sum_weights(voters: Column) -> Column:
        return F.aggregate(
            voters,
            F.lit(0.0),
            lambda acc, x: acc + x.cosine / (1 + _WEIGHT_SMOOTHING - x.cosine),
        )

    return sum_weights(F.filter(neighbours, lambda x: x.label == 1)) / (
        sum_weights(neighbours) + 1
    )
