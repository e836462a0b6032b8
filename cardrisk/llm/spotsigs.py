"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008), using only DataFrame functions.

A spot signature is a stop word (the anchor) plus the chain of content words that follows it. Anchors are frequent in
prose but rare in menus and advertisements, so the signature set captures a page's content and ignores its boilerplate.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.columns import let
from cardrisk.llm.components import connected_components, with_component_root
from cardrisk.llm.texts import COMMON_WORDS, sanitize_text, split_words
from cardrisk.operators.joins import join_lookup_table
from cardrisk.runtime import stage

# Floating-point rounding must never prune a pair that is exactly on the threshold.
_FLOAT_TOLERANCE = 1e-9
_BUCKET_KEYS = ["signature", "partition"]


@dataclass(frozen=True)
class SpotSigs:
    """Signature extraction and near-duplicate detection.

    Attributes:
        anchors: Stop words that start a signature. All other words are content words.
        chain: Number of content words per signature. With the anchor, a signature has five words by default.
        distance: Stride between the content words of a chain.
        min_bare_run: Minimum length of an anchor-free run, such as a list or an unknown language, in which every word
            also starts a chain, regardless of the rest of the text. The same applies to shorter texts with no anchors.
            Otherwise such texts would have no signatures, or only those of a shared heading.
        threshold: Minimum Jaccard similarity for near duplicates.
    """

    anchors: Sequence[str] = COMMON_WORDS
    chain: int = 4
    distance: int = 1
    min_bare_run: int = 10
    threshold: float = 0.8

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.chain, self.distance, self.min_bare_run) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and chain, distance and min_bare_run must be positive"
            )

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct signature hashes of a text. Chains are truncated at the end of the text.

        A non-empty text with no words gets a single signature, the hash of the whole text.
        """
        spot_hashes = let(split_words(text), self._spots)
        fallback = F.when(text != "", F.array(F.xxhash64(text))).otherwise(
            F.array().cast("array<long>")
        )
        signatures = let(
            spot_hashes,
            lambda hashes: F.when(F.size(hashes) > 0, hashes).otherwise(fallback),
        )
        return F.sort_array(F.array_distinct(signatures))

    def _spots(self, words: Column) -> Column:
        def is_anchor(word: Column) -> Column:
            return word.isin(list(self.anchors))

        def hash_chains(content: Column, positions: Column) -> Column:
            def get_chain(start: Column) -> list[Column]:
                return [
                    F.get(content, start + (step * self.distance - 1))
                    for step in range(1, self.chain + 1)
                ]

            def get_bare_run(end: Column, rank: Column) -> Column:
                """Return the `content` indices of words between the previous anchor and `end`, if they start chains."""
                length = end - F.coalesce(F.get(positions, rank - 1) + 1, F.lit(0))
                is_bare = (length >= self.min_bare_run) | (
                    (F.size(positions) == 0) & (length > 0)
                )
                return F.when(is_bare, F.sequence(end - rank - length, end - rank - 1))

            # The anchor with index `rank` at word position `pos` is preceded by `pos - rank` content words.
            anchored = F.transform(
                positions,
                lambda pos, rank: F.xxhash64(F.get(words, pos), *get_chain(pos - rank)),
            )
            bare_indices = F.flatten(
                F.array_compact(
                    F.transform(
                        F.concat(positions, F.array(F.size(words))), get_bare_run
                    )
                )
            )
            return F.concat(
                anchored,
                F.transform(
                    bare_indices,
                    lambda i: F.xxhash64(F.get(content, i), *get_chain(i + 1)),
                ),
            )

        anchor_positions = F.array_remove(
            F.transform(words, lambda w, i: F.when(is_anchor(w), i).otherwise(-1)), -1
        )
        content_words = F.filter(words, lambda word: ~is_anchor(word))
        return let(
            content_words,
            lambda content: let(
                anchor_positions, lambda positions: hash_chains(content, positions)
            ),
        )

    def partition(self, size: Column) -> Column:
        """Return a set's length partition. Partitions widen so that near duplicates are at most one partition apart."""
        return F.floor(
            F.log(F.greatest(size, F.lit(1)))
            / -math.log(self.threshold - _FLOAT_TOLERANCE)
        )

    def are_near(self, left: Column, right: Column) -> Column:
        """Check whether two sets meet the threshold, intersecting them only if their partitions and sizes allow it."""
        sizes = F.size(left), F.size(right)
        are_adjacent = F.abs(self.partition(sizes[0]) - self.partition(sizes[1])) <= 1
        is_candidate = are_adjacent & self._can_reach(F.least(*sizes), *sizes)
        return F.when(is_candidate, jaccard(left, right) >= self.threshold).otherwise(
            False
        )

    def _can_reach(
        self, max_overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        return max_overlap >= (self.threshold - _FLOAT_TOLERANCE) * (
            left_size + right_size - max_overlap
        )

    def near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Cluster near duplicates, returning `doc_id`, `fingerprint` and `component_id`.

        `component_id` is the smallest id reachable through pairs that meet the threshold.

        Identical sets are deduplicated first. The rest are bucketed by length partition and rare signature, and each is
        compared with its bucket's pivot, the most representative member. This groups near duplicates and leaves only
        cross-group pairs to compare, so no edge is missed and no group is expanded into all of its pairs.

        Empty texts form one group, as do rows that share an id. A row with a null id matches only an identical
        fingerprint, and otherwise gets a null component.
        """
        doc_signatures = docs.select(
            "doc_id", self.signatures(sanitize_text()).alias("signatures")
        )
        doc_signatures = stage(
            doc_signatures.withColumn("fingerprint", fingerprint(F.col("signatures")))
        )
        signature_sets = stage(
            doc_signatures.groupBy("fingerprint")
            .agg(
                F.min("doc_id").alias("node"), F.first("signatures").alias("signatures")
            )
            .filter(F.col("node").isNotNull())
        )
        postings = stage(self._postings(signature_sets))
        pivots = postings.groupBy(*_BUCKET_KEYS).agg(
            F.max_by("node", F.struct(F.col("rest") / F.col("size"), "node")).alias(
                "pivot"
            ),
            ((F.count("*") > 1) & F.bool_or(self._can_be_smaller())).alias("may_link"),
        )
        postings = stage(
            join_lookup_table(postings, stage(pivots.filter("may_link")), _BUCKET_KEYS)
        )
        groups = connected_components(
            self._matches(postings.select("pivot", "node"), signature_sets)
        )
        cross_group_pairs = self._pairs_across(
            stage(with_component_root(postings, "node", groups, "group"))
        )
        components = connected_components(
            self._matches(cross_group_pairs, signature_sets).union(groups)
        )
        component_lookup = with_component_root(
            signature_sets.select("fingerprint", "node"),
            "node",
            components,
            "component_id",
        ).drop("node")
        return join_lookup_table(
            doc_signatures.drop("signatures"),
            stage(component_lookup),
            ["fingerprint"],
            "left",
        )

    def _postings(self, signature_sets: DataFrame) -> DataFrame:
        """Build an inverted index of each set's rarest signatures (prefix filtering), in two length partitions.

        The prefix is long enough that a near duplicate must share one of its signatures. `rest` counts the signatures
        from the current one onward, rarest first. Signatures unique to one set sort first and need no posting.
        """
        exploded = signature_sets.select(
            "node",
            F.size("signatures").alias("size"),
            F.explode("signatures").alias("signature"),
        )
        shared_counts = stage(
            exploded.groupBy("signature").count().filter(F.col("count") > 1)
        )
        frequency_window = Window.partitionBy("node", "size").orderBy(
            F.desc("count"), "signature"
        )
        partition = self.partition(F.col("size"))
        return (
            join_lookup_table(exploded, shared_counts, ["signature"])
            .withColumn("rest", F.row_number().over(frequency_window))
            .filter(
                F.col("rest") >= (self.threshold - _FLOAT_TOLERANCE) * F.col("size")
            )
            .select(
                "node",
                "size",
                "rest",
                "signature",
                F.explode(F.array(partition, partition + 1)).alias("partition"),
            )
        )

    def _can_be_smaller(self) -> Column:
        """Check whether a posting is within the shorter prefix in which the smaller set of a pair must match."""
        return self._can_reach(F.col("rest"), F.col("size"), F.col("size"))

    def _pairs_across(self, postings: DataFrame) -> DataFrame:
        """Return each bucket's cross-group pairs that can still meet the threshold from that signature onward.

        Each set is first checked against per-group best-case bounds, then joined to the remaining groups' members.
        """
        other_postings = postings.filter(self._can_be_smaller()).select(
            *_BUCKET_KEYS,
            *(
                F.col(name).alias(f"other_{name}")
                for name in ("group", "node", "size", "rest")
            ),
        )
        group_bounds = other_postings.groupBy(*_BUCKET_KEYS, "other_group").agg(
            F.min("other_size").alias("least_size"),
            F.max("other_rest").alias("most_rest"),
        )
        size = F.col("size")
        min_size = F.col("least_size")
        is_candidate = (min_size <= size) & self._can_reach(
            F.least("rest", "most_rest"), size, min_size
        )
        candidates = postings.join(stage(group_bounds), _BUCKET_KEYS).filter(
            (F.col("group") != F.col("other_group")) & is_candidate
        )
        # Each join reads staged input so that adaptive query execution can split a bucket skewed by a large group.
        candidates = stage(candidates)
        return (
            candidates.join(other_postings, [*_BUCKET_KEYS, "other_group"])
            .filter(
                self._can_reach(
                    F.least("rest", "other_rest"), F.col("size"), F.col("other_size")
                )
            )
            .select("node", "other_node")
        )

    def _matches(self, pairs: DataFrame, signature_sets: DataFrame) -> DataFrame:
        pairs = (
            pairs.toDF("one", "other").filter(F.col("one") != F.col("other")).distinct()
        )
        for side in ("one", "other"):
            pairs = pairs.join(
                signature_sets.select("node", "signatures").toDF(side, f"{side}_set"),
                side,
            )
        return pairs.filter(self.are_near(F.col("one_set"), F.col("other_set"))).select(
            "one", "other"
        )


def fingerprint(signatures: Column) -> Column:
    """Return the SHA-256 hex digest of a signature set. Identical texts have identical fingerprints."""
    return F.sha2(signatures.cast("string"), 256)


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets, or 1.0 if both are empty."""
    return let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: F.coalesce(
            F.try_divide(overlap, F.size(left) + F.size(right) - overlap), F.lit(1.0)
        ),
    )
