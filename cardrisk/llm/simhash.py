"""Near-duplicate detection with SimHash (Charikar, 2002), using an exact, tiled Hamming distance search.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, and the same holds for
each bit range. Distinct fingerprints are sorted by these popcounts and split into tiles. Tile pairs whose lower bound
exceeds the radius are pruned, and the rest are compared exhaustively with XOR and popcount.

Small tiles prune best, while large ones minimise shuffling. Tiles are therefore shuffled in blocks and pruning is
applied twice: to block pairs across the cluster, then to the tile pairs of two blocks within a task.
"""

import functools
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.blocks import Block, compare_blocks
from cardrisk.llm.components import (
    SpanningForest,
    connected_components,
    with_component_root,
)
from cardrisk.llm.texts import (
    document_key,
    concat_ranges,
    sanitize_text,
    exclude_documents,
)
from cardrisk.operators.frames import unique_column_name
from cardrisk.operators.joins import join_lookup_table
from cardrisk.runtime import stage

SHINGLE_WORDS = 3
RADIUS = 2
TILE_ROWS = 128
BLOCK_ROWS = 2**17

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**16


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates. Text is split
    on ASCII whitespace and only A-Z is lowercased. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_fingerprint_edges(
    fingerprints_df: DataFrame,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges between `fingerprint` values that give the same components as all pairs within `radius` bits."""
    fingerprint_col = F.col("fingerprint")
    # Popcount of each byte, and of each suffix (that byte and all higher ones). The first suffix is the whole value.
    byte_popcounts = [
        F.bit_count(F.shiftright(fingerprint_col, bit).bitwiseAND(255))
        for bit in range(0, 64, 8)
    ]
    suffix_popcounts = [
        F.bit_count(F.shiftrightunsigned(fingerprint_col, bit))
        for bit in range(0, 64, 8)
    ]

    def is_candidate_pair(gaps: Column) -> Column:
        return (
            F.greatest(
                *(
                    sum((gaps[i] for i in range(byte)), gaps[8 + byte])
                    for byte in range(8)
                )
            )
            <= radius
        )

    return compare_blocks(
        stage(fingerprints_df.select(fingerprint_col).distinct()),
        order=[suffix_popcounts[0], *byte_popcounts, fingerprint_col],
        place=[*byte_popcounts, *suffix_popcounts],
        may_link=is_candidate_pair,
        compare=functools.partial(
            _find_block_edges, radius=radius, tile_rows=tile_rows
        ),
        schema="one long, other long",
        block_rows=block_rows,
    )


def _tile_bounding_boxes(
    fingerprints: np.ndarray, tile_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max of the popcount coordinates used by `find_fingerprint_edges`, one column per tile."""
    byte_popcounts = np.bitwise_count(
        fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8)
    ).astype(np.int8)
    popcounts = np.hstack(
        [byte_popcounts, byte_popcounts[:, ::-1].cumsum(axis=1, dtype=np.int8)[:, ::-1]]
    )
    starts = np.arange(0, len(fingerprints), tile_rows)
    return (
        np.minimum.reduceat(popcounts, starts).T.copy(),
        np.maximum.reduceat(popcounts, starts).T.copy(),
    )


def find_candidate_tiles(
    left: np.ndarray, right: np.ndarray, radius: int, tile_rows: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the offset of each `left` tile with the offsets of the `right` tiles that remain after popcount pruning.

    If `left` and `right` are the same array, each pair is yielded only once.
    """
    (left_mins, left_maxs), (right_mins, right_maxs) = _tile_bounding_boxes(
        left, tile_rows
    ), _tile_bounding_boxes(right, tile_rows)
    for tile in range(left_mins.shape[1]):
        gaps = np.maximum(
            left_mins[:, [tile]] - right_maxs, right_mins - left_maxs[:, [tile]]
        ).clip(min=0)
        gaps[9:] += gaps[:7].cumsum(axis=0, dtype=np.int8)
        candidates = np.flatnonzero(gaps[8:].max(axis=0) <= radius)
        if len(
            candidates := (
                candidates[candidates >= tile] if left is right else candidates
            )
        ):
            yield tile * tile_rows, candidates * tile_rows


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs within `radius` bits, comparing in batches that fit in the CPU cache."""
    batch_rows = max(1, _PAIR_BATCH_SIZE // len(right))
    matches = []
    for start in range(0, len(left), batch_rows):
        is_match = (
            np.bitwise_count(left[start : start + batch_rows, None] ^ right) <= radius
        )
        matches.append(start * len(right) + np.flatnonzero(is_match))
    return np.divmod(np.concatenate(matches), len(right))


def _find_block_edges(
    left: Block, right: Block, radius: int, tile_rows: int
) -> pa.Table:
    # View as unsigned, because NumPy counts the bits of the absolute value for signed integers.
    left_hashes = left["fingerprint"].to_numpy().view(np.uint64)
    right_hashes = (
        left_hashes
        if left is right
        else right["fingerprint"].to_numpy().view(np.uint64)
    )
    nodes = (
        left_hashes if left is right else np.concatenate([left_hashes, right_hashes])
    )
    forest = SpanningForest(nodes)
    for left_start, right_starts in find_candidate_tiles(
        left_hashes, right_hashes, radius, tile_rows
    ):
        candidates = (
            len(nodes)
            - len(right_hashes)
            + concat_ranges(
                right_starts, np.minimum(tile_rows, len(right_hashes) - right_starts)
            )
        )
        left_idx, right_idx = _find_pairs_within_radius(
            left_hashes[left_start : left_start + tile_rows], nodes[candidates], radius
        )
        forest.link(left_start + left_idx, candidates[right_idx])
    nodes = nodes.view(np.int64)
    roots = forest.roots().view(np.int64)
    return pa.table({"one": nodes[nodes != roots], "other": roots[nodes != roots]})


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within a Hamming distance of `radius`.

    Returns for each input row `doc_id`, `identity` (the document key), `fingerprint`, `component_id` (the group's
    smallest id) and `kept`, which flags the document with that id. Texts with no words form a regular group. A row
    with a null id is also grouped, but can be kept only if every id in its group is null.
    """
    fingerprints_df = stage(
        docs.select(document_key(), fingerprint(sanitize_text(), shingle_words)).toDF(
            "identity", "fingerprint"
        )
    )
    components = connected_components(
        find_fingerprint_edges(fingerprints_df, radius, tile_rows)
    )
    grouped_df = stage(
        with_component_root(fingerprints_df, "fingerprint", components, "group")
    ).select("identity.doc_id", "*")
    canonical_df = (
        grouped_df.groupBy("group")
        .agg(
            F.min(F.struct(F.isnull("doc_id"), "identity"))["identity"].alias("leader"),
            F.count("*").alias("size"),
        )
        .filter(F.col("size") > 1)
    )
    canonical_key = F.coalesce("leader", "identity")
    return join_lookup_table(
        grouped_df, stage(canonical_df.drop("size")), ["group"], "left"
    ).select(
        "doc_id",
        "identity",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("identity")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Identical rows are deduplicated too."""
    groups_df = stage(
        group_near_duplicates(docs, shingle_words, radius).select("identity", "kept")
    )
    canonical_df = exclude_documents(
        docs, groups_df.filter(~F.col("kept")).select("identity")
    )
    row_count, distinct_count = (
        groups_df.filter("kept").agg(F.count("*"), F.count_distinct("identity")).first()
    )
    if row_count == distinct_count:
        return canonical_df
    key_col = unique_column_name(docs, "identity")
    return (
        canonical_df.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
