import random
import re

import numpy as np
import pytest
import xxhash

from cardrisk.llm import queries, simhash
from cardrisk.llm.components import connected_components
from tests.llm.corpus import (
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

LONG_TEXT = prose(0, 1500)
ROWS = with_edge_case_rows(
    [(i, prose(i)) for i in range(1, 30)]
    + [(100 + i, apply_random_edits(LONG_TEXT, i, 1 + i % 4)) for i in range(40)]
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            brute_force_component_ids(
                ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
            ),
        )
    )


def test_components_match_brute_force(any_spark):
    result_df = simhash.group_near_duplicates(
        with_clashing_columns(make_documents_df(any_spark, ROWS)), tile_rows=7
    )
    rows = collect_sorted_tuples(result_df, "doc_id", "fingerprint", "component_id")
    assert sort_by_repr(
        (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in rows
    ) == sort_by_repr(reference_groups(ROWS))


@pytest.mark.parametrize(
    ("radius", "tile_rows", "block_rows"), [(1, 9, 9), (3, 9, 9), (2, 4, 50)]
)
def test_finds_edges_across_tile_boundaries(spark, radius, tile_rows, block_rows):
    rng, fingerprints = random.Random(radius), {0, -1}
    while len(fingerprints) < 300:
        fingerprint = (
            rng.choice(sorted(fingerprints)) % 2**64
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
        for _ in range(rng.randint(1, 4)):
            fingerprint ^= 1 << rng.randrange(64)
        fingerprints.add((fingerprint + 2**63) % 2**64 - 2**63)
    fingerprints = sorted(fingerprints)
    roots = brute_force_component_ids(
        fingerprints,
        lambda i, j: ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count()
        <= radius,
    )
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    edges_df = simhash.find_fingerprint_edges(
        fingerprints_df, radius, tile_rows, block_rows
    )
    assert collect_sorted_tuples(connected_components(edges_df)) == sort_by_repr(
        pair for pair in zip(fingerprints, roots) if pair[0] != pair[1]
    )


def test_prunes_most_tiles_without_losing_edges():
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**64, 2000, np.uint64)
    flip_masks = np.uint64(1) << rng.integers(0, 64, (2, 2000), np.uint64)
    fingerprints = np.concatenate(
        [fingerprints, fingerprints ^ flip_masks[0] ^ flip_masks[1]]
    )
    byte_popcounts = np.bitwise_count(fingerprints.view(np.uint8).reshape(-1, 8))
    fingerprints = fingerprints[
        np.lexsort([*byte_popcounts.T[::-1], np.bitwise_count(fingerprints)])
    ]
    candidate_tiles = {
        (row_start, col_start)
        for row_start, col_starts in simhash.find_candidate_tiles(
            fingerprints, fingerprints, 2, 4
        )
        for col_start in col_starts
    }
    matching_tiles = (
        np.argwhere(
            np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2)
        )
        // 4
        * 4
    )
    assert (
        set(map(tuple, matching_tiles)) <= candidate_tiles
        and len(candidate_tiles) < 0.15 * 1000 * 1000 / 2
    )


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    docs = with_clashing_columns(make_documents_df(spark, ROWS))
    deduped_df = simhash.drop_near_duplicates(docs)
    expected = {
        (row[0], row[1])
        for row, (doc_id, _, root) in zip(ROWS, reference_groups(ROWS))
        if doc_id == root
    }
    assert deduped_df.columns == docs.columns and collect_sorted_tuples(
        deduped_df, "doc_id", "text"
    ) == sort_by_repr(expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_on_sample_data(spark, tiny_dir):
    groups = reference_groups(
        [
            (row["doc_id"], row["text"])
            for row in read_parquet_rows(tiny_dir, "documents")
        ]
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", root, doc_id == root)
        for doc_id, fingerprint, root in groups
    ]
    assert collect_sorted_tuples(
        queries.simhash_duplicates(spark, tiny_dir)
    ) == sort_by_repr(expected)
