import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import queries, suffix_arrays, suffix_dedup
from cardrisk.llm.suffix_arrays import SuffixArrayLevels, Suffixes, WindowGeometry
from cardrisk.llm.suffix_dedup import (
    SuffixIndex,
    SuffixSettings,
    remove_duplicate_substrings,
)
from cardrisk.schemas import DataError
from cardrisk.sources import files
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    sort_by_repr,
    prose,
    read_parquet_rows,
    collect_sorted_tuples,
    with_clashing_columns,
    with_edge_case_rows,
)


def reference_suffix_dedup(rows: list[tuple], min_bytes: int = 50) -> list[tuple]:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(pair for pair in texts if pair[0] is not None):
        for offset in range(len(text) - min_bytes + 1):
            min_doc_id_by_window.setdefault(text[offset : offset + min_bytes], doc_id)
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - min_bytes + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[text[offset : offset + min_bytes]] < doc_id
            ):
                removal_mask[offset : offset + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sort_by_repr(results)


def make_overlapping_texts(count: int) -> list[tuple]:
    """Return (doc_id, text) rows in random ID order, built from shared and unique fragments.

    Shared fragments include lengths just below and above the minimum match length.
    """
    rng = random.Random(count)
    source_text = prose(0, 300) + "é🙂" * 30 + "ab" * 60 + "\0" * 70

    def make_fragment() -> str:
        start = rng.randrange(len(source_text))
        shared = source_text[start : start + rng.choice([15, 16, 49, 50, 51, 120])]
        return rng.choice([shared, shared * 3, prose(rng.randrange(10**6), 6)])

    ids = rng.sample(range(-50, 5000), count)
    return [
        (doc_id, "".join(make_fragment() for _ in range(rng.randrange(8))))
        for doc_id in ids
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SuffixSettings(),
        SuffixSettings(batches=5, shard_suffixes=700),
        SuffixSettings(min_bytes=16, batches=1),
    ],
)
def test_substring_deduplication_matches_brute_force(spark, settings):
    long_text = prose(1, 12_000)
    rows = with_edge_case_rows(make_overlapping_texts(150)) + [
        (6000, long_text),
        (6001, apply_random_edits(long_text, 0, 9)),
    ]
    rows += [(6002, "a" * 60), (9999, "a" * 50)]
    result_df = remove_duplicate_substrings(
        with_clashing_columns(make_documents_df(spark, rows)), settings
    )
    assert collect_sorted_tuples(result_df) == reference_suffix_dedup(
        rows, settings.min_bytes
    )


def test_hot_passage_does_not_skew_shards(spark):
    passage = prose(0, 12)
    rows = [
        (i, f"{hashlib.md5(bytes(i)).hexdigest()}{passage[: 30 + i % 30]}{i * 7919:x}")
        for i in range(600)
    ]
    docs = make_documents_df(spark, rows)
    settings = SuffixSettings(shard_suffixes=100)
    texts, layout = suffix_dedup._plan_sharding(docs, settings)
    shard_sizes = [
        size
        for _, size in layout.deal_texts(texts)
        .groupBy("shard")
        .agg(F.sum(F.length("text")))
        .collect()
    ]
    assert len(layout.hot) and max(shard_sizes) < 2 * np.mean(shard_sizes)
    assert collect_sorted_tuples(
        remove_duplicate_substrings(docs, settings)
    ) == reference_suffix_dedup(rows)


def test_levels_merge_like_a_binary_counter_and_stay_sorted():
    geometry = WindowGeometry(50)
    data = np.frombuffer(prose(0, 2000).encode(), np.uint8)
    suffixes = Suffixes.joined(
        list(
            geometry.sample(data, np.array([0, len(data)]), np.zeros((1, 2), np.int64))
        )
    )
    index = SuffixArrayLevels(geometry, suffixes)
    for num_batches, rows in enumerate(np.arange(550).reshape(11, 50), 1):
        index.add(rows)
        sizes = {level: len(array.rows) for level, array in index.levels.items()}
        assert sizes == {
            level: 50 * 2**level for level in range(4) if num_batches >> level & 1
        }
    for array in index.levels.values():
        starts = suffixes.places[array.rows, suffix_arrays.AT] + geometry.reach
        prefixes = [data[start : start + 16].tobytes() for start in starts]
        assert prefixes == sorted(prefixes)


def test_hash_collisions_do_not_merge_different_strings(monkeypatch):
    monkeypatch.setattr(
        suffix_arrays, "digests", lambda rows: np.zeros(len(rows), np.uint64)
    )
    order, group_starts = suffix_arrays.group_equal_rows(
        np.repeat(np.array([[3], [1], [3], [2], [1]], np.uint8), 8, axis=1)
    )
    assert [sorted(group) for group in np.split(order, group_starts[1:])] == [
        [1, 4],
        [3],
        [0, 2],
    ]


def test_incremental_index_matches_reference_and_recovers_from_failed_load(
    spark, tmp_path, monkeypatch
):
    rows = sorted(make_overlapping_texts(120))
    actual = []
    levels = []
    index = SuffixIndex(spark, str(tmp_path / "index"))
    for batch in (rows[:30], [], rows[30:60], rows[60:90], rows[90:]):
        if len(levels) == 3:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(files, "publish_text", lambda *_: 1 / 0)
                index.add(make_documents_df(spark, batch))
        actual += collect_sorted_tuples(index.add(make_documents_df(spark, batch)))
        levels.append(index.levels())
    assert sort_by_repr(actual) == reference_suffix_dedup(rows)
    assert (
        list(map(sorted, levels)) == [[0], [1], [0, 1], [2], [0, 2]]
        and levels[1][1] == levels[2][1]
    )
    with pytest.raises(DataError):
        SuffixIndex(spark, index.path, SuffixSettings(min_bytes=30)).add(
            make_documents_df(spark, [])
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_query_on_sample_data(spark, tiny_dir):
    results = reference_suffix_dedup(
        [
            (row["doc_id"], row["text"])
            for row in read_parquet_rows(tiny_dir, "documents")
        ]
    )
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, num_bytes, spans, deduped in results
    ]
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, tiny_dir)
    ) == sort_by_repr(expected)
