import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardrisk.llm import queries, tokens
from cardrisk.llm.packing import (
    PackingSettings,
    assemble_sequences,
    attention_cost,
    pack,
    plan_steps,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_parquet_rows,
    collect_sorted_tuples,
    with_clashing_columns,
    with_edge_case_rows,
)
from tests.support import collect_rows

SMALL_SETTINGS = PackingSettings(tiers=(16, 64, 256), devices=2, pool_bytes=40_000)
TOKENIZER_EDGE_CASES = [
    "It's 12:30, isn't IT?",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "e ́ é\x0b\x1c\x85z",
    " x\r\n",
    "漢字" * 50,
]


def tokenizer_path(name: str = tokens.DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], name: str = tokens.DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_lengths(segments: list[dict]) -> Counter:
    """Return the token count of each sequence, asserting that its segments are contiguous and fit its tier."""
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert (
            segment["offset"] == lengths[segment["sequence_id"]]
            and segment["length"] > 0
        )
        lengths[segment["sequence_id"]] += segment["length"]
        assert lengths[segment["sequence_id"]] <= segment["tier"]
    return lengths


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 3000)
    with open(tokenizer_path(name), encoding="utf-8") as file:
        encoder = tokens.CachingEncoder(file.read())
    for texts in (
        TOKENIZER_EDGE_CASES,
        EDGE_CASE_TEXTS[1:],
        [prose(i) for i in range(9)],
        [""],
        TOKENIZER_EDGE_CASES,
    ):
        ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, end_offsets)[:-1]
        ] == reference_token_ids(texts, name)


def test_encoder_matches_tokenizer_on_mixed_case_and_special_characters():
    rng = random.Random(0)
    fragments = [
        *"aSsTÉéİΣßǅ7.,!'<|> \n\u0301\u00a0漢🙂",
        "re",
        "<|endoftext|>",
        "ENDOFTEXT",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    with open(tokenizer_path(), encoding="utf-8") as file:
        ids, end_offsets = tokens.CachingEncoder(file.read()).encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, end_offsets)[:-1]
    ] == reference_token_ids(texts)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 256) | st.integers(1, 20), max_size=80))
def test_plan_packs_each_token_once_and_fills_all_but_last_sequence(lengths):
    steps = list(plan_steps(lengths, SMALL_SETTINGS))
    sequences = [(tier, segments) for tier, step in steps for _, segments in step]
    packed_tokens = [
        (row, start + i)
        for _, segments in sequences
        for length, row, start in segments
        for i in range(length)
    ]
    assert sorted(packed_tokens) == [
        (row, i) for row, length in enumerate(lengths) for i in range(length)
    ]
    assert all(
        sum(segment[0] for segment in segments) == tier
        for tier, segments in sequences[:-1]
    )
    assert all(tier * len(step) == 2 * 256 for tier, step in steps[:-1])


def test_plan_uses_all_tiers_with_few_splits_and_balanced_steps():
    lengths = (
        np.clip(np.random.default_rng(0).lognormal(6.3, 1, 4000), 1, 4096)
        .astype(int)
        .tolist()
    )
    steps = list(plan_steps(lengths, PackingSettings()))
    device_costs = np.array(
        [
            np.bincount(
                [device for device, _ in step],
                [attention_cost(segments) for _, segments in step],
                8,
            )
            for _, step in steps
        ]
    )
    assert {tier for tier, _ in steps} == {512, 1024, 2048, 4096}
    assert sum(len(segments) for _, step in steps for _, segments in step) < 1.3 * len(
        lengths
    )
    assert device_costs.max(axis=1).sum() < 1.05 * device_costs.mean(axis=1).sum()


def test_packing_round_trips_every_document(spark):
    rows = with_edge_case_rows(
        [(i, prose(i, i * 7 % 150)) for i in range(1, 120)]
        + list(enumerate(TOKENIZER_EDGE_CASES, 500))
    )
    packed_df = pack(
        with_clashing_columns(make_documents_df(spark, rows)), settings=SMALL_SETTINGS
    )
    segments = collect_rows(packed_df, "sequence_id", "offset")
    actual = Counter(
        (segment["doc_id"], segment["doc_tokens"], segment["start"] + i, token)
        for segment in segments
        for i, token in enumerate(np.frombuffer(segment["ids"], "<u4").tolist())
    )
    reference_ids = reference_token_ids([row[1] for row in rows])
    expected = (
        (row[0], len(ids) + 1, *indexed_token)
        for row, ids in zip(rows, reference_ids)
        for indexed_token in enumerate([*ids, 2])
    )
    assert actual == Counter(expected)
    assert (
        sum(
            length not in SMALL_SETTINGS.tiers
            for length in sequence_lengths(segments).values()
        )
        <= 4
    )

    ids_by_sequence = defaultdict(bytes)
    for segment in segments:
        ids_by_sequence[segment["sequence_id"]] += segment["ids"]
    for sequence in collect_rows(assemble_sequences(packed_df, pad_id=7)):
        padding = b"\7\0\0\0" * (sequence["tier"] - sum(sequence["lengths"]))
        assert sequence["ids"] == ids_by_sequence.pop(sequence["sequence_id"]) + padding
    assert not ids_by_sequence


def test_output_is_independent_of_input_partitioning(spark):
    rows = [(i, prose(i, i)) for i in range(150)]
    single_partition, multi_partition = (
        collect_sorted_tuples(
            pack(
                make_documents_df(spark, rows, num_partitions), settings=SMALL_SETTINGS
            )
        )
        for num_partitions in (1, 5)
    )
    assert single_partition == multi_partition


def test_empty_input_returns_no_rows(spark):
    assert pack(make_documents_df(spark, [])).collect() == []


def test_query_on_sample_data(spark, tiny_dir):
    docs = read_parquet_rows(tiny_dir, "documents")
    ids_by_doc = {
        doc["doc_id"]: [*token_ids, 2]
        for doc, token_ids in zip(
            docs, reference_token_ids([doc["text"] for doc in docs])
        )
    }
    segments = collect_rows(queries.pack_documents(spark, tiny_dir), "doc_id", "start")
    packed_counts = Counter()
    for segment in segments:
        token_ids = ids_by_doc[segment["doc_id"]]
        assert (segment["start"], segment["doc_tokens"]) == (
            packed_counts[segment["doc_id"]],
            len(token_ids),
        )
        assert segment["ids_crc32"] == zlib.crc32(
            np.array(token_ids[segment["start"] :][: segment["length"]], "<u4")
        )
        packed_counts[segment["doc_id"]] += segment["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        sum(length.bit_count() > 1 for length in sequence_lengths(segments).values())
        <= 1
    )
