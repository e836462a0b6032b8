"""Pack documents into training sequences of several lengths (hierarchical balance packing; Yao et al., 2025).

Documents are hash-partitioned into pools of a few million tokens, which mixes their sources, and each pool is packed
by one task. A document is assigned to the shortest tier it fits in. Starting with the longest tier, each tier is
packed using best-fit decreasing, and the remaining space is filled from the shorter tiers. Sequences of the same tier
and similar attention cost are then grouped into training steps to balance the load across devices.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.tokens import read_tokenizer, tokenize_into_chunks

# A contiguous token span: (length, row index of its chunk in the pool, token offset within that chunk).
Piece = tuple[int, int, int]

_PLACEMENT_COLUMNS = (
    "length",
    "row",
    "skip",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
    "device",
)
_SCHEMA = (
    "doc_id long, doc_tokens long, start long, length long, ids binary, "
    "sequence_id long, offset long, tier long, step_id long, device long"
)
_IDS_PER_PARTITION = 2**32
_MAX_PARTITIONS = 2**17


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for packed sequences and training steps.

    Attributes:
        tiers: Context lengths. Each must divide the longest.
        devices: Number of devices. Each gets a per-step token budget equal to the longest tier.
        end_id: End-of-sequence token id appended to every document.
        pool_bytes: Approximate bytes of text packed together. Only the last sequence of a pool can be underfilled.
    """

    tiers: Sequence[int] = (512, 1024, 2048, 4096)
    devices: int = 8
    end_id: int = 2
    pool_bytes: int = 2**24

    def __post_init__(self):
        if (
            not self.tiers
            or min(*self.tiers, self.devices) < 1
            or any(max(self.tiers) % size for size in self.tiers)
        ):
            raise ValueError(
                "tiers and devices must be positive, and every tier must divide the longest"
            )


def pack(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Assign every token of every document to exactly one sequence, and return one row per document piece.

    Each row has `doc_id`, `doc_tokens`, `start` (the position in the document), `length`, `ids` (little-endian
    uint32), `sequence_id`, `offset` (the position in the sequence), and the sequence's `tier`, `step_id` and `device`.

    A document is split only if it exceeds the longest tier, or to fill a gap that no whole document fits. Empty text
    yields only the end token, and duplicate rows are packed separately. The result is independent of input partitioning.
    """
    max_length = max(settings.tiers)
    estimated_bytes = (
        docs_df.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 1
    )
    chunks_df = (
        tokenize_into_chunks(
            docs_df,
            read_tokenizer(docs_df.sparkSession, tokenizer_path),
            settings.end_id,
            max_length,
        )
        .repartition(
            min(_MAX_PARTITIONS, math.ceil(estimated_bytes / settings.pool_bytes)),
            "doc_id",
            "start",
            "doc_tokens",
        )
        .sortWithinPartitions("doc_id", "start", "doc_tokens", "ids")
        .withColumn("partition", F.spark_partition_id())
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step_counter, sequence_counter = count(), count()
        for pool in _iter_pools(batches, 4 * settings.pool_bytes):
            base_id = pool["partition"][0].as_py() * _IDS_PER_PARTITION
            placements = []
            for tier, step in plan_steps(pool["length"].to_pylist(), settings):
                step_id = base_id + next(step_counter)
                for device, sequence in step:
                    sequence_id = base_id + next(sequence_counter)
                    offset = 0
                    for piece in sequence:
                        placements.append(
                            (*piece, sequence_id, offset, tier, step_id, device)
                        )
                        offset += piece[0]
            for placement_batch in batched(placements, 1024):
                yield _build_piece_batch(
                    pool,
                    dict(
                        zip(_PLACEMENT_COLUMNS, np.array(placement_batch, np.int64).T)
                    ),
                )

    return chunks_df.mapInArrow(pack_partition, _SCHEMA)


def _iter_pools(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's batches into pools, starting a new pool once the current one exceeds `max_bytes`."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) > max_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _build_piece_batch(
    pool: pa.RecordBatch, placements: dict[str, np.ndarray]
) -> pa.RecordBatch:
    chunks = pool.take(placements.pop("row"))
    chunk_offsets = placements.pop("skip")
    lengths = placements.pop("length")
    ids = [
        np.frombuffer(raw, f"<u{len(raw) // num_tokens}")[offset : offset + length]
        .astype("<u4")
        .tobytes()
        for raw, num_tokens, offset, length in zip(
            chunks["ids"].to_pylist(),
            chunks["length"].to_pylist(),
            chunk_offsets,
            lengths,
        )
    ]
    starts = chunks["start"].to_numpy() + chunk_offsets
    doc_columns = {
        "doc_id": chunks["doc_id"],
        "doc_tokens": chunks["doc_tokens"],
        "start": starts,
    }
    return pa.record_batch(
        doc_columns
        | {"length": lengths, "ids": pa.array(ids, pa.binary())}
        | placements
    )


def plan_steps(
    lengths: Sequence[int], settings: PackingSettings
) -> Iterator[tuple[int, list[tuple[int, list[Piece]]]]]:
    """Pack chunks of the given lengths and yield each step's tier with its (device, sequence) assignments.

    All sequences and steps are full, except those holding the final tokens.
    """
    tiers = sorted(set(settings.tiers), reverse=True)
    pending = sorted((length, row, 0) for row, length in enumerate(lengths))
    for tier, next_tier in zip(tiers, [*tiers[1:], 0]):
        sequences_per_step = settings.devices * tiers[0] // tier
        sequences = _pack_tier(pending, tier, next_tier, sequences_per_step)
        sequences.sort(
            key=lambda pieces: (_count_tokens(pieces), attention_cost(pieces)),
            reverse=True,
        )
        for step in batched(sequences, sequences_per_step):
            yield tier, _deal(step, settings.devices)


def _pack_tier(
    pending: list[Piece], tier: int, next_tier: int, sequences_per_step: int
) -> list[list[Piece]]:
    """Remove and pack the pieces of the sorted `pending` list longer than `next_tier`, plus others to complete steps."""
    max_full_sequences = _count_tokens(pending) // tier
    sequences, gaps = [], []
    while pending and pending[-1][0] > next_tier:
        piece = pending.pop()
        best_fit = bisect_left(gaps, (piece[0],))
        gap, sequence_index = (
            gaps.pop(best_fit) if best_fit < len(gaps) else (tier, len(sequences))
        )
        if sequence_index == len(sequences):
            sequences.append([])
        sequences[sequence_index].append(piece)
        insort(gaps, (gap - piece[0], sequence_index))

    # If the shorter tiers cannot fill every gap, unpack the emptiest sequences and use their pieces to fill the rest.
    target_count = min(
        max_full_sequences,
        math.ceil(len(sequences) / sequences_per_step) * sequences_per_step,
    )
    sequences.sort(key=_count_tokens, reverse=True)
    pending += [piece for pieces in sequences[target_count:] for piece in pieces]
    pending.sort()
    sequences = sequences[:target_count] + [
        [] for _ in range(len(sequences), target_count)
    ]
    for allow_split in (False, True):
        for pieces in sequences:
            _fill_sequence(pieces, tier, pending, allow_split)
    if pending and (len(sequences) % sequences_per_step or pending[-1][0] > next_tier):
        sequences.append(pending.copy())
        pending.clear()
    return sequences


def _fill_sequence(
    pieces: list[Piece], capacity: int, pending: list[Piece], allow_split: bool
) -> None:
    """Greedily add the longest pending pieces that fit. If `allow_split`, split the shortest remaining one to fill the gap."""
    gap = capacity - _count_tokens(pieces)
    while num_fitting := bisect_right(pending, gap, key=itemgetter(0)):
        pieces.append(pending.pop(num_fitting - 1))
        gap -= pieces[-1][0]
    if allow_split and gap and pending:
        length, row, offset = pending.pop(0)
        pieces.append((gap, row, offset))
        insort(pending, (length - gap, row, offset + gap))


def _deal(
    sequences: Sequence[list[Piece]], num_devices: int
) -> list[tuple[int, list[Piece]]]:
    """Assign sequences to devices in rounds, giving the costliest of each round to the least-loaded device."""
    loads, assignments = [0] * num_devices, []
    for round_sequences in batched(sequences, num_devices):
        for device, pieces in zip(
            sorted(range(num_devices), key=loads.__getitem__), round_sequences
        ):
            loads[device] += attention_cost(pieces)
            assignments.append((device, pieces))
    return assignments


def _count_tokens(pieces: Sequence[Piece]) -> int:
    return sum(length for length, _, _ in pieces)


def attention_cost(pieces: Sequence[Piece]) -> int:
    """Return a sequence's attention cost (the sum of squared piece lengths), assuming no attention across pieces."""
    return sum(length * length for length, _, _ in pieces)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Build one row per sequence for a data loader, with `ids` padded to the tier length and the piece `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    pad_length = (F.col("tier") - F.col("tokens")).cast("int")
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    group_keys = ["sequence_id", "tier", "step_id", "device"]
    sequences_df = pieces.groupBy(*group_keys).agg(
        sorted_pieces, F.sum("length").alias("tokens")
    )
    return sequences_df.select(
        *group_keys,
        F.col("pieces.length").alias("lengths"),
        F.concat(ids, padding).alias("ids"),
    )
