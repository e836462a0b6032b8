"""Remove substrings that already occur in earlier documents, using a leveled index of suffix arrays.

Documents are processed in batches, in id order. Each batch gets a suffix array, which is merge-scanned against the
existing levels for long matches and then becomes level 0. Two levels of equal size merge into the next, so n batches
produce at most log2(n) + 1 levels. The index is sharded by the suffixes' leading bytes: a single shuffle sends a
shard's suffixes from all batches to the task that holds that shard of every level.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardrisk.llm.suffix_arrays import (
    DOC,
    MATCH_COLUMNS,
    SuffixArrayLevels,
    Suffixes,
    WindowGeometry,
    digests,
    compress_table,
    decompress_table,
)
from cardrisk.llm.texts import concat_text_bytes, slice_by_bytes, concat_ranges
from cardrisk.runtime import stage_and_release_shuffle
from cardrisk.schemas import DataError
from cardrisk.sources import files

# Sentinel `level` values for rows that hold new suffixes or a match. Persisted levels are numbered from 0.
_NEW, _FOUND = -1, -2
_SUFFIX_FIELDS = {"level": pa.int32(), "places": pa.binary(), "text": pa.binary()}
_SHUFFLE_SCHEMA = pa.schema(
    {"shard": pa.int32(), **_SUFFIX_FIELDS, "found": pa.binary()}
)
_RESULT_SCHEMA = pa.schema(_SUFFIX_FIELDS | dict.fromkeys(MATCH_COLUMNS, pa.int64()))
_REMOVAL_SCHEMA = "struct<removed: array<struct<start: long, end: long>>, kept: binary>"

_CHUNK_BYTES = 2**21
_SUFFIXES_PER_ROW = 2**15
_MAX_HOT_ANCHORS = 50_000
_SAMPLES_PER_HOT_ANCHOR = 32


@dataclass(frozen=True)
class SuffixSettings:
    """Settings for substring deduplication. Batching and sharding do not affect the result.

    Attributes:
        min_bytes: Minimum length of a duplicate substring to remove, from 16 to 256.
        batches: Number of batches that the documents of one call are split into.
        shard_suffixes: Approximate number of suffixes in a task's memory, at about 150 bytes each. There is one suffix
            per 18 bytes of text. Beyond a few thousand shards the shuffle payloads become too small to compress
            well, so scale this with the square root of the corpus size.
    """

    min_bytes: int = 50
    batches: int = 8
    shard_suffixes: int = 400_000


def remove_duplicate_substrings(
    docs: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches never span documents and are computed on the original input, not on the
    text left after removal. Returns, for each row, `doc_id`, `n_bytes`, the maximal `removed` spans with `start` and
    exclusive `end`, and the `kept` bytes, which may contain a partial multi-byte character.

    Repeats within a single document are kept, as are texts shorter than `min_bytes`. Rows that share an id are not
    deduplicated against each other. A row with a null id cannot be ordered, so it is unchanged and affects no others.
    """
    texts, layout = _plan_sharding(docs, settings)
    return _remove_matches(
        texts,
        stage_and_release_shuffle(
            layout.scan(layout.deal_texts(texts)).select(*MATCH_COLUMNS)
        ),
        settings.min_bytes,
    )


@dataclass(frozen=True)
class SuffixIndex:
    """A leveled suffix index persisted under `path`, for incremental loads. Supports one writer at a time.

    A load writes only the levels it changed. It is committed once its state file exists, so a failed load leaves the
    index unchanged.
    """

    spark: SparkSession
    path: str
    settings: SuffixSettings = SuffixSettings(batches=1)

    def levels(self) -> dict[int, str]:
        """Return the directory of each active level."""
        return {
            int(level): f"{self.path}/{load_id}/level={level}"
            for level, load_id in self._state()["loads"].items()
        }

    def add(self, docs: DataFrame) -> DataFrame:
        """Index `docs` and return their `remove_duplicate_substrings` result over all documents added so far."""
        state, load_id = self._state(), f"load-{uuid.uuid4().hex}"
        if state["min_bytes"] != self.settings.min_bytes:
            raise DataError(
                f"the index at {self.path} is for strings of {state['min_bytes']} bytes"
            )
        texts, layout = _plan_sharding(
            docs, self.settings, state["suffixes"], state["hot"]
        )
        payloads = layout.deal_texts(texts)
        reader = self.spark.read.schema(from_arrow_schema(_RESULT_SCHEMA))
        for level, level_path in self.levels().items():
            if files.exists(self.spark, level_path):
                payloads = payloads.union(
                    layout.deal_level(reader.parquet(level_path), level)
                )
        layout.scan(payloads, list(self.levels()), store=True).write.partitionBy(
            "level"
        ).parquet(f"{self.path}/{load_id}")

        total_batches = state["batches"] + self.settings.batches
        num_changed_levels = (total_batches ^ state["batches"]).bit_length()
        levels = [
            level
            for level in range(total_batches.bit_length())
            if total_batches >> level & 1
        ]
        state |= {
            "batches": total_batches,
            "suffixes": layout.suffixes,
            "hot": layout.hot.tolist(),
        }
        state["loads"] = {
            level: load_id if level < num_changed_levels else state["loads"][str(level)]
            for level in levels
        }
        files.publish_text(
            self.spark,
            f"{self.path}/state-{total_batches:012d}.json",
            json.dumps(state),
        )
        matches = reader.parquet(f"{self.path}/{load_id}").filter(
            F.col("level") == _FOUND
        )
        return _remove_matches(texts, matches, self.settings.min_bytes)

    def _state(self) -> dict:
        if state_files := files.glob(self.spark, self.path, "state-*.json"):
            return json.loads(
                files.read_text(self.spark, f"{self.path}/{state_files[-1]}")
            )
        return {
            "min_bytes": self.settings.min_bytes,
            "batches": 0,
            "suffixes": 0,
            "hot": [],
            "loads": {},
        }


def _plan_sharding(
    docs: DataFrame,
    settings: SuffixSettings,
    num_indexed: int = 0,
    known_hot_anchors: Sequence[int] = (),
) -> tuple[DataFrame, "_Layout"]:
    """Return the texts as binary, with a `variant` that distinguishes rows sharing an id, and the shard layout."""
    geometry = WindowGeometry(settings.min_bytes)
    texts = docs.select(
        docs["doc_id"].cast("long"),
        F.coalesce(docs["text"].cast("binary"), F.lit(b"")).alias("text"),
    )
    num_suffixes = num_indexed + math.ceil(
        (texts.agg(F.sum(F.length("text"))).first()[0] or 0)
        * geometry.suffixes_per_byte
    )
    quantiles = [(batch + 1) / settings.batches for batch in range(settings.batches)]
    (last_ids,) = texts.agg(F.percentile_approx("doc_id", quantiles, 100)).first()
    (has_unique_ids,) = texts.agg(
        F.count("doc_id") == F.count_distinct("doc_id")
    ).first()
    texts = texts.withColumn(
        "variant", F.lit(0).cast("long") if has_unique_ids else F.xxhash64("text")
    )
    hot_anchors = np.array(
        sorted(
            {
                *known_hot_anchors,
                *_find_hot_anchors(texts, geometry, settings.shard_suffixes // 8),
            }
        ),
        np.uint64,
    )
    num_shards = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_suffixes / settings.shard_suffixes),
    )
    batch_bounds = (last_ids or [0] * settings.batches)[:-1]
    return texts, _Layout(
        geometry,
        num_suffixes,
        num_shards,
        settings.shard_suffixes * 2 // 3,
        hot_anchors,
        batch_bounds,
    )


def _sample(
    batches: Iterator[pa.RecordBatch], geometry: WindowGeometry
) -> Iterator[Suffixes]:
    for batch in batches:
        doc_keys = np.column_stack(
            [batch["doc_id"].to_numpy(), batch["variant"].to_numpy()]
        )
        for rows in slice_by_bytes(batch["text"], _CHUNK_BYTES):
            yield from geometry.sample(
                *concat_text_bytes(batch["text"][rows]), doc_keys[rows]
            )


def _find_hot_anchors(
    texts: DataFrame, geometry: WindowGeometry, threshold: int
) -> list[int]:
    """Return the hashes of anchors estimated by sampling to occur more than `threshold` times.

    They affect only the shard layout, not the result.
    """

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _sample(batches, geometry):
            keys = np.column_stack(
                [
                    digests(geometry.anchors(suffixes)).view(np.int64),
                    suffixes.places[:, DOC],
                ]
            )
            yield pa.record_batch({"anchor": np.unique(keys, axis=0)[:, 0]})

    fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / max(threshold, 1))
    counts = (
        texts.dropna()
        .sample(fraction, seed=0)
        .mapInArrow(hash_anchors, "anchor long")
        .groupBy("anchor")
        .count()
    )
    hot_anchors = (
        counts.filter(F.col("count") > fraction * threshold)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return [row.anchor % 2**64 for row in hot_anchors.collect()]


@dataclass(frozen=True)
class _Layout:
    """Assignment of suffixes to shards and batches. A task buffers `per_deal` suffixes before partitioning them.

    A hot anchor occurs in so many contexts that its suffixes would overload one shard. They are exploded into single
    windows and routed by the whole window, so duplicates are combined before the shuffle and the rest spread out.
    """

    windows: WindowGeometry
    suffixes: int
    shards: int
    per_deal: int
    hot: np.ndarray
    last_ids: Sequence[int]

    def deal_texts(self, texts: DataFrame) -> DataFrame:
        """Partition the suffixes of new texts into per-shard payloads."""

        def partition_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self._deal(_sample(batches, self.windows), _NEW)

        return texts.dropna().mapInArrow(
            partition_suffixes, from_arrow_schema(_SHUFFLE_SCHEMA)
        )

    def deal_level(self, level_df: DataFrame, level: int) -> DataFrame:
        """Repartition a persisted level into per-shard payloads. The shard count may have grown since its write."""

        def partition_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(batch["places"], batch["text"])
            )
            return self._deal(
                (
                    self.windows.from_bytes(places.as_py(), text.as_py())
                    for places, text in rows
                ),
                level,
            )

        return level_df.select("places", "text").mapInArrow(
            partition_suffixes, from_arrow_schema(_SHUFFLE_SCHEMA)
        )

    def _is_hot(self, suffixes: Suffixes) -> np.ndarray:
        anchor_hashes = digests(self.windows.anchors(suffixes))
        return np.searchsorted(self.hot, anchor_hashes, "right") > np.searchsorted(
            self.hot, anchor_hashes
        )

    def _deal(self, chunks: Iterator[Suffixes], level: int) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunks:
            if (is_hot := self._is_hot(chunk)).any():
                buffer.append(
                    self.windows.one_per_window(chunk.take(np.flatnonzero(is_hot)))
                )
                chunk = chunk.take(np.flatnonzero(~is_hot))
            buffer.append(chunk)
            if sum(map(len, buffer)) >= self.per_deal:
                yield self._parcels(buffer, level)
        if sum(map(len, buffer)):
            yield self._parcels(buffer, level)

    def _parcels(self, buffer: list[Suffixes], level: int) -> pa.RecordBatch:
        """Flush `buffer` into one payload per shard.

        Matches from the map-side combine go to the same shard as their suffix. A retried task may combine different
        suffixes, but each shard still receives every suffix exactly once, whichever attempt it reads.
        """
        suffixes = Suffixes.joined(buffer)
        buffer.clear()
        shard_keys = digests(self.windows.anchors(suffixes))
        is_hot = self._is_hot(suffixes)
        shard_keys[is_hot] = digests(suffixes.contexts[is_hot])
        shard_ids = ((shard_keys >> 32) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        duplicate_rows, matches = suffixes.combine()
        row_to_match = np.full(len(suffixes), -1)
        row_to_match[duplicate_rows] = np.arange(len(duplicate_rows))

        order = np.argsort(shard_ids, kind="stable")
        payloads = []
        for shard_rows in np.split(
            order, np.flatnonzero(np.diff(shard_ids[order])) + 1
        ):
            match_idx = row_to_match[shard_rows]
            places, text = self.windows.to_bytes(
                suffixes.take(shard_rows[match_idx < 0])
            )
            payloads.append(
                (
                    int(shard_ids[shard_rows[0]]),
                    level,
                    places,
                    text,
                    compress_table(matches[match_idx[match_idx >= 0]]),
                )
            )
        return pa.record_batch(list(map(list, zip(*payloads))), _SHUFFLE_SCHEMA)

    def scan(
        self,
        payloads: DataFrame,
        stored_levels: Sequence[int] = (),
        store: bool = False,
    ) -> DataFrame:
        """Add the batches to each shard's index. Return the matches, plus the changed levels if `store` is set."""

        def scan_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks, levels = [], []
            for batch in batches:
                yield _build_match_batch(
                    [decompress_table(matches.as_py()) for matches in batch["found"]]
                )
                chunks += map(
                    self.windows.from_bytes,
                    batch["places"].to_pylist(),
                    batch["text"].to_pylist(),
                )
                levels += batch["level"].to_pylist()
            if chunks:
                suffixes = Suffixes.joined(chunks)
                levels = np.repeat(levels, list(map(len, chunks)))
                chunks.clear()
                yield from self._grow_family(suffixes, levels, stored_levels, store)

        return payloads.repartitionById(self.shards, "shard").mapInArrow(
            scan_shard, from_arrow_schema(_RESULT_SCHEMA)
        )

    def _grow_family(
        self,
        suffixes: Suffixes,
        levels: np.ndarray,
        stored_levels: Sequence[int],
        store: bool,
    ) -> Iterator[pa.RecordBatch]:
        index = SuffixArrayLevels(self.windows, suffixes)
        for level in stored_levels:
            index.restore(level, np.flatnonzero(levels == level))
        restored = dict(index.levels)
        batch_ids = np.searchsorted(self.last_ids, suffixes.places[:, DOC])
        for batch_id in range(len(self.last_ids) + 1):
            if matches := index.add(
                np.flatnonzero((levels == _NEW) & (batch_ids == batch_id))
            ):
                yield _build_match_batch(matches)

        changed = {
            level: array.rows
            for level, array in index.levels.items()
            if array is not restored.get(level)
        }
        for level, rows in changed.items() if store else ():
            for start in range(0, len(rows), _SUFFIXES_PER_ROW):
                places, text = self.windows.to_bytes(
                    suffixes.take(rows[start : start + _SUFFIXES_PER_ROW])
                )
                yield pa.RecordBatch.from_pylist(
                    [{"level": level, "places": places, "text": text}], _RESULT_SCHEMA
                )


def _build_match_batch(tables: list[np.ndarray]) -> pa.RecordBatch:
    matches = np.concatenate(tables)
    nulls = pa.nulls(len(matches), pa.binary())
    return pa.record_batch(
        [np.full(len(matches), _FOUND, np.int32), nulls, nulls, *matches.T],
        _RESULT_SCHEMA,
    )


def _remove_matches(texts: DataFrame, matches: DataFrame, min_bytes: int) -> DataFrame:
    """Remove matched spans. A document has at most one match per window, and only matched texts are sent to Python."""

    def process_row(text: pa.BinaryScalar, doc_matches: pa.ListScalar) -> tuple | None:
        if not doc_matches.is_valid:
            return None
        return _remove_matches_from_text(
            text.as_py(),
            *(field.to_numpy() for field in doc_matches.values.flatten()),
            min_bytes,
        )

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans(texts: pa.Array, match_lists: pa.Array) -> pa.Array:
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        return pa.array(
            list(map(process_row, texts, match_lists)),
            pa.struct({"removed": spans_type, "kept": pa.binary()}),
        )

    join_keys = ["doc_id", "variant"]
    matches_by_doc = matches.groupBy(*join_keys).agg(
        F.collect_list(F.struct("start", "windows", "echo_of")).alias("findings")
    )
    removal = remove_spans(
        F.when(F.col("findings").isNotNull(), F.col("text")), "findings"
    )
    return (
        texts.join(matches_by_doc, join_keys, "left")
        .withColumn("cut", removal)
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            F.coalesce("cut.removed", F.array()).alias("removed"),
            F.coalesce("cut.kept", "text").alias("kept"),
        )
    )


def _remove_matches_from_text(
    text: bytes,
    starts: np.ndarray,
    counts: np.ndarray,
    source_offsets: np.ndarray,
    min_bytes: int,
) -> tuple[list[tuple[int, int]], bytes]:
    is_self_match = source_offsets >= 0
    is_duplicate_start = np.zeros(len(text), bool)
    is_duplicate_start[
        concat_ranges(starts[~is_self_match], counts[~is_self_match])
    ] = True
    is_duplicate_start[concat_ranges(starts[is_self_match], counts[is_self_match])] = (
        is_duplicate_start[
            concat_ranges(source_offsets[is_self_match], counts[is_self_match])
        ]
    )
    window_starts = np.flatnonzero(is_duplicate_start)
    span_starts = window_starts[
        np.diff(window_starts, prepend=-min_bytes - 1) > min_bytes
    ].tolist()
    span_ends = (
        window_starts[np.diff(window_starts, append=len(text) + 1) > min_bytes]
        + min_bytes
    ).tolist()
    return list(zip(span_starts, span_ends)), b"".join(
        text[start:end]
        for start, end in zip([0, *span_ends], [*span_starts, len(text)])
    )
