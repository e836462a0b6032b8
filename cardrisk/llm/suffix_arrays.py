"""Task-local sparse suffix arrays that `suffix_dedup` builds, scans and merges.

A window is a substring of the match length. Its anchor (minimizer) is its 16-byte substring with the smallest hash, so
equal windows have their anchors at the same offset. Only suffixes that start at an anchor are indexed, about one in
eighteen (Grabowski and Raniszewski, 2015). Each stores the bytes of the windows that selected it. Suffixes can thus be
sharded by anchor, and each shard finds all of its matches exactly without reading the documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from cardrisk.llm.texts import concat_ranges

ANCHOR_BYTES = 16

# Columns of `Suffixes.places`. The context starts at byte AT of the text; windows start at its offsets FIRST to LAST.
DOC, VARIANT, AT, FIRST, LAST = range(5)

# Columns of a match table: `windows` consecutive windows from `start` also occur in a document with a smaller id,
# or, if `echo_of` is non-negative, equal the windows starting at that offset in the same text.
MATCH_COLUMNS = ("doc_id", "variant", "start", "windows", "echo_of")

_SEGMENT_WINDOWS = 60_000
_SUFFIX_BATCH_SIZE = 2048
_HASH_MULTIPLIERS = (
    np.uint32(0x9E3779B1),
    np.uint32(0x85EBCA77),
    np.uint32(0xC2B2AE3D),
    np.uint32(0x27D4EB2F),
)


def digests(rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte row. The row length must be a multiple of 8.

    The hash is used for sorting and routing, never as proof of equality.
    """
    words = np.ascontiguousarray(rows).view("<u8")
    mixed = (words ^ words >> 29) @ np.cumprod(
        np.full(words.shape[1], 0x9E3779B97F4A7C15, np.uint64)
    )
    return (mixed ^ mixed >> 32) * np.uint64(0xD6E8FEB86659FD93)


def group_equal_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that makes equal byte rows adjacent, and the start index of each group within it."""
    words = rows.view("<u8")
    index_bits = np.uint64(len(rows).bit_length())
    keys = np.sort(
        digests(rows) >> index_bits << index_bits
        | np.arange(len(rows), dtype=np.uint64)
    )
    order = (keys - (keys >> index_bits << index_bits)).astype(np.intp)
    equals_previous = keys[1:] >> index_bits == keys[:-1] >> index_bits
    if not np.array_equal(
        words.take(order[1:][equals_previous], axis=0),
        words.take(order[:-1][equals_previous], axis=0),
    ):
        order = np.lexsort(words.T)
        equals_previous = (words[order[1:]] == words[order[:-1]]).all(axis=1)
    return order, np.flatnonzero(np.concatenate([[len(rows) > 0], ~equals_previous]))


def compress_table(table: np.ndarray) -> bytes:
    """Compress a position or match table, after delta-encoding the document ids and byte-shuffling all values."""
    encoded = table.astype("<i8", order="C")
    encoded[:, DOC] = np.diff(encoded[:, DOC], prepend=0)
    return zstandard.compress(encoded.view(np.uint8).T.tobytes(), 1)


def decompress_table(data: bytes) -> np.ndarray:
    """Decompress a table produced by `compress_table`."""
    table = (
        np.frombuffer(zstandard.decompress(data), np.uint8)
        .reshape(8 * len(MATCH_COLUMNS), -1)
        .T.copy()
        .view("<i8")
    )
    table[:, DOC] = np.cumsum(table[:, DOC])
    return table


def _min_per_group(values: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    return np.repeat(
        np.minimum.reduceat(values, group_starts),
        np.diff(group_starts, append=len(values)),
    )


def _build_matches(
    places: np.ndarray,
    first: np.ndarray,
    window_counts: np.ndarray,
    source_offsets: np.ndarray | int = -1,
) -> np.ndarray:
    columns = (
        places[:, DOC],
        places[:, VARIANT],
        places[:, AT] + first,
        window_counts,
        source_offsets,
    )
    return np.column_stack(np.broadcast_arrays(*columns))


@dataclass(frozen=True)
class Suffixes:
    """Positions and context bytes of anchored suffixes. Context bytes outside a suffix's windows are zero."""

    places: np.ndarray
    contexts: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def take(self, rows: np.ndarray) -> "Suffixes":
        """Return the suffixes at the given row indices."""
        return Suffixes(
            self.places.take(rows, axis=0), self.contexts.take(rows, axis=0)
        )

    @classmethod
    def joined(cls, parts: Sequence["Suffixes"]) -> "Suffixes":
        """Concatenate one or more suffix collections."""
        return cls(
            np.concatenate([p.places for p in parts]),
            np.concatenate([p.contexts for p in parts]),
        )

    def combine(self) -> tuple[np.ndarray, np.ndarray]:
        """Find suffixes with identical windows, and return the indices of all but the first, with a match for each.

        This is a map-side combine, so a passage shared by many documents is shuffled once instead of once per document.
        """
        window_range = (
            self.places[:, [FIRST, LAST]].astype(np.int32, order="C").view(np.uint8)
        )
        order, group_starts = group_equal_rows(np.hstack([self.contexts, window_range]))
        places = self.places.take(order, axis=0)
        is_later_doc = places[:, DOC] > _min_per_group(places[:, DOC], group_starts)
        first_rows = _min_per_group(
            np.where(is_later_doc, len(self), order), group_starts
        )
        is_self_match = (
            ~is_later_doc
            & (order != first_rows)
            & (places[:, VARIANT] == self.places[first_rows, VARIANT])
        )
        source_offsets = np.where(
            is_self_match, self.places[first_rows, AT] + places[:, FIRST], -1
        )
        matches = _build_matches(
            places,
            places[:, FIRST],
            places[:, LAST] - places[:, FIRST] + 1,
            source_offsets,
        )
        return (
            order[is_later_doc | is_self_match],
            matches[is_later_doc | is_self_match],
        )


@dataclass(frozen=True)
class WindowGeometry:
    """Window and context dimensions derived from the match `length`."""

    length: int

    def __post_init__(self):
        if not ANCHOR_BYTES <= self.length <= 256:
            raise ValueError(
                f"the match length must lie between {ANCHOR_BYTES} and 256 bytes"
            )

    @property
    def reach(self) -> int:
        """Maximum distance from a window's start to its anchor, which is also the anchor's offset in a context."""
        return self.length - ANCHOR_BYTES

    @property
    def width(self) -> int:
        """Context size in bytes, rounded up to whole 64-bit words."""
        return -(-(self.reach + self.length) // 8) * 8

    @property
    def suffixes_per_byte(self) -> float:
        """Expected anchor density."""
        return 2 / (self.reach + 2)

    def covered(self, places: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in each context that are covered by one of its windows."""
        offsets = np.arange(self.width) - np.arange(self.reach + 1)[:, None]
        return (offsets >= 0).take(places[:, FIRST], axis=0) & (
            offsets < self.length
        ).take(places[:, LAST], axis=0)

    def anchors(self, suffixes: Suffixes) -> np.ndarray:
        """Return the leading bytes of each suffix, which serve as its sort and shard key."""
        return np.ascontiguousarray(suffixes.contexts[:, self.reach : self.length])

    def sample(
        self, data: np.ndarray, offsets: np.ndarray, doc_keys: np.ndarray
    ) -> Iterator[Suffixes]:
        """Yield the anchored suffixes of concatenated texts by segment. `doc_keys` has each text's DOC and VARIANT."""
        padded = np.pad(data, (self.reach, self.width))
        num_windows = len(data) - self.length + 1
        tail_lengths = np.minimum(np.diff(offsets), self.length - 1)
        boundary_windows = concat_ranges(offsets[1:] - tail_lengths, tail_lengths)
        for start in range(0, num_windows, _SEGMENT_WINDOWS):
            end = min(num_windows, start + _SEGMENT_WINDOWS)
            anchor_pos = self._anchor_of_each(data[start : end + self.length - 1])
            anchor_pos[
                boundary_windows[
                    slice(*np.searchsorted(boundary_windows, [start, end]))
                ]
                - start
            ] = -1
            run_bounds = np.concatenate(
                [
                    [0],
                    np.flatnonzero(anchor_pos[1:] != anchor_pos[:-1]) + 1,
                    [end - start],
                ]
            )
            is_valid = anchor_pos[run_bounds[:-1]] >= 0
            first = start + run_bounds[:-1][is_valid]
            last = start + run_bounds[1:][is_valid] - 1
            context_pos = (
                anchor_pos[first - start].astype(np.int64) + start - self.reach
            )
            text_idx = np.searchsorted(offsets, first, "right") - 1
            places = np.column_stack(
                [
                    doc_keys[text_idx],
                    context_pos - offsets[text_idx],
                    first - context_pos,
                    last - context_pos,
                ]
            )
            yield Suffixes(
                places,
                sliding_window_view(padded, self.width)[context_pos + self.reach]
                * self.covered(places),
            )

    def _anchor_of_each(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor position, using a sliding minimum over packed (hash, position) values."""
        hashes = (
            np.ndarray(len(data) - 3, "<u4", data, strides=1) * _HASH_MULTIPLIERS[0]
        )
        hashes ^= hashes >> 15
        hashes = hashes[:-4] * _HASH_MULTIPLIERS[1] + hashes[4:]
        hashes = (hashes[:-8] * _HASH_MULTIPLIERS[2] + hashes[8:]) * _HASH_MULTIPLIERS[
            3
        ]
        minima = hashes & np.uint32(0xFFFF0000) | np.arange(
            len(hashes), dtype=np.uint32
        )
        span = 1
        while step := min(span, self.reach + 1 - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return (minima & 0xFFFF).view(np.int32)

    def one_per_window(self, suffixes: Suffixes) -> Suffixes:
        """Explode each suffix into one row per window, with only that window as its context."""
        first = suffixes.places[:, FIRST]
        counts = suffixes.places[:, LAST] - suffixes.places[:, FIRST] + 1
        exploded = suffixes.take(np.repeat(np.arange(len(suffixes)), counts))
        exploded.places[:, FIRST] = exploded.places[:, LAST] = concat_ranges(
            first, counts
        )
        return Suffixes(
            exploded.places, exploded.contexts * self.covered(exploded.places)
        )

    def repeats(self, suffixes: Suffixes, is_new: np.ndarray) -> np.ndarray:
        """Return matches for windows of new suffixes that also occur in `suffixes` under a smaller document id."""
        places = suffixes.places
        padded_length = -(-self.length // 8) * 8
        counts = places[:, LAST] - places[:, FIRST] + 1
        suffix_idx = np.repeat(np.arange(len(places)), counts)
        offsets = concat_ranges(places[:, FIRST], counts)
        windows = sliding_window_view(
            np.pad(suffixes.contexts.ravel(), (0, 8)), padded_length
        )[suffix_idx * self.width + offsets]
        windows[:, self.length :] = 0
        order, group_starts = group_equal_rows(windows)
        doc_ids = places[suffix_idx[order], DOC]
        hits = np.sort(
            order[
                (doc_ids > _min_per_group(doc_ids, group_starts))
                & is_new[suffix_idx[order]]
            ]
        )
        run_starts = np.flatnonzero(np.diff(hits + suffix_idx[hits], prepend=-2) != 1)
        return _build_matches(
            places[suffix_idx[hits[run_starts]]],
            offsets[hits[run_starts]],
            np.diff(run_starts, append=len(hits)),
        )

    def to_bytes(self, suffixes: Suffixes) -> tuple[bytes, bytes]:
        """Serialize suffixes as compressed positions and compressed covered context bytes."""
        return compress_table(suffixes.places), zstandard.compress(
            suffixes.contexts[self.covered(suffixes.places)], 3
        )

    def from_bytes(self, places: bytes, text: bytes) -> Suffixes:
        """Deserialize suffixes produced by `to_bytes`."""
        positions = decompress_table(places)
        contexts = np.zeros((len(positions), self.width), np.uint8)
        contexts[self.covered(positions)] = np.frombuffer(
            zstandard.decompress(text), np.uint8
        )
        return Suffixes(positions, contexts)


@dataclass(frozen=True)
class SuffixArray:
    """Row indices into a shard's suffixes, sorted by anchor, with those anchors as keys."""

    rows: np.ndarray
    keys: np.ndarray

    @classmethod
    def sort(cls, rows: np.ndarray, all_keys: np.ndarray) -> "SuffixArray":
        """Build a suffix array over the given rows."""
        rows = rows[np.argsort(all_keys[rows], kind="stable")]
        return cls(rows, all_keys[rows])

    def merge(self, other: "SuffixArray") -> "SuffixArray":
        """Merge two suffix arrays. A stable sort merges two sorted runs in linear time."""
        keys = np.concatenate([self.keys, other.keys])
        order = np.argsort(keys, kind="stable")
        return SuffixArray(np.concatenate([self.rows, other.rows])[order], keys[order])

    def scan(self, older: "SuffixArray") -> np.ndarray:
        """Return the rows from both arrays whose key also occurs in the other array."""
        if not len(older.keys):
            return older.rows
        starts = np.searchsorted(older.keys, self.keys)
        has_match = older.keys.take(starts, mode="clip") == self.keys
        starts = starts[has_match][np.diff(starts[has_match], prepend=-1) > 0]
        ends = np.searchsorted(older.keys, older.keys[starts], "right")
        return np.concatenate(
            [self.rows[has_match], older.rows[concat_ranges(starts, ends - starts)]]
        )

    def scan_itself(self) -> np.ndarray:
        """Return the rows that share a key with an adjacent row."""
        pair_starts = np.flatnonzero(self.keys[1:] == self.keys[:-1])
        return self.rows[np.concatenate([pair_starts, pair_starts + 1])]


class SuffixArrayLevels:
    """One shard's leveled suffix arrays (Bentley and Saxe, 1980). Level n, if present, holds 2 ** n batches."""

    def __init__(self, geometry: WindowGeometry, suffixes: Suffixes):
        self._windows, self._suffixes = geometry, suffixes
        anchors = geometry.anchors(suffixes)
        self._keys = anchors.view(f"S{ANCHOR_BYTES}").ravel()
        self._digests = digests(anchors)
        self.levels: dict[int, SuffixArray] = {}

    def restore(self, level: int, rows: np.ndarray) -> None:
        """Restore a persisted level."""
        self.levels[level] = SuffixArray.sort(rows, self._keys)

    def add(self, rows: np.ndarray) -> list[np.ndarray]:
        """Index a batch and return its matches. It is scanned against all levels, then equal-sized levels merge."""
        batch = SuffixArray.sort(rows, self._keys)
        level = 0
        is_new, is_candidate = np.zeros((2, len(self._keys)), bool)
        is_new[rows] = True
        is_candidate[
            np.concatenate(
                [batch.scan_itself(), *map(batch.scan, self.levels.values())]
            )
        ] = True
        matches = [
            self._windows.repeats(self._suffixes.take(chunk), is_new[chunk])
            for chunk in self._in_parts(is_candidate)
        ]
        while level in self.levels:
            batch = self.levels.pop(level).merge(batch)
            level = level + 1
        self.levels[level] = batch
        return matches

    def _in_parts(self, mask: np.ndarray) -> list[np.ndarray]:
        """Split the rows selected by `mask` into small chunks, keeping rows with the same anchor together."""
        rows = np.flatnonzero(mask)
        rows = rows[np.argsort(self._digests[rows])]
        split_points = np.searchsorted(
            self._digests[rows], self._digests[rows[::_SUFFIX_BATCH_SIZE]]
        )
        return np.split(rows, np.unique(split_points))[1:]
