"""Tokenize documents into token ids using a saved tokenizer."""

import os
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cardrisk.llm.texts import (
    concat_text_bytes,
    slice_by_bytes,
    concat_ranges,
    sanitize_text,
)
from cardrisk.sources import files

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_CHUNK_BYTES = 2**22
_CACHE_BYTES = 2**26
_WORD_BATCH_SIZE = 2**12
# Some letters outside these ranges normalise to a letter plus a combining mark, which is grouped with the punctuation.
_PLAIN_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = " It's 12 o'clock,  said\tÉlise.\n\n(No) more\r\n? "
_PROBE_TEXT += " ".join(f"So{char} SO{char}." for char in string.punctuation)


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word.

    If a tokenizer ignores whitespace and case, and splits letters from punctuation, a text's ids are the concatenated
    ids of its words and their trailing punctuation. Each distinct piece is then encoded once and cached, which is
    several times faster. A probe text checks whether this holds; otherwise texts are encoded whole.
    """

    def __init__(self, definition: str):
        # Each task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        self._words, self._ids = pa.array([], pa.string()), self._encode([])
        self._by_word = np.array_equal(
            self._encode([_PROBE_TEXT]).values,
            self._encode_words(pa.array([_PROBE_TEXT]))[0],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without special tokens, and each text's end offset."""
        if self._by_word:
            return self._encode_words(texts)
        ids = self._encode(texts.to_pylist())
        return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        pieces = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        piece_ids = self._recall(pieces.dictionary).take(pieces.indices)
        ids = pa.ListArray.from_arrays(
            piece_ids.offsets.to_numpy()[::2], piece_ids.values
        ).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:]],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses.

        A full cache evicts its newest entries, because the words seen first tend to be the most frequent.
        """
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._words) // 2],
            )
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = (
            self._encode(misses[i : i + _WORD_BATCH_SIZE].to_pylist())
            for i in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _encode(self, texts: list[str]) -> pa.ListArray:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), self.id_type)
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings: its ASCII-lowercased letters and its trailing punctuation.

    A word whose remainder does not match `_PLAIN_LETTERS` is returned unchanged, followed by an empty string.
    """
    letters = pc.ascii_rtrim(words, string.punctuation)
    is_plain = pc.match_substring_regex(letters, _PLAIN_LETTERS)
    data, offsets = concat_text_bytes(
        pc.if_else(is_plain, pc.ascii_lower(words), words)
    )
    piece_offsets = np.repeat(offsets.astype(np.int32), 2)[:-1]
    piece_offsets[1::2] += pc.if_else(
        is_plain, pc.binary_length(letters), pc.binary_length(words)
    ).to_numpy()
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(piece_offsets), pa.py_buffer(data)
    )


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read the tokenizer JSON at `path`, defaulting to `DEFAULT_TOKENIZER` in the local `TOKENIZER_DIR` directory."""
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
    )
    return files.read_text(spark, path)


def tokenize_into_chunks(
    docs: DataFrame, definition: str, end_id: int, chunk_tokens: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into chunks of `chunk_tokens`; the last may be shorter.

    Returns `doc_id`, `doc_tokens`, `start`, `length` and `ids`. The ids are little-endian, and 16-bit if they all fit.
    """
    # Workers reuse broadcast values across tasks, so an encoder stored in one is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        for batch in batches:
            if "encoder" not in state:
                state["encoder"] = CachingEncoder(state["definition"])
            for rows in slice_by_bytes(batch["text"], _CHUNK_BYTES):
                yield _build_chunk_batch(
                    batch["doc_id"][rows],
                    *state["encoder"].encode(batch["text"][rows]),
                    end_id,
                    chunk_tokens,
                )

    texts = docs.select(docs["doc_id"].cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, doc_tokens long, start long, length long, ids binary",
    )


def _build_chunk_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    end_offsets: np.ndarray,
    end_id: int,
    chunk_tokens: int,
) -> pa.RecordBatch:
    ids = np.insert(
        ids.astype(np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False),
        end_offsets,
        end_id,
    )
    token_counts = np.diff(end_offsets.astype(np.int64), prepend=0) + 1
    chunk_counts = -(-token_counts // chunk_tokens)
    doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * chunk_tokens
    lengths = np.minimum(token_counts[doc_indices] - starts, chunk_tokens)
    offsets = np.cumsum(np.concatenate([[0], lengths * ids.itemsize]), dtype=np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(doc_indices), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "doc_tokens": token_counts[doc_indices],
        "start": starts,
        "length": lengths,
    }
    return pa.record_batch(columns | {"ids": chunks})
