"""Helpers for document text, as Spark columns and as byte arrays inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.frames import unique_column_name
from cardrisk.operators.joins import join_lookup_table
from cardrisk.runtime import clone_session, rebind_to_session

# The most frequent function words in English, German, French and Spanish, one line per language.
_FUNCTION_WORDS = """
    a an and are as at be by can for from had has have in is it of on or that the there this to was were will with
    als auf das dem den der des die ein eine für im in ist mit nicht sich sind und von war wird zu
    au avec ce dans de des du en est et il la le les par pas pour que qui sont sur un une
    al con de del el en es la las lo los no para por que se son su un una y
"""
COMMON_WORDS = tuple(sorted(set(_FUNCTION_WORDS.split())))


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Tokenize a text into lowercase runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)


def document_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(sanitize_text()).alias("digest"))


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose `document_key` is not in the single-column DataFrame `excluded_keys`."""
    key_col = unique_column_name(docs, "identity")
    return join_lookup_table(
        docs.withColumn(key_col, document_key()),
        excluded_keys.toDF(key_col),
        [key_col],
        "left_anti",
    ).drop(key_col)


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Rebind `docs` to a session that caps the Arrow batches sent to Python at a few megabytes.

    Spark's default batch size suits narrow rows. For text it reaches tens of megabytes, with several off-heap copies.
    """
    return rebind_to_session(
        docs,
        clone_session(
            docs.sparkSession,
            {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**22)},
        ),
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch into row slices of about `target_bytes` each, to bound the memory needed to process a slice."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, with the total length as the last offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
