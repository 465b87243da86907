"""Texts as bytes, their words, and running array code over a column of them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwarden.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    mix64,
    segment_sums,
    unpack_binary,
)

# Array code takes some dozen bytes of memory per byte of text, so it sees this much at a time.
CHUNK_BYTES = 1 << 19


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# What words are made of. Every character beyond ASCII belongs to both classes.
NOT_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words(NamedTuple):
    """The words of several texts, with A-Z in lower case."""

    letters: np.ndarray  # the bytes of all words, with nothing between them
    edges: np.ndarray  # the offsets of the words in ``letters``
    offsets: np.ndarray  # the offsets of the texts among the words

    def strings(self) -> pa.BinaryArray:
        """Every word."""
        return pack_binary(self.letters, self.edges)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, made from eight bytes at a time."""
        lengths = np.diff(self.edges)
        padded = np.concatenate([self.letters, np.zeros(8, np.uint8)])
        eight_from = np.ndarray(len(self.letters) + 1, "<u8", padded, strides=(1,))
        parts = (lengths + 7) // 8
        within = 8 * concat_ranges(np.zeros_like(parts), parts)
        left = (np.repeat(lengths, parts) - within).astype(np.uint64)
        values = eight_from[np.repeat(self.edges[:-1], parts) + within]
        values <<= 64 - 8 * np.minimum(left, 8)
        return segment_sums(
            mix64(mix64(values) + left * GOLDEN_GAMMA),
            lengths_to_offsets(parts),
            np.uint64,
        )


def split_words(texts: pa.Array | pa.ChunkedArray, word_bytes: bytes) -> Words:
    """The maximal runs of a class of bytes in each text. A null text has none."""
    data, text_edges = unpack_binary(texts, np.uint8)
    lowered = data.tobytes().lower()
    inside = np.frombuffer(lowered.translate(word_bytes), bool)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[text_edges] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lasts = np.flatnonzero(inside & ~joined[1:])
    others = bytes(byte for byte in range(256) if not word_bytes[byte])
    letters = np.frombuffer(lowered.translate(None, others), np.uint8)
    return Words(
        letters,
        lengths_to_offsets(lasts + 1 - starts),
        np.searchsorted(starts, text_edges),
    )


def lookup_word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """The place of each word in a vocabulary, or -1."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy().astype(np.int64)


def iter_chunks(
    texts: pa.Array | pa.ChunkedArray,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = 1 << 16,
) -> Iterator[slice]:
    """Consecutive slices of a column within both limits; a longer text is a slice of its own."""
    edges = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(edges, edges[start] + max_bytes, side="right")) - 1
        )
        end = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def apply_in_chunks(
    function: Callable[..., pa.Array],
    returns: str,
    columns: Sequence[Column],
    **limits: int,
) -> Column:
    """A column that an array function computes, from ``chunks`` of the first column at a time."""

    def apply(*arrays: pa.Array) -> pa.Array:
        parts = iter_chunks(arrays[0], **limits)
        return pa.concat_arrays(
            [function(*(array[part] for array in arrays)) for part in parts]
        )

    # Only a function that is declared so is never evaluated a second time for a filter.
    return F.arrow_udf(apply, returns).asNondeterministic()(*columns)


def text_bytes() -> Column:
    """The ``text`` column as UTF-8 bytes, with null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def document_key() -> Column:
    """A string that tells documents apart and sorts as ``doc_id`` does, with null ids last.

    Rows that share an id but not a text are different documents, ordered by a hash of the text.
    """
    unsigned = F.col("doc_id").cast("long").bitwiseXOR(F.lit(-(1 << 63)))
    sortable = F.coalesce(F.lpad(F.hex(unsigned), 16, "0"), F.lit("Z"))
    return F.concat(sortable, F.hex(F.xxhash64("text")))


def row_struct() -> Column:
    """All columns as the struct ``row``, where no working column can clash with them."""
    return F.struct("*").alias("row")
