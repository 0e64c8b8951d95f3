"""Helpers for Arrow functions that work on text column by column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

# Bytes of text handled at once.  It bounds the temporary arrays of a task;
# a single longer text is still handled whole.
SLICE_BYTES = 1 << 20


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets of the texts in them.

    A null text counts as empty.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts or byte strings in order, in pieces of about ``limit`` bytes."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(values):
        before = upto[start - 1] if start else 0
        end = min(max(int(np.searchsorted(upto, before + limit, side="right")), start + 1), len(values))
        yield values.slice(start, end - start)
        start = end


def binary_array(values: list[bytes | None]) -> pa.Array:
    return pa.array(values, type=pa.binary())


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_starts(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = _IS_SPACE) -> np.ndarray:
    """Whether a word begins at each byte; a word is a run inside one text without the bytes of ``gap``, by default ASCII white space."""
    word = ~gap[data]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    begin = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[begin] = word[begin]
    return starts


# A word's hash is a polynomial over random numbers for its bytes; the tables
# fold A-Z to a-z.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_OF_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_OF_BYTE[65:91] = _OF_BYTE[97:123]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word without regard to ASCII case, and the n + 1 offsets of the texts in them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts = word_starts(data, offsets, gap)
    powers = np.cumprod(np.full(len(data), _BASE))
    terms = np.where(gap[data], np.uint64(0), _OF_BYTE[data]) * powers
    at = np.flatnonzero(starts)
    sums = np.add.reduceat(terms, at) if len(at) else np.zeros(0, np.uint64)
    back = np.cumprod(np.full(len(data), _BASE_INVERSE))[at]
    return mixed(sums * back), np.concatenate([[0], np.cumsum(starts)])[offsets]


def word_counter():
    """A column function: the number of words of a text, 0 for null."""
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for texts in slices(batch):
                data, offsets = utf8(texts)
                upto = np.concatenate([[0], np.cumsum(word_starts(data, offsets))])
                out.append(np.diff(upto[offsets]))
            yield pa.array(np.concatenate(out) if out else np.zeros(0, np.int64), pa.int64())

    return count
