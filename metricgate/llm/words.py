"""Words of texts as NumPy arrays of 64-bit hashes, for whole Arrow batches at a time.

A word is a run of characters other than the six ASCII spaces (U+0020 and
U+0009 to U+000D). A batch becomes one flat array of word hashes and the
position at which each text starts in it, so later steps are array operations
over the whole batch and cost no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0x9E3779B97F4A7C15)
_TURN = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in one flat array, and ``starts`` with one entry per text plus the end.

    A null text has no words. ``lower`` turns A-Z into a-z and nothing else.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return pa.array([], pa.large_string()), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    edges = offsets - offsets[0]
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64)
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # Words also begin and end at the edges of their text.
    at = edges[:-1][edges[:-1] < len(data)]
    first[at] = inside[at]
    at = edges[1:][edges[1:] > 0] - 1
    last[at] = inside[at]
    begins = np.flatnonzero(first)
    # Cut the bytes at every begin and end of a word, then take every other piece.
    cuts = np.empty(2 * len(begins) + 1, np.int64)
    cuts[0:-1:2], cuts[1::2], cuts[-1] = begins, np.flatnonzero(last) + 1, len(data)
    pieces = pa.LargeStringArray.from_buffers(
        2 * len(begins), pa.py_buffer(cuts), pa.py_buffer(_LOWER[data] if lower else data))
    return pieces.take(pa.array(np.arange(0, 2 * len(begins), 2))), np.searchsorted(begins, edges)


def text_chunks(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, to bound memory; a longer text is a slice alone."""
    filled = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = filled[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(filled, before + size, side="right")))
        yield batch.slice(start, end - start)
        start = end


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def hash_words(words: pa.Array, change: Callable[[pa.Array], pa.Array] | None = None) -> np.ndarray:
    """A 64-bit hash of each word; every distinct word of the batch is changed and hashed once."""
    if not len(words):
        return np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    distinct = hash_strings(change(coded.dictionary) if change else coded.dictionary)
    return distinct[np.asarray(coded.indices)]


def text_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all ``texts`` and the start of each text among them."""
    words, starts = split_words(texts, lower)
    return hash_words(words), starts


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    values = (values ^ (values >> np.uint64(32))) * _TURN
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def combine(left: np.ndarray, right: np.ndarray, salt: int = 0) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    return mix(left * _MIX + np.uint64(salt) + (right ^ (right >> np.uint64(31))) * _TURN)


def shingles(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the start of each text among them.

    A text with fewer words, but at least one, is a single shingle of all its words.
    """
    lengths = np.diff(starts)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    out_starts = np.concatenate([[0], np.cumsum(counts)])
    if not len(hashes):
        return np.zeros(0, np.uint64), out_starts
    first = np.repeat(starts[:-1] - out_starts[:-1], counts) + np.arange(out_starts[-1])
    left = np.repeat(starts[1:], counts) - first
    out = mix(hashes[first])
    for step in range(1, size):
        inside = left > step
        at = np.minimum(first + step, len(hashes) - 1)
        out = np.where(inside, combine(out, hashes[at], step), out)
    return out, out_starts


def owners(starts: np.ndarray) -> np.ndarray:
    """For every element, the index of the text it belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))
