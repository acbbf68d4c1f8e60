"""Token ids of whole texts with the ``tokenizers`` library, which sees each distinct part of a word once.

The vocabulary brings texts to lower case and cuts them at white space, and
between letters, digits and other signs. Nothing that it does reaches across
such a cut, so equal parts have equal ids wherever they stand. Parts made of
plain letters, digits and signs go straight to the vocabulary's merges; words
with anything else in them go through the library whole.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from metricgate.llm.bpe import byte_letters, join_runs
from metricgate.llm.words import split_words

# Bytes of text to encode at a time: equal words are found within these.
CHUNK_BYTES = 1 << 24

_OTHER, _LETTER, _SIGN, _DIGIT = range(4)
# The kind of each ASCII byte; white space and control characters are none of them.
_KINDS = np.array([_OTHER if not chr(b).isprintable() or b == 32 or b > 126 else
                   _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _SIGN for b in range(256)], np.int8)
_APOSTROPHE, _LATIN = ord("'"), 0xC3


def _plain_letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes with their ASCII and Latin-1 letters in lower case, and the kind of each byte."""
    kinds, data = _KINDS[data], data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    # The Latin-1 letters are 0xC3 and one more byte; 0x97 and 0xB7 are the signs for times and divided by.
    first = np.flatnonzero(data[:-1] == _LATIN)
    second = data[first + 1]
    letter = (second != 0x97) & (second != 0xB7)
    first, second = first[letter], second[letter]
    data[first + 1] = np.where(second < 0x9F, second + 32, second)
    kinds[first] = kinds[first + 1] = _LETTER
    return data, kinds


class TextEncoder:
    """Encodes texts with the vocabulary in ``tokenizer_file``, as the library does without adding special tokens."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._letters = {b: ord(letter) for b, letter in byte_letters().items() if b != ord("\n")}

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian unsigned 32-bit numbers end to end; a null text has none."""
        words, starts = split_words(texts)
        if not len(words):
            return pa.array([b""] * len(texts), pa.large_binary())
        coded = words.dictionary_encode()
        parts, first = self._parts(coded.dictionary)
        distinct = parts.dictionary_encode()
        ids = join_runs(self._encode_parts(distinct.dictionary), distinct.indices, first)
        return join_runs(ids, coded.indices, starts)

    @staticmethod
    def _parts(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words cut into parts, with the place of each word's first part; words out of the ordinary stay whole."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(words) + 1, words.offset * 8)
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
        starts = offsets - offsets[0]
        lower, kinds = _plain_letters(data)
        # An apostrophe can belong to the letters after it, and "<|" can begin a special token.
        odd = np.zeros(len(data), bool)
        odd[:-1] = (data[:-1] == _APOSTROPHE) & (kinds[1:] == _LETTER) | (data[:-1] == ord("<")) & (data[1:] == ord("|"))
        odd[starts[1:] - 1] = False
        whole = np.repeat(np.logical_or.reduceat(odd | (kinds == _OTHER), starts[:-1]), np.diff(starts))
        cut = np.ones(len(data), bool)
        cut[1:] = ((kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)) & ~whole[1:]
        cut[starts[:-1]] = True
        at = np.append(np.flatnonzero(cut), len(data))
        parts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(np.where(whole, data, lower)))
        return parts, np.searchsorted(at, starts)

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        """The ids of each distinct part."""
        # What stands in no ordinary part: control characters, letters beyond Latin-1, and the cases kept whole.
        whole = np.asarray(pc.match_substring_regex(parts, r"[^!-~À-ÖØ-öø-ÿ]|'[A-Za-zÀ-ÖØ-öø-ÿ]|<\|"))
        plain = "\n".join(parts.filter(pa.array(~whole)).to_pylist()).encode().decode("latin-1").translate(self._letters)
        merge, found = self.tokenizer.model.tokenize, np.empty(len(parts), object)
        found[~whole] = _objects([[token.id for token in merge(part)] for part in plain.split("\n") if part])
        found[whole] = _objects([e.ids for e in self.tokenizer.encode_batch_fast(
            parts.filter(pa.array(whole)).to_pylist(), add_special_tokens=False)])
        ends = np.cumsum([0, *map(len, found)]) * 4
        ids = np.fromiter(chain.from_iterable(found), "<u4", ends[-1] // 4)
        return pa.Array.from_buffers(pa.large_binary(), len(parts), [None, pa.py_buffer(ends), pa.py_buffer(ids)])


def _objects(lists: list[list[int]]) -> np.ndarray:
    """A one-dimensional array of lists."""
    out = np.empty(len(lists), object)
    out[:] = lists
    return out
