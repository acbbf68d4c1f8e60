"""Byte-pair encoding of whole texts, with the work on shared word beginnings done once.

The words that are new in a batch form a trie, which is walked depth first: in
sorted order, each word keeps the states of the beginning it shares with the
one before. The state of a beginning is the last token of its encoding. A token
can end a beginning if it follows the last token of what stands before it, that
is, if no merge across their border would have come first. There is always
exactly one such token, so the encoding of a word is read off backwards.

The vocabulary is a ``tokenizers`` JSON file of a BPE model with an end-of-word
suffix: texts are brought to NFC and lower case, white space only separates.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from metricgate.llm.words import split_words, text_chunks
from metricgate.sources.tables import table_path

# White space as Unicode defines it; str.split() also cuts at U+001C to U+001F.
_WHITE = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
# English endings, letters, single digits, and other signs, inside a piece without white space.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
# Words that a task and their parts that a worker process remembers; beyond that they start anew.
_REMEMBERED_PIECES = 600_000
_REMEMBERED_WORDS = 800_000
_NEVER = 1 << 60


def byte_letters() -> dict[int, str]:
    """The visible letter that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    rest = [b for b in range(256) if b not in set(own)]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TrieEncoder:
    """Encodes pieces of text with the vocabulary in ``tokenizer_file``."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        tokens = {i: t for t, i in chain(self.ids.items(), self.special.items())}
        self.spaced = pa.array([(tokens.get(i, "") + " ").encode() for i in range(max(tokens) + 1)], pa.large_binary())
        self.lengths = {i: len(t.removesuffix(self.end)) for t, i in self.ids.items()}
        self.ranks, self.made = {}, {}
        for rank, (left, right) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            pair = self.ids[left], self.ids[right]
            self.ranks[pair] = rank
            self.made.setdefault(self.ids[left + right], (*pair, rank))
        self._letters = {chr(b): letter for b, letter in byte_letters().items()}
        self._table = str.maketrans(self._letters)
        # Values that hold no other objects cost the garbage collector nothing.
        self.words: dict[str, bytes] = {}
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._follows: dict[tuple[int, int], bool] = {}
        self._cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def pieces(self, text: str) -> list[str]:
        """The parts of ``text`` between white space, with the special tokens it names as parts of their own."""
        if self._cut and self._cut.search(text):
            return [p for part in self._cut.split(text)
                    for p in ([part] if part in self.special else self._pieces(part))]
        return self._pieces(text)

    @staticmethod
    def _pieces(text: str) -> list[str]:
        return [p for p in _WHITE.split(text) if p] if _SEPARATORS.search(text) else text.split()

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """The token ids of each distinct piece, as little-endian unsigned 32-bit numbers."""
        parts = {}
        for piece in pieces:
            if piece.isascii():
                plain = piece.lower()
            elif piece in self.special:
                continue
            else:
                # Each capital sigma becomes the same small letter, at the end of a word too.
                plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            words = (plain,) if plain.isalpha() and plain.isascii() else _PARTS.findall(plain)
            parts[piece] = [w if w.isascii() and w.isprintable() else
                            w.encode().decode("latin-1").translate(self._table) for w in words]
        words = self.words
        if len(words) > _REMEMBERED_WORDS:
            words.clear()
        words.update(self.encode_words({w for p in parts.values() for w in p}.difference(words)))
        return {piece: words[p[0]] if len(p) == 1 else b"".join([words[w] for w in p])
                for piece, p in parts.items()} | {p: id_bytes([i]) for p, i in self.special.items()}

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The token ids of each word, given as byte letters."""
        out, last, before = {}, [-1], ""
        ids, follows, lengths, end = self.ids.get, self._follows.get, self.lengths, self.end
        for word in sorted(words):
            size = len(word)
            shared, most = 0, min(len(before), size) - 1
            while shared < most and before[shared] == word[shared]:
                shared += 1
            # ``last[n]`` is the last token of the first n letters; the end of a word is a letter of its own.
            del last[shared + 1:]
            whole = word + end
            for n in range(shared + 1, size + 1):
                stop = n if n < size else len(whole)
                for start in range(n - 1, -1, -1):
                    token = ids(whole[start:stop])
                    if token is not None:
                        if not start:
                            break
                        left = last[start]
                        holds = follows((left, token))
                        if holds or holds is None and self._follow(left, token):
                            break
                last.append(token)
            found = [token]
            while n := n - lengths[token]:
                found.append(token := last[n])
            out[word], before = id_bytes(found[::-1]), word
            del last[size:]
        return out

    def _follow(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay two tokens when their letters stand side by side."""
        if len(self._follows) > 1_000_000:
            self._follows.clear()
        known = self._follows[left, right] = self._border_holds(self._edge(left, 1), self._edge(right, 0))
        return known

    def _border_holds(self, left: list[tuple[int, int]], right: list[tuple[int, int]]) -> bool:
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            rank = self.ranks.get((a, b), _NEVER)
            # Of equal merges the one further left comes first.
            if rank < a_until and rank <= b_until:
                return False
            if a_until == b_until == _NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one side of ``token`` while it is built, and the rank of the merge that ends each."""
        edge = self._edges.get((token, side))
        if edge is None:
            edge, at, until = [], token, _NEVER
            while True:
                edge.append((at, until))
                if at not in self.made:
                    break
                until, at = self.made[at][2], self.made[at][side]
            edge = self._edges[token, side] = edge[::-1]
        return edge

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The names of each text's tokens, with a space between them; the vocabulary defines no other way back."""
        texts = join_runs(self.spaced, pa.array(ids), starts).to_pylist()
        return pa.array([t[:-1] for t in texts], pa.binary()).cast(pa.string())


@cache
def load_encoder(tokenizer_file: str) -> TrieEncoder:
    """One encoder for each worker process: the tasks it runs share the vocabulary and the words met before."""
    return TrieEncoder(tokenizer_file)


class WordMemory:
    """The token ids of the words that a task has met."""

    def __init__(self, tokenizer_file: str):
        self.encoder, self.known = load_encoder(tokenizer_file), {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as 32-bit numbers end to end; a null text has none.

        Python sees each distinct word of ``texts`` once; Arrow lays the words of a text side by side.
        """
        words, starts = split_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > _REMEMBERED_PIECES:
            self.known = {}
        known = self.known
        # A word can still hold white space beyond ASCII, or name a special token.
        pieces = {w: self.encoder.pieces(w) for w in distinct if w not in known}
        ids = self.encoder.encode_pieces(set(chain.from_iterable(pieces.values())))
        known.update((w, ids[p[0]] if len(p) == 1 else b"".join([ids[x] for x in p])) for w, p in pieces.items())
        return join_runs(pa.array([known[w] for w in distinct], pa.large_binary()), coded.indices, starts)


def join_runs(values: pa.Array, picks: pa.Array, starts: np.ndarray) -> pa.Array:
    """The ``values`` (large binary) at ``picks``, joined from each of ``starts`` to the next."""
    if not len(picks):
        return pa.array([b""] * (len(starts) - 1), pa.large_binary())
    taken = values.take(picks)
    _, ends, data = taken.buffers()
    ends = np.frombuffer(ends, np.int64, len(taken) + 1)[starts]
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(ends), data])


def id_bytes(ids: Sequence[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``documents`` plus ``ids``, the token ids of the whole text, and ``decoded``, the text they give back.

    One result row for every input row; a null text is encoded as an empty one. Columns that already
    have these names are replaced. Every executor reads ``tokenizer_file`` from its own disk.
    """
    kept = documents.drop("ids", "decoded")
    fields = StructType([*kept.schema, StructField("ids", ArrayType(IntegerType(), False)),
                         StructField("decoded", StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(tokenizer_file)
        for batch in batches:
            for part in text_chunks(batch):
                texts = memory.encode(part.column("text")).to_pylist()
                ids = np.frombuffer(b"".join(texts), "<i4")
                starts = np.cumsum([0, *(len(t) // 4 for t in texts)])
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, memory.encoder.decode(ids, starts)],
                                                 names=[*part.schema.names, "ids", "decoded"])

    return kept.mapInArrow(encode, fields)


def word_tokenizer() -> str:
    """The word-based vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The number of tokens of every document, with digests of its ids and of the text decoded from them."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    encoded = encode_documents(documents, tokenizer_file or word_tokenizer())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
