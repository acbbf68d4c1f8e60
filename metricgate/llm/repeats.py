"""Removal of long passages that repeat across or within documents, by recompression.

Every text is parsed into ever longer symbols: first runs of one word, then, in
each round, pairs of neighbours, where a hash of each symbol decides whether it
can begin or end a pair. A symbol's name is a hash of what it stands for, so all
executors name alike without a dictionary. How a stretch is parsed depends on
the stretch and a few words around it only, so equal passages hold equal
symbols inside. Each window of words is represented by the highest symbol that
the window alone determines; windows whose symbols occur once can't repeat and
are put aside. The others are compared as a whole, and only the first stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from metricgate.llm.words import combine, hash_words, mix, split_words, text_chunks
from metricgate.sources.tables import table_path

WINDOW_WORDS = 20
ROUNDS = 3
# Shared symbols are told to all tasks as a bitmap of this fixed size (32 MB). Where two symbols
# meet on one bit, a few more windows are compared.
BITMAP_BITS = 28
_NONE = np.uint64(2**64 - 1)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on; the last ones reach past the end and mean nothing."""
    out, length = mix(hashes), 1
    while length < size:
        step = min(length, size - length)
        out = combine(out, np.concatenate([out[step:], np.zeros(min(step, len(out)), np.uint64)])[:len(out)], step)
        length += step
    return out


def window_symbols(hashes: np.ndarray, starts: np.ndarray, size: int = WINDOW_WORDS,
                   rounds: int = ROUNDS) -> np.ndarray:
    """The name of the symbol that represents the window of ``size`` words from each word on.

    ``low`` and ``high`` bound the words that a symbol depends on. Where a symbol depends on the edge
    of its text they reach beyond it, and no window holds it.
    """
    count = len(hashes)
    best = np.full(count, _NONE)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))

    def offer(names: np.ndarray, low: np.ndarray, high: np.ndarray, level: int) -> None:
        # Higher symbols come first, then smaller hashes.
        rank = (np.uint64(rounds - level) << np.uint64(60)) | (mix(names) >> np.uint64(4))
        for back in range(size):
            fits = (high - low <= size - back) & (low >= back)
            if not fits.any():
                break
            np.minimum.at(best, low[fits] - back, rank[fits])

    # Runs of one word become one symbol; where a run ends shows in the words beside it.
    begins = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[:count])
    ends = np.concatenate([begins[1:], [count]]) if count else begins
    names = combine(hashes[begins], (ends - begins).astype(np.uint64))
    text, low, high = text[begins], begins - 1, ends + 1
    for level in range(1, rounds + 1):
        opens = (mix(names + np.uint64(level)) >> np.uint64(63)) == 0
        beside = text[1:] == text[:-1]
        paired = np.concatenate([opens[:-1] & ~opens[1:] & beside, [False]])[:len(names)]
        follows = np.concatenate([[False], paired[:-1]])[:len(names)]
        # A symbol that stays alone shows this in the neighbour that it could have paired with.
        next_high = np.concatenate([np.where(beside, high[1:], high[:-1] + 1), high[-1:] + 1])[:len(names)]
        before_low = np.concatenate([low[:1] - 1, np.where(beside, low[:-1], low[1:] - 1)])[:len(names)]
        alone = ~paired & ~follows
        joined = np.flatnonzero(paired)
        names = names.copy()
        names[joined] = combine(names[joined], names[joined + 1], level)
        high = np.where(paired | (alone & opens), next_high, high)
        low = np.where(alone & ~opens, before_low, low)
        offer(names[joined], low[joined], high[joined], level)
        names, low, high, text = (x[~follows] for x in (names, low, high, text))
    # Windows in which no pair is sure, as in long runs, take their smallest word.
    if (best == _NONE).any():
        least, length = mix(hashes) >> np.uint64(4), 1
        while length < size:
            step = min(length, size - length)
            least = np.minimum(least, np.concatenate([least[step:], np.full(min(step, count), _NONE)])[:count])
            length += step
        best = np.where(best == _NONE, least | (np.uint64(rounds) << np.uint64(60)), best)
    return best


class Windows:
    """The windows of ``size`` words of a batch of texts: text index, start in the text, symbol and hash."""

    def __init__(self, texts: pa.Array, size: int):
        self.words, self.starts = split_words(texts)
        hashes = hash_words(self.words)
        lengths = np.diff(self.starts)
        text = np.repeat(np.arange(len(lengths)), lengths)
        at = np.arange(len(hashes)) - self.starts[:-1][text]
        whole = at + size <= lengths[text]
        self.text, self.at = text[whole], at[whole]
        self.symbol = window_symbols(hashes, self.starts, size)[whole]
        self.hash = window_hashes(hashes, size)[whole]

    def repeated_inside(self) -> np.ndarray:
        """Whether another window of the same text has the same words."""
        order = np.lexsort((self.hash, self.text))
        same = (self.hash[order][1:] == self.hash[order][:-1]) & (self.text[order][1:] == self.text[order][:-1])
        out = np.zeros(len(order), bool)
        out[order[1:][same]] = out[order[:-1][same]] = True
        return out

    def candidates(self, shared: np.ndarray) -> np.ndarray:
        """Indices of the windows that can occur elsewhere, given the bitmap of shared symbols."""
        bit = self.symbol & np.uint64((1 << BITMAP_BITS) - 1)
        known = (shared[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1
        return np.flatnonzero((known == 1) | self.repeated_inside())


def shared_symbols(documents: DataFrame, size: int = WINDOW_WORDS) -> np.ndarray:
    """A bitmap of the symbols that represent windows in more than one document."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                windows = Windows(part.column("text"), size)
                order = np.lexsort((windows.symbol, windows.text))
                text, symbol = windows.text[order], windows.symbol[order]
                new = np.concatenate([[True], (text[1:] != text[:-1]) | (symbol[1:] != symbol[:-1])])[:len(text)]
                yield pa.record_batch({"symbol": symbol[new].view(np.int64)})

    shared = (documents.select("text").mapInArrow(name, "symbol long")
              .groupBy("symbol").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"))
    bit = F.col("symbol").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    # Spark's bitmaps hold 4096 bytes each, so the driver gets at most 2**BITMAP_BITS bits in all.
    per_map = 4096 * 8
    maps = shared.groupBy(F.floor(bit / per_map).alias("map")).agg(
        F.bitmap_construct_agg((bit % per_map).cast("bigint")).alias("bits"))
    out = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for row in maps.toLocalIterator():
        out[row["map"] * 4096:(row["map"] + 1) * 4096] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return out


def remove_repeats(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` plus ``n_words``, ``n_removed`` and ``kept_text``, the remaining words with single spaces.

    A word is removed if a window of ``size`` words around it begins earlier somewhere else: in a
    document with a smaller ``doc_id``, or before it in the same one. Windows are judged on the texts
    as they come in. Rows without an id keep all their words and cause no removal; rows with one id
    and equal texts are one document. A null text has no words. Columns with the new names are replaced.
    """
    added = ("n_words", "n_removed", "kept_text")
    kept = documents.drop(*added, "firsts")
    known = kept.where("doc_id IS NOT NULL").select("doc_id", "text")
    shared = documents.sparkSession.sparkContext.broadcast(shared_symbols(known, size))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                windows = Windows(part.column("text"), size)
                chosen = windows.candidates(shared.value)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(windows.text[chosen])),
                    "at": windows.at[chosen].astype(np.int32), "hash": windows.hash[chosen].view(np.int64)})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    # The first window of each wording; partial minima keep a passage that very many share cheap.
    firsts = (known.mapInArrow(emit, f"doc_id {id_type}, at int, hash long")
              .groupBy("hash").agg(F.min(F.struct("doc_id", "at")).alias("first"))
              .groupBy("first.doc_id").agg(F.collect_list("first.at").alias("firsts")))
    fields = StructType([*kept.schema, StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("kept_text", StringType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                windows = Windows(part.column("text"), size)
                chosen = windows.candidates(shared.value)
                begin = windows.starts[windows.text[chosen]] + windows.at[chosen]
                firsts = part.column("firsts")
                spans = np.asarray(firsts.value_lengths().fill_null(0))
                first = np.repeat(windows.starts[:-1], spans) + np.asarray(firsts.flatten())
                unnamed = np.asarray(part.column("doc_id").is_null())[windows.text[chosen]]
                begin = begin[~np.isin(begin, first) & ~unnamed]
                # Count the removed windows that are open at each word.
                edges = np.zeros(len(windows.words) + 1, np.int64)
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + size, -1)
                stays = np.cumsum(edges[:-1]) == 0
                n_words = np.diff(windows.starts)
                ends = np.concatenate([[0], np.cumsum(stays)])[windows.starts]
                words = windows.words.filter(pa.array(stays)).to_pylist()
                texts = [" ".join(words[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(n_words), pa.array(n_words - np.diff(ends)), pa.array(texts, pa.string())],
                    names=[*part.schema.names[:-1], *added])

    return kept.join(firsts, "doc_id", "left").select(*kept.columns, "firsts").mapInArrow(remove, fields)


def repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the others."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
