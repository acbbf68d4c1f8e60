"""Stretches of text that repeat themselves: the same few words, or the same paragraph, over and over.

A run is a stretch of words with a period: every word equals the one a period
before it. With at least four periods in a run, each of its words occurs four
times or more in it. So a text is split at every word that is rarer than that,
the pieces are counted again on their own and split further, until nothing
changes. Little of an ordinary text is left by then.

What survives is scanned lag by lag. A run with period q holds four places in a
row whose distance from the start of the piece is a multiple of q, and their
words are equal, so each lag looks at every q-th word only: a piece of n words
costs about n log n comparisons. A checksum then confirms the period between
those places, and word-by-word comparison finds where the run begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from metricgate.llm.words import mix, split_words, text_chunks

# A run is at least this many words long, and at least this many times its period.
RUN_WORDS = 6
RUN_PERIODS = 4
_BASE = np.uint64(0x9E3779B97F4A7C15)


def surviving_pieces(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(start, end) of the stretches that can hold a run, after splitting each text at its rare words."""
    pieces, done = np.stack([starts[:-1], starts[1:]], 1), []
    while True:
        sizes = pieces[:, 1] - pieces[:, 0]
        pieces, sizes = pieces[sizes >= RUN_WORDS], sizes[sizes >= RUN_WORDS]
        if not len(pieces):
            return np.concatenate([np.zeros((0, 2), np.int64), *done])
        piece = np.repeat(np.arange(len(pieces)), sizes)
        at = np.arange(sizes.sum()) + np.repeat(pieces[:, 0] - np.cumsum(sizes) + sizes, sizes)
        order = np.lexsort((codes[at], piece))
        new = np.ones(len(at), bool)
        new[1:] = (codes[at[order]][1:] != codes[at[order]][:-1]) | (piece[order][1:] != piece[order][:-1])
        counts = np.diff(np.append(np.flatnonzero(new), len(at)))
        rare = np.zeros(len(at), bool)
        rare[order] = np.repeat(counts < RUN_PERIODS, counts)
        # A piece without rare words stays as it is; the others are cut and counted again.
        split = np.logical_or.reduceat(rare, np.cumsum(sizes) - sizes)
        done.append(pieces[~split])
        stays = ~rare & np.repeat(split, sizes)
        begins, ends = stays.copy(), stays.copy()
        begins[1:] &= ~stays[:-1] | (piece[1:] != piece[:-1])
        ends[:-1] &= ~stays[1:] | (piece[1:] != piece[:-1])
        pieces = np.stack([at[begins], at[ends] + 1], 1)


class LagScan:
    """Finds the runs inside pieces of a text given as one array of word codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        powers = np.full(len(codes) + 1, _BASE)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        self.sums = np.append(np.uint64(0), np.cumsum(mix(codes.astype(np.uint64)) * self.powers[:-1]))
        # The run found last at each word, to pass over its multiples.
        self.run_end, self.run_period = np.zeros(len(codes), np.int64), np.ones(len(codes), np.int64)
        self.runs: dict[tuple[int, int], int] = {}

    def scan(self, pieces: np.ndarray) -> list[tuple[int, int, int]]:
        """(start, end, smallest period) of every run, in order."""
        sizes, lag = pieces[:, 1] - pieces[:, 0], 1
        # Two runs share fewer words than both periods together, so one with a longer period needs more
        # than two periods beside the longest run known.
        beside = sizes.copy()
        while True:
            live = (sizes >= max(RUN_WORDS, RUN_PERIODS * lag)) & (beside > 2 * lag)
            if not live.all():
                pieces, sizes, beside = pieces[live], sizes[live], beside[live]
            if not len(pieces):
                return sorted((start, end, period) for (start, end), period in self.runs.items())
            for number, longest in self._look(pieces, sizes, lag):
                beside[number] = min(beside[number], sizes[number] - longest)
            lag += 1

    def _look(self, pieces: np.ndarray, sizes: np.ndarray, lag: int) -> Iterator[tuple[int, int]]:
        """Note the runs with period ``lag``; gives the longest one of each piece that has any."""
        codes, span = self.codes, (RUN_PERIODS - 1) * lag
        places = (sizes - 1) // lag - (RUN_PERIODS - 2)
        piece = np.repeat(np.arange(len(pieces)), places)
        at = pieces[piece, 0] + lag * (np.arange(len(piece)) - np.repeat(np.cumsum(places) - places, places))
        for step in range(RUN_PERIODS - 1):
            equal = codes[at + step * lag] == codes[at + (step + 1) * lag]
            at, piece = at[equal], piece[equal]
        if not len(at):
            return
        known = (self.run_end[at] > at + span) & (lag % self.run_period[at] == 0)
        at, piece = at[~known], piece[~known]
        first = self.sums[at + span - lag + 1] - self.sums[at]
        second = self.sums[at + span + 1] - self.sums[at + lag]
        equal = first * self.powers[lag] == second
        for number in np.unique(piece[equal]).tolist():
            yield number, self._measure(*pieces[number].tolist(), lag, at[equal & (piece == number)])

    def _measure(self, start: int, end: int, lag: int, places: np.ndarray) -> int:
        """Note the runs around ``places``: the stretches between words that differ from the one a lag later."""
        longest = 0
        differs = np.flatnonzero(self.codes[start:end - lag] != self.codes[start + lag:end]) + start
        edges = np.concatenate([[start - 1], differs, [end - lag]])
        for i in np.unique(np.searchsorted(edges, places)).tolist():
            begin, stop = int(edges[i - 1]) + 1, int(edges[i]) + lag
            if stop - begin >= max(RUN_WORDS, RUN_PERIODS * lag) and (begin, stop) not in self.runs:
                self.runs[begin, stop] = lag
                self.run_end[begin:stop], self.run_period[begin:stop] = stop, lag
                longest = max(longest, stop - begin)
        return longest


def find_runs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(start, end, period) of every run of every text; ``starts`` holds each text's first word and the end."""
    pieces = surviving_pieces(codes, starts)
    if not len(pieces):
        return np.zeros((0, 3), np.int64)
    # Only the surviving words are scanned; they are laid side by side first.
    pieces = pieces[np.argsort(pieces[:, 0])]
    sizes = pieces[:, 1] - pieces[:, 0]
    ends = np.cumsum(sizes)
    shift = pieces[:, 0] - ends + sizes
    runs = LagScan(codes[np.arange(ends[-1]) + np.repeat(shift, sizes)]).scan(np.stack([ends - sizes, ends], 1))
    out = np.array(runs, np.int64).reshape(-1, 3)
    out[:, :2] += shift[np.searchsorted(ends, out[:, 0], side="right")][:, None]
    return out


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` plus ``n_words``, ``runs`` and ``collapsed_text``, which keeps one period of each run.

    ``runs`` lists (start, length, period) by start, then period; words are numbered from 0. A run has
    at least six words and four periods, ends where no neighbouring word keeps its period, and is named
    by its smallest period. Runs can overlap; a word goes if it lies behind the first period of any. The words
    left are joined with single spaces. A null or blank text has no words and no runs. Every input row gives
    one row, and columns that have the new names are replaced.
    """
    added = ("n_words", "runs", "collapsed_text")
    kept = documents.drop(*added)
    run = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
    fields = StructType([*kept.schema, StructField("n_words", LongType()), StructField("runs", ArrayType(run, False)),
                         StructField("collapsed_text", StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                words, starts = split_words(part.column("text"))
                runs = find_runs(np.asarray(words.dictionary_encode().indices).astype(np.int64), starts)
                text = np.searchsorted(starts, runs[:, 0], side="right") - 1
                order = np.lexsort((runs[:, 2], runs[:, 0]))
                begin, end, period = runs[order].T
                values = pa.StructArray.from_arrays(
                    [pa.array(begin - starts[text[order]]), pa.array(end - begin), pa.array(period)], fields=_FIELDS)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text[order], np.arange(len(starts))), pa.int32()), values)
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, begin + period, 1)
                np.add.at(edges, end, -1)
                stays = np.cumsum(edges[:-1]) == 0
                ends = np.append(0, np.cumsum(stays))[starts]
                left = words.filter(pa.array(stays)).to_pylist()
                texts = [" ".join(left[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.diff(starts)), lists, pa.array(texts, pa.string())],
                    names=[*part.schema.names, *added])

    return kept.mapInArrow(collapse, fields)


_FIELDS = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]
