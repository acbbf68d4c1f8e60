"""Packing of tokenised documents into as few fixed-length sequences as possible.

Only how many pieces have each length matters for the packing, and there are at
most as many lengths as a sequence has tokens. So the bins are planned on the
Spark driver from that small table of counts, by bin completion: around the
longest piece left, fillings that no other filling dominates are tried in order
of the space they waste, branches that waste more than the best plan so far are
cut, and a best-fit plan is the first to beat. Every task numbers its pieces of
each length as it writes them; executors then look up where each number belongs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricgate.llm.bpe import id_bytes, word_tokenizer
from metricgate.llm.token_ids import CHUNK_BYTES, TextEncoder
from metricgate.llm.words import text_chunks
from metricgate.session import work_dir
from metricgate.sources.tables import store_table, table_path

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
# Lengths and fillings that the search may look at; the best plan found by then is used.
SEARCH_STEPS = 1_000_000

# A plan: fillings (the lengths in one sequence) and how many sequences are filled so.
Plan = list[tuple[tuple[int, ...], int]]


def best_fit(counts: np.ndarray, capacity: int) -> Plan:
    """Longest pieces first, each into the fullest sequence that has room; alike pieces move together."""
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = min((r for r in groups if r >= length), default=None)
            if room is None:
                per = min(capacity // length, left)
                used, filling, times = 0, (), left // per
                take = per
            else:
                filling, times = groups[room].pop()
                if not groups[room]:
                    del groups[room]
                take = min(room // length, left)
                used = capacity - room
                if take * times > left:
                    # Not enough pieces for all of these sequences: split them.
                    some = left // take
                    groups.setdefault(room, []).append((filling, times - some))
                    times = some
            groups.setdefault(capacity - used - take * length, []).append((filling + (length,) * take, times))
            left -= take * times
    return [entry for group in groups.values() for entry in group]


class SearchEnd(Exception):
    """The search has taken all its steps."""


class Steps:
    """Counts down the steps of a search."""

    def __init__(self, left: int):
        self.left = left

    def take(self) -> None:
        if not self.left:
            raise SearchEnd
        self.left -= 1


class Fillings:
    """The undominated ways to fill ``room`` with pieces of which ``counts[n]`` have length n.

    ``sums[i]`` has a bit for every total that pieces of the i shortest lengths can have, so the fullest
    filling is known at once, and no choice of pieces is begun that cannot be completed.
    """

    def __init__(self, counts: np.ndarray, room: int, steps: Steps):
        self.room, self.lengths = room, np.flatnonzero(counts[:room + 1]).tolist()
        self.counts = counts[self.lengths].tolist()
        self.sums, self.there = [1], sum(1 << n for n in self.lengths)
        for length, count in zip(self.lengths, self.counts):
            steps.take()
            sums, left, some = self.sums[-1], min(count, room // length), 1
            while left:
                sums |= sums << min(some, left) * length
                left, some = left - min(some, left), 2 * some
            self.sums.append(sums & (1 << room + 1) - 1)

    def exact(self, total: int, lengths: int) -> Iterator[tuple[int, ...]]:
        """Ways to have ``total`` with pieces of the ``lengths`` shortest lengths, longer pieces first."""
        if not total:
            yield ()
        while lengths and total and self.sums[lengths] >> total & 1:
            lengths -= 1
            length = self.lengths[lengths]
            for n in range(min(self.counts[lengths], total // length), 0, -1):
                if self.sums[lengths] >> total - n * length & 1:
                    for rest in self.exact(total - n * length, lengths):
                        yield (length,) * n + rest

    def dominated(self, filling: tuple[int, ...], waste: int) -> bool:
        """Whether a piece that is left over could take free space, or the place of one or two pieces that fit inside it.

        Whatever the rest of a plan does with that piece, it could do with those instead.
        """
        own, free = Counter(filling), self.there
        for length, n in own.items():
            if self.counts[bisect_left(self.lengths, length)] == n:
                free &= ~(1 << length)
        spans = {(0, 1), *((a, a + 1) for a in own), *((a + b, a + b) for a, b in combinations(filling, 2))}
        return any(free >> least & (1 << size + waste - least + 1) - 1 for size, least in spans if least <= size + waste)

    def least_waste_first(self, most: int, steps: Steps) -> Iterator[tuple[int, tuple[int, ...]]]:
        """(waste, lengths) of each filling that wastes at most ``most``, as they are asked for."""
        for waste in range(min(most, self.room) + 1):
            for filling in self.exact(self.room - waste, len(self.lengths)):
                steps.take()
                if not self.dominated(filling, waste):
                    yield waste, filling


def plan_sequences(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS, steps: int = SEARCH_STEPS) -> Plan:
    """A plan with few sequences for ``counts[n]`` pieces of each length n up to ``capacity``.

    The best-fit plan is the first to beat, and each better plan takes its place. The search ends when no
    plan can be better, or after ``steps``.
    """
    best = best_fit(counts, capacity)
    try:
        for plan in better_plans(counts, capacity, sum(times for _, times in best), Steps(steps)):
            best = plan
    except SearchEnd:
        pass
    return best


def better_plans(counts: np.ndarray, capacity: int, fewest: int, steps: Steps) -> Iterator[Plan]:
    """Plans with fewer than ``fewest`` sequences, each with fewer than the one before."""
    total = int(counts @ np.arange(len(counts)))
    counts = counts.astype(np.int64).copy()
    chosen: list[tuple[tuple[int, ...], int, int]] = []
    # Each level holds the longest piece left, the fillings around it that are not tried yet, and one to be tried again.
    levels: list[tuple[int, Iterator[tuple[int, tuple[int, ...]]], list]] = []
    waste = used = 0

    def change(filling: tuple[int, ...], times: int) -> None:
        for length in filling:
            counts[length] += times

    while fewest > -(-total // capacity):
        left = np.flatnonzero(counts)
        if not len(left):
            fewest = used
            yield [(filling, times) for filling, times, _ in chosen]
        else:
            # A better plan wastes no more than this from here on.
            spare = (fewest - 1) * capacity - total - waste
            longest = int(left[-1])
            counts[longest] -= 1
            levels.append((longest, Fillings(counts, capacity - longest, steps).least_waste_first(spare, steps), []))
            counts[longest] += 1
        while levels:
            if len(chosen) == len(levels):
                filling, times, lost = chosen.pop()
                change(filling, times)
                waste, used = waste - lost, used - times
            longest, more, again = levels[-1]
            if again:
                lost, filling, times = again.pop()
                break
            lost, rest = next(more, (None, ()))
            if lost is not None:
                filling = (longest, *rest)
                times = min(int(counts[length]) // n for length, n in Counter(filling).items())
                if times > 1:
                    # Where filling all alike pieces so leads nowhere, filling a single sequence so may not.
                    again.append((lost, filling, 1))
                break
            levels.pop()
        if not levels:
            return
        change(filling, -times)
        chosen.append((filling, times, lost * times))
        waste, used = waste + lost * times, used + times


class Places:
    """Where the n-th piece of each length goes."""

    def __init__(self, plan: Plan):
        rows, given, sequence = [], Counter(), 0
        for filling, times in plan:
            offset = 0
            for length, n in sorted(Counter(filling).items(), reverse=True):
                rows.append((length, given[length], n, sequence, offset))
                given[length] += n * times
                offset += n * length
            sequence += times
        self.rows = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.keys = (self.rows[:, 0] << 48) + self.rows[:, 1]

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers (from 0 within each length)."""
        row = self.rows[np.searchsorted(self.keys, (length << 48) + number, side="right") - 1]
        turn, slot = np.divmod(number - row[:, 1], row[:, 2])
        return row[:, 3] + turn, row[:, 4] + slot * length


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids and an end token, cut only where they exceed ``capacity``.

    One row per piece, with its ``ids`` as little-endian unsigned 32-bit numbers. ``task`` is the partition
    that wrote it and ``number`` counts that partition's pieces of the same length from 0. A null text is
    encoded as an empty one, and a repeated document gives its pieces each time.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = TextEncoder(tokenizer_file), [0] * (capacity + 1)
        task, end, step = TaskContext.get().partitionId(), id_bytes([END_TOKEN]), 4 * capacity
        for batch in batches:
            for part in text_chunks(batch, size=CHUNK_BYTES):
                row, piece, length, number, data = [], [], [], [], []
                for i, ids in enumerate(encoder.encode(part.column("text")).to_pylist()):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), step)):
                        cut_ids = ids[at:at + step]
                        size = len(cut_ids) // 4
                        row.append(i), piece.append(k), length.append(size), data.append(cut_ids)
                        number.append(written[size])
                        written[size] += 1
                piece = np.array(piece, np.int32)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(row)), "piece": piece,
                    "start": piece.astype(np.int64) * capacity, "length": np.array(length, np.int64),
                    "ids": pa.array(data, pa.binary()), "task": np.full(len(row), task, np.int32),
                    "number": np.array(number, np.int64)})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids binary, task int, number long")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their ``ids`` and the ``sequence_id`` and ``offset`` at which each is packed.

    The pieces of a sequence, laid end to end by offset, are its tokens. The pieces are stored first, so
    that their counts and their numbers come from the same rows.
    """
    spark = documents.sparkSession
    pieces = store_table(token_pieces(documents, tokenizer_file, capacity), work_dir(spark, "pieces"))
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("rows"))
    # One row per length: at most ``capacity`` rows reach the driver.
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("rows").alias("rows")).collect():
        counts[row["length"]] = row["rows"]
    places = spark.sparkContext.broadcast(Places(plan_sequences(counts, capacity)))

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.select("length", "task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    # While these rows are few, Spark sends them to all tasks and the ids stay where they are.
    numbered = pieces.join(firsts, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids", (F.col("number") + F.col("first")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.find(np.asarray(batch.column("length")), np.asarray(batch.column("number")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(place, f"doc_id {id_type}, piece int, start long, length long, ids binary, "
                                      "sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where all documents lie in sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(documents, tokenizer_file or word_tokenizer()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
