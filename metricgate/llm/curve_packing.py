"""Packing of documents in the order of a space-filling curve, so that alike documents share a sequence.

Each document's tokens are counted as a hashed vector, which is projected to a
few dimensions: a token adds +1 or -1 to each of them, given by its hash. The
place along a Hilbert curve through these dimensions is one number, and
documents with close numbers are alike. Documents are range-sorted by it, laid
end to end in that order, and cut where a sequence is full.

Only small columns are sorted. Each partition adds up its tokens, the totals of
the partitions before it give the place of its first token, and the ids are
looked up afterwards. No sequence waits for another one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricgate.llm.bpe import id_bytes, word_tokenizer
from metricgate.llm.token_ids import CHUNK_BYTES, TextEncoder
from metricgate.llm.words import mix, text_chunks
from metricgate.session import work_dir
from metricgate.sources.tables import store_table, table_path

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
DIMENSIONS = 3
# Steps along each dimension: 2 to this power.
BITS = 16


def project(ids: np.ndarray, starts: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Each document's mean direction, one row with values from -1 to 1; ``starts`` must leave no document empty."""
    tokens = mix(np.arange(int(ids.max(initial=0)) + 1, dtype=np.uint64))
    out = np.empty((len(starts) - 1, dimensions))
    for d in range(dimensions):
        sign = ((tokens >> np.uint64(d)) & np.uint64(1)).astype(np.int8) * 2 - 1
        out[:, d] = np.add.reduceat(sign[ids], starts[:-1], dtype=np.int64)
    return out / np.diff(starts)[:, None]


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each point (whole numbers below 2**bits, one row each) along the Hilbert curve.

    From the coarsest cells to the finest, the point's cell is numbered in the order in which the curve
    passes through, and the remaining bits are turned as the curve is turned inside that cell.
    """
    axes = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit) & 1 == 1
            # In an upper half the first axis runs backwards; in a lower one it changes places with this axis.
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    # Neighbouring cells differ in one bit, so the number is read through a Gray code.
    key, flip = np.zeros(points.shape[0], np.int64), np.zeros(points.shape[0], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            flip ^= (axis >> bit) & 1
            key = key << 1 | flip
    return key


def encode_with_keys(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each document's ``ids`` with its end token, their number, and its ``key`` along the curve.

    ``task`` and ``row`` tell documents apart, also those with a null or repeated ``doc_id``.
    """
    end = id_bytes([END_TOKEN])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, first = TextEncoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in text_chunks(batch, size=CHUNK_BYTES):
                ids = [text + end for text in encoder.encode(part.column("text")).to_pylist()]
                starts = np.cumsum([0, *map(len, ids)]) // 4
                where = project(np.frombuffer(b"".join(ids), "<u4"), starts)
                steps = np.minimum((where + 1) * (1 << BITS - 1), (1 << BITS) - 1)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "task": np.full(len(ids), task, np.int32),
                    "row": np.arange(first, first + len(ids)), "key": hilbert_key(steps),
                    "doc_tokens": np.diff(starts), "ids": pa.array(ids, pa.binary())})
                first += len(ids)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, task int, row long, key long, doc_tokens long, ids binary")


def token_places(encoded: DataFrame) -> DataFrame:
    """For each (task, row), the ``place`` of its first token when all documents are laid out along the curve.

    Equal keys are ordered by task and row, so that even one key of many documents is sorted by many tasks.
    """
    order = ["key", "task", "row"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = before + np.cumsum(np.asarray(batch.column("doc_tokens")))
            yield pa.record_batch({
                "task": batch.column("task"), "row": batch.column("row"), "part": np.full(len(ends), part, np.int32),
                "before": ends - np.asarray(batch.column("doc_tokens")), "end": ends})
            before = int(ends[-1]) if len(ends) else before

    ranged = encoded.select(*order, "doc_tokens").repartitionByRange(*order).sortWithinPartitions(*order)
    rows = store_table(ranged.mapInArrow(add_up, "task int, row long, part int, before long, end long"),
                       work_dir(encoded.sparkSession, "token_places"))
    # One row for each partition, so one task can add them up and every task can have them.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.max("end").alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("_first"))
    return rows.join(F.broadcast(parts), "part").select("task", "row", (F.col("before") + F.col("_first")).alias("place"))


def sequence_at(place: int, total: int, capacity: int) -> tuple[int, int, int]:
    """(sequence, first place, end) of the sequence that holds ``place`` among ``total`` tokens.

    What is left after the last full sequence is cut into powers of two, longest first: such sequences need no padding.
    """
    sequence = place // capacity
    start = sequence * capacity
    if start + capacity <= total:
        return sequence, start, start + capacity
    while True:
        size = 1 << (total - start).bit_length() - 1
        if place < start + size:
            return sequence, start, start + size
        sequence, start = sequence + 1, start + size


def pack_along_curve(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their ``ids``, and the ``sequence_id`` and ``offset`` at which each is packed.

    Every token of every document is in exactly one piece. ``start`` counts the document's tokens before the
    piece. All sequences have ``capacity`` tokens but the last few, whose lengths are powers of two. A null
    text counts as an empty one, which is an end token alone; a repeated document is packed each time.
    """
    encoded = store_table(encode_with_keys(documents, tokenizer_file), work_dir(documents.sparkSession, "encoded"))
    places = token_places(encoded)
    total = encoded.agg(F.sum("doc_tokens")).first()[0] or 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, data, sequence, offset = [], [], [], [], []
            for i, (place, ids) in enumerate(zip(batch.column("place").to_pylist(), batch.column("ids").to_pylist())):
                done, size = 0, len(ids) // 4
                while done < size:
                    number, first, end = sequence_at(place + done, total, capacity)
                    stop = min(size, end - place)
                    row.append(i), start.append(done), data.append(ids[4 * done:4 * stop])
                    sequence.append(number), offset.append(place + done - first)
                    done = stop
            row = pa.array(row, pa.int64())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(row), "start": pa.array(start, pa.int64()),
                "length": pa.array([len(d) // 4 for d in data], pa.int64()), "ids": pa.array(data, pa.binary()),
                "doc_tokens": batch.column("doc_tokens").take(row), "sequence_id": pa.array(sequence, pa.int64()),
                "offset": pa.array(offset, pa.int64())})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    # Spark sends the places to all tasks if they are few, and else brings both sides together by task and row.
    return encoded.join(places, ["task", "row"]).select("doc_id", "doc_tokens", "ids", "place").mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def documents_along_curve(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where all documents lie in sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_along_curve(documents, tokenizer_file or word_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
