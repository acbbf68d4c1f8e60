"""Bounded samples of labelled documents, as sparse hashed features on the Spark driver.

A classifier here is fitted on at most ``rows`` labelled documents. The sample
is the labelled documents with the smallest hash of their id, so it is the same
in every run and spread over the whole table.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricgate.llm.words import text_chunks

# (text index, feature, value) of all texts of an Arrow array, sorted by text.
Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def id_bucket(buckets: int) -> Column:
    """crc32 of the id as text, modulo ``buckets``: a stable way to hold documents out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def labelled_features(documents: DataFrame, labels: DataFrame, label: str, features: Features,
                      rows: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(label, features, values) of at most ``rows`` documents that have the label.

    Rows without an id or a label are left out; of repeated labels of one
    document the largest counts, and a repeated document is one sample row for each copy.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("grade"))
              .where("doc_id IS NOT NULL AND grade IS NOT NULL")
              .groupBy("doc_id").agg(F.max("grade").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most ``rows`` pairs of numbers, so the broadcast has a fixed bound.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                text, feature, value = features(part.column("text"))
                edges = np.searchsorted(text, np.arange(part.num_rows + 1))
                spans = list(zip(edges[:-1], edges[1:]))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").cast(pa.int64()),
                    "grade": part.column("grade"),
                    "features": pa.array([feature[a:b].astype("<i4").tobytes() for a, b in spans], pa.binary()),
                    # Weights of 1 go without saying.
                    "weights": pa.array([b"" if (value[a:b] == 1).all() else value[a:b].astype("<f4").tobytes()
                                         for a, b in spans], pa.binary()),
                })

    table = texts.mapInArrow(extract, "doc_id long, grade int, features binary, weights binary").toArrow()
    found = []
    for batch in table.to_batches():
        columns = [_views(batch.column(name), kind) for name, kind in (("features", "<i4"), ("weights", "<f4"))]
        found += zip(batch.column("doc_id").to_pylist(), batch.column("grade").to_pylist(), *columns)
    found.sort(key=lambda row: (row[0], row[1], len(row[2]), zlib.crc32(row[2])))
    return [(grade, f, w if len(w) else np.broadcast_to(np.float32(1), len(f))) for _, grade, f, w in found[:rows]]


def _views(column: pa.Array, kind: str) -> list[np.ndarray]:
    """The numbers in each value of a binary column, without copying them."""
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32, len(column) + 1, 4 * column.offset) // 4
    numbers = np.frombuffer(data or b"", kind, int(ends[-1]))
    return [numbers[a:b] for a, b in zip(ends[:-1], ends[1:])]
