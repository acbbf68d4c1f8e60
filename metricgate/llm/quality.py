"""Document quality from an ordinal regression on graded ratings.

Ratings are ordered grades. One set of weights over hashed text features gives
each text a position on a line, and ordered thresholds cut that line into the
grades (a cumulative-link model): P(grade <= k) = sigmoid(threshold_k - position).
From it follow the expected grade and the probability of at least a wanted
grade, which selects documents. With two grades this is a logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from metricgate.llm.samples import labelled_features
from metricgate.llm.words import hash_words, mix, split_words, text_chunks
from metricgate.sources.tables import table_path

FEATURE_BITS = 20
# Rated documents that a model is fitted on, at most.
SAMPLE_ROWS = 16_000
# A document is kept if it reaches the wanted grade with at least this probability.
MIN_PROBABILITY = 0.5
_OUTPUT = ("expected_grade", "good_probability", "kept")


def word_shapes(words: pa.Array) -> pa.Array:
    """``Word,`` becomes ``Aa,``: runs of capitals, small letters and digits shrink to one sign each."""
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{N}+", "0")):
        words = pc.replace_substring_regex(words, pattern, sign)
    return words


def style_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, word shapes and the share of repeated words of each text, with values of length about 1."""
    words, starts = split_words(texts)
    lengths = np.diff(starts)
    text = np.repeat(np.arange(len(lengths)), lengths)
    shift = np.uint64(64 - FEATURE_BITS)
    found = [mix(hash_words(words, pc.utf8_lower)) >> shift,
             mix(hash_words(words, word_shapes) + np.uint64(1)) >> shift]
    both, counts = np.unique(np.concatenate([(text << FEATURE_BITS) | f.astype(np.int64) for f in found]),
                             return_counts=True)
    owner, feature = both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)
    value = np.sqrt(counts / np.maximum(lengths[owner], 1))
    # A tenth of the line for the share of words that are not new, as one feature of each text.
    distinct = np.bincount(np.unique((text << 44) | (found[0].astype(np.int64))) >> 44, minlength=len(lengths))
    repeated = (10 * (1 - distinct / np.maximum(lengths, 1))).astype(np.int64)
    feature = np.concatenate([feature, repeated])
    owner = np.concatenate([owner, np.arange(len(lengths))])
    order = np.argsort(owner, kind="stable")
    return owner[order], feature[order], np.concatenate([value, np.ones(len(lengths))])[order].astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """Ordered ``grades``, the ``thresholds`` between them, and the weights of the features."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade >= k) of every text for each grade above the lowest, one column each."""
        owner, feature, value = style_features(texts)
        position = np.bincount(owner, weights=self.weights[feature] * value, minlength=len(texts))
        return _sigmoid(position[:, None] - self.thresholds[None, :])


def fit_ordinal(samples: list[tuple[int, np.ndarray, np.ndarray]], rate: float = 0.5, l2: float = 1e-5,
                epochs: int = 4, seed: int = 11) -> OrdinalModel:
    """A cumulative-link model fitted by stochastic gradients with a rate for each weight.

    The grades are those that occur in the sample. With fewer than two of them every text gets that grade.
    """
    grades = np.unique([grade for grade, _, _ in samples])
    weights, squares = np.zeros(1 << FEATURE_BITS), np.full(1 << FEATURE_BITS, 1e-2)
    cuts = max(len(grades) - 1, 0)
    shares = np.array([np.mean([g <= k for g, _, _ in samples]) for k in grades[:cuts]])
    thresholds, cut_squares = np.log(shares / (1 - shares)), np.full(cuts, 1.0)
    order = np.random.default_rng(seed)
    for _ in range(epochs if cuts else 0):
        for i in order.permutation(len(samples)):
            grade, at, value = samples[i]
            k = int(np.searchsorted(grades, grade))
            position = weights[at] @ value
            above = _sigmoid(thresholds[k] - position) if k < cuts else 1.0
            below = _sigmoid(thresholds[k - 1] - position) if k else 0.0
            slope = (1 - above - below) * value + l2 * weights[at]
            squares[at] += slope * slope
            weights[at] -= rate * slope / np.sqrt(squares[at])
            chance = max(above - below, 1e-9)
            for cut, part, sign in ((k, above, -1), (k - 1, below, 1)):
                if 0 <= cut < cuts:
                    slope = sign * part * (1 - part) / chance
                    cut_squares[cut] += slope * slope
                    thresholds[cut] -= 0.1 * slope / np.sqrt(cut_squares[cut])
            thresholds = np.maximum.accumulate(thresholds)
    return OrdinalModel(grades if len(grades) else np.zeros(1, int), thresholds, weights.astype(np.float32))


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """A model of the graded ratings in ``labels``, fitted on at most ``rows`` rated documents."""
    return fit_ordinal(labelled_features(documents, labels, label, style_features, rows))


def grade_documents(documents: DataFrame, model: OrdinalModel, good: int | None = None,
                    min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``documents`` plus ``expected_grade``, ``good_probability`` and ``kept``.

    ``good`` is the lowest grade that is good enough; left out, it is the second lowest. One result
    row for every input row, repeated rows included; a null text counts as empty. Columns that
    already have these names are replaced.
    """
    kept = documents.drop(*_OUTPUT)
    fields = StructType([*kept.schema, *[StructField(name, DoubleType()) for name in _OUTPUT[:2]]])
    # The weights have a fixed size of 4 MB, whatever the data.
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        column = int(np.searchsorted(model.grades, good)) - 1 if good is not None else 0
        steps = np.diff(model.grades)
        for batch in batches:
            for part in text_chunks(batch):
                tails = model.tails(part.column("text"))
                reached = tails[:, column] if 0 <= column < tails.shape[1] else np.full(
                    part.num_rows, float(column < 0 or not len(steps)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(model.grades[0] + tails @ steps), pa.array(reached)],
                    names=[*part.schema.names, *_OUTPUT[:2]])

    return kept.mapInArrow(grade, fields).withColumn("kept", F.col("good_probability") >= min_probability)


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade, probability of good quality and selection of every document."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return grade_documents(documents, fit_quality(documents, labels)).drop("text")
