"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

A text is described by the presence of its words, word pairs and pairs with one
word skipped, hashed into a fixed number of features. The weights are learned
with FTRL-proximal: every feature has its own learning rate, and the L1 term
leaves most weights at exactly zero. The non-zero weights are all that is sent
to the executors; their size is bounded by the number of features.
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

from metricgate.llm.samples import id_bucket, labelled_features
from metricgate.llm.words import combine, hash_words, mix, split_words, text_chunks
from metricgate.sources.tables import table_path

FEATURE_BITS = 20
# Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 16_000
THRESHOLD = 0.3
_EDGES = ".,;:!?\"'()[]{}*#%&|<>$-_"


def ngram_features(texts: pa.Array, bits: int = FEATURE_BITS) -> tuple[np.ndarray, np.ndarray]:
    """(text index, feature) of every word, word pair and skip pair; repeats are kept."""
    words, starts = split_words(texts, lower=True)
    hashes = hash_words(words, lambda distinct: pc.utf8_trim(distinct, _EDGES))
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    shift = np.uint64(64 - bits)
    found_text, found = [text], [mix(hashes) >> shift]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        found_text.append(text[gap:][same])
        found.append(combine(hashes[:-gap][same], hashes[gap:][same], gap) >> shift)
    return np.concatenate(found_text), np.concatenate(found).astype(np.int64)


def distinct_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each feature once per text, with value 1, sorted by text."""
    text, feature = ngram_features(texts)
    both = np.unique((text << FEATURE_BITS) | feature)
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1), np.ones(len(both), np.float32)


@dataclass
class ToxicityModel:
    """Non-zero weights of the features, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from Arrow texts to probabilities; a text without words gets the bias alone."""
        dense = np.zeros(1 << FEATURE_BITS, np.float32)
        dense[self.features] = self.weights

        def score(texts: pa.Array) -> np.ndarray:
            text, feature = ngram_features(texts)
            used = dense[feature] != 0
            both = np.unique((text[used] << FEATURE_BITS) | feature[used])
            total = np.bincount(both >> FEATURE_BITS, weights=dense[both & ((1 << FEATURE_BITS) - 1)],
                                minlength=len(texts))
            return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))

        return score


def fit_ftrl(samples: list[tuple[int, np.ndarray, np.ndarray]], alpha: float = 0.5, beta: float = 1.0,
             l1: float = 8.0, l2: float = 1.0, epochs: int = 3, seed: int = 7) -> ToxicityModel:
    """FTRL-proximal logistic regression over ``(label, features, values)`` rows, one row at a time.

    Without rows the model scores every text 0.5.
    """
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size), np.zeros(size)
    bias_z = bias_n = bias = 0.0
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(samples)):
            label, at, _ = samples[i]
            z_at, n_at = z[at], n[at]
            w = np.where(np.abs(z_at) > l1, (np.sign(z_at) * l1 - z_at) / ((beta + np.sqrt(n_at)) / alpha + l2), 0.0)
            p = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30)))
            g = p - label
            z[at] = z_at + g - (np.sqrt(n_at + g * g) - np.sqrt(n_at)) / alpha * w
            n[at] = n_at + g * g
            # The bias is one more coordinate, without the L1 term.
            bias_z += g - (np.sqrt(bias_n + g * g) - np.sqrt(bias_n)) / alpha * bias
            bias_n += g * g
            bias = -bias_z / ((beta + np.sqrt(bias_n)) / alpha)
    kept = np.flatnonzero(np.abs(z) > l1)
    weights = (np.sign(z[kept]) * l1 - z[kept]) / ((beta + np.sqrt(n[kept])) / alpha + l2)
    return ToxicityModel(kept.astype(np.int32), weights.astype(np.float32), float(bias))


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model of ``labels.toxic``, fitted on at most ``rows`` labelled documents."""
    return fit_ftrl(labelled_features(documents, labels, "toxic", distinct_features, rows))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` plus ``score`` (0 to 1) and ``predicted`` (1 if the score reaches ``threshold``).

    One result row for every input row, repeated rows and null ids included; a null text counts as
    empty. Columns already named ``score`` or ``predicted`` are replaced.
    """
    kept = documents.drop("score", "predicted")
    fields = StructType([*kept.schema, StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            for part in text_chunks(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scorer(part.column("text")))],
                                                 names=[*part.schema.names, "score"])

    return kept.mapInArrow(score, fields).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; documents whose id falls into bucket 2 of 4 are held out of the fit."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(id_bucket(4) != 2)
    model = fit_toxicity(documents, labels)
    return (score_toxicity(documents, model)
            .select("doc_id", (id_bucket(4) == 2).alias("held_out"), "score", "predicted"))
