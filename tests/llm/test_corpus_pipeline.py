"""Each stage of the corpus pipeline on small made-up documents, and the whole of it on a small table."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from metricgate.llm import bpe
from metricgate.sources.tables import table_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def frame(spark, texts: dict):
    return spark.createDataFrame([(i, t, "en", "a", None if t is None else len(t)) for i, t in texts.items()], SCHEMA)


def some_words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(count)]


@pytest.mark.parametrize("stage,label", [(corpus_pipeline.drop_toxic, "toxic"), (corpus_pipeline.drop_low_quality, "quality")])
def test_classifier_stages_drop_what_they_reject(spark, scratch, stage, label):
    # Made-up documents, every third with an offending word; the labels cover the first 400.
    texts = {i: " ".join(some_words(i, 30) + ["vile!!##"] * 3 * (i % 3 == 0)) for i in range(600)}
    bad = 1 if label == "toxic" else 0
    spark.createDataFrame([(i, bad if i % 3 == 0 else 1 - bad) for i in range(400)], f"doc_id long, {label} int").write.parquet(
        table_path(scratch, "labels"))
    documents = frame(spark, texts)
    left = stage(spark, documents, scratch)
    ids = {r["doc_id"] for r in left.collect() if r["text"] == texts[r["doc_id"]]}
    assert left.schema == documents.schema
    assert np.mean([(i in ids) == (i % 3 != 0) for i in range(400, 600)]) > 0.95


def test_one_of_each_group_of_near_copies_stays(spark, scratch):
    words = some_words(1, 200)
    texts = {5: " ".join(words), 3: " ".join(words[:-1] + ["changed"]), 9: " ".join(words), 4: " ".join(some_words(2, 200)),
             7: None, 8: "", 10: ""}
    left = corpus_pipeline.drop_near_copies(spark, frame(spark, texts), scratch)
    assert {r["doc_id"] for r in left.collect()} == {3, 4, 7, 8, 10}


def test_repeated_passages_are_cut(spark, scratch):
    passage, own, other = some_words(3, 60), some_words(4, 30), some_words(5, 30)
    texts = {1: " ".join(own + passage), 2: " ".join(other + passage), 3: " ".join(passage), 4: None, 5: "a\n b"}
    left = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.cut_repeats(spark, frame(spark, texts), scratch).collect()}
    cut = " ".join(other)
    assert left == {1: (texts[1], len(texts[1])), 2: (cut, len(cut)), 4: (None, None), 5: ("a\n b", 4)}


def test_the_pipeline_packs_what_its_stages_keep(spark, small_dir):
    """Every piece belongs to an input document, sequences have no gaps, and no document is longer than it was."""
    documents = spark.read.parquet(table_path(small_dir, "documents"))
    longest = {r["doc_id"]: len(r["ids"]) + 1 for r in bpe.encode_documents(documents, bpe.word_tokenizer()).collect()}
    filled, packed = {}, {}
    for r in corpus_pipeline.run(spark, small_dir).orderBy("sequence_id", "offset").collect():
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
        packed[r["doc_id"]] = packed.get(r["doc_id"], 0) + r["length"]
    assert max(filled.values()) <= 4096 and 0 < len(packed) < len(longest)
    assert all(length <= longest[i] + 5 for i, length in packed.items())
