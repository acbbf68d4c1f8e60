"""Which documents the similarity join compares with each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from metricgate.llm.near_duplicates import folded, possible_links, set_digests, sketch_components, sketches


def made_up_texts(count: int, common: int) -> list[str]:
    """Invented texts of 450 random words, of which the first ``common`` are the same in all."""
    draw = np.random.default_rng(5)
    start = [f"w{i}" for i in draw.integers(0, 5000, common)]
    return [" ".join(start + [f"w{i}" for i in draw.integers(0, 5000, 450 - common)]) for _ in range(count)]


def test_common_passages_alone_make_no_clusters(spark):
    texts = made_up_texts(60, common=150)
    # Two copies with one more word each are the only links.
    texts += [texts[0] + " more", texts[1] + " more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    nodes = set_digests(docs, 5, 80).withColumnRenamed("n_shingles", "size").localCheckpoint()
    keys = nodes.select("doc_id", F.explode("keys").alias("key")).groupBy("key").count()
    assert keys.agg(F.max("count")).first()[0] > 10
    node = {r["doc_id"]: r["node"] for r in nodes.collect()}
    links = {(r["a"], r["b"]) for r in possible_links(nodes, 80).collect()}
    assert links == {tuple(sorted((node[i], node[60 + i]), reverse=True)) for i in (0, 1)}


def test_sketches_differ_in_no_more_bits_than_their_sets():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 1 << 63, 3000).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[a:b], draw.integers(0, 1 << 63, n).astype(np.uint64)]))
            for a, b, n in [(0, 3000, 0), (0, 2900, 40), (500, 2500, 10), (0, 100, 0), (5, 101, 3), (0, 1, 0), (0, 0, 0)]]
    made = sketches(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    words = folded(made, np.arange(len(sets)), 8)
    for one in range(len(sets)):
        for other in range(one):
            width = min(len(made[one].as_py()), len(made[other].as_py()))
            both = folded(made, np.array([one, other]), width)
            for pair in (both, words[[one, other]]):
                assert np.bitwise_count(pair[0] ^ pair[1]).sum() <= len(np.setxor1d(sets[one], sets[other]))
    assert list(sketch_components(np.array([1, 1, 1, 2, 2, 3, 3]), np.array([len(s) for s in sets]), made, 80)[:5]) == [0, 0, 2, 3, 3]
    assert isinstance(made, pa.BinaryArray)
