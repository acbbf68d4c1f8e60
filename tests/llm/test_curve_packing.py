"""Token ids from the library, the Hilbert curve, and packing along it."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from metricgate.llm import curve_packing
from metricgate.llm.bpe import word_tokenizer
from metricgate.llm.token_ids import TextEncoder


def odd_texts() -> list[str | None]:
    """Made-up texts of letters, signs, white space and special tokens in any order."""
    draw = random.Random(1)
    pool = [chr(c) for c in range(1, 0x250)] + list("'stredvmlTR \n<|>|<9") * 15
    pool += ["<|endoftext|>", "<|EndOfText|>", "Σ", "̇", "́", "　", " ", "漢", "×", "÷", "ß", "ẞ", "İ"]
    return [None, ""] + ["".join(draw.choice(pool) for _ in range(draw.randint(0, 60))) for _ in range(4000)]


def test_ids_equal_those_of_whole_texts():
    encoder, texts = TextEncoder(word_tokenizer()), odd_texts()
    texts += [f"{chr(c)}a{chr(c)}" for c in range(1, 0x3000)]
    want = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(pa.array(texts)).to_pylist()] == [w.ids for w in want]
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []


@pytest.mark.parametrize("dimensions,bits", [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_once_in_single_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = curve_packing.hilbert_key(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def packed(documents, capacity):
    rows = curve_packing.pack_along_curve(documents, word_tokenizer(), capacity).collect()
    return sorted(rows, key=lambda r: (r["sequence_id"], r["offset"]))


def test_every_token_is_packed_once_and_only_powers_of_two_are_short(spark):
    texts = odd_texts()[:400] + ["word " * 900] * 3
    documents = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    encoder, pieces, filled = TextEncoder(word_tokenizer()), defaultdict(list), defaultdict(int)
    for r in packed(documents.repartition(5), 256):
        assert r["offset"] == filled[r["sequence_id"]] and r["length"] == len(r["ids"]) // 4 > 0
        filled[r["sequence_id"]] += r["length"]
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"]), r["doc_tokens"]))
    for i, ids in enumerate(encoder.encode(pa.array(texts)).to_pylist()):
        whole = ids + b"\2\0\0\0"
        assert b"".join(p for _, p, _ in sorted(pieces[i])) == whole and {n for *_, n in pieces[i]} == {len(whole) // 4}
        assert [s for s, *_ in sorted(pieces[i])] == np.cumsum([0, *(len(p) // 4 for _, p, _ in sorted(pieces[i]))])[:-1].tolist()
    lengths = [filled[s] for s in sorted(filled)]
    short = [n for n in lengths if n != 256]
    assert all(n & (n - 1) == 0 for n in short) and len(short) == len(set(short)) and lengths[:len(lengths) - len(short)] == [256] * (len(lengths) - len(short))


def test_alike_documents_share_sequences(spark):
    # Made-up documents on two subjects, in turns.
    draw = random.Random(6)
    subjects = ["sun moon star sky night comet orbit".split(), "bread salt flour oven butter yeast dough".split()]
    rows = [(i, " ".join(draw.choices(subjects[i % 2], k=60))) for i in range(300)]
    subjects_in = defaultdict(set)
    for r in packed(spark.createDataFrame(rows, "doc_id long, text string"), 512):
        subjects_in[r["sequence_id"]].add(r["doc_id"] % 2)
    assert sum(len(s) == 2 for s in subjects_in.values()) <= len(subjects_in) / 5


def test_repeated_documents_without_ids_and_an_empty_table(spark):
    rows = spark.createDataFrame([(None, None)] * 3 + [(1, "a b")] * 2, "doc_id long, text string")
    got = packed(rows, 8)
    assert sum(r["length"] for r in got) == 9 and sorted(r["sequence_id"] for r in got)[0] == 0
    assert packed(rows.limit(0), 8) == []
