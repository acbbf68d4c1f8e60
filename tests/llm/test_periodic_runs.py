"""Repetition runs against a search over all periods."""

from __future__ import annotations

import random

import numpy as np

from metricgate.llm.periodic_runs import collapse_runs, find_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run, by trying every period at every word."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((a, b, p) for (a, b), p in found.items())


def made_up_words(draw: random.Random) -> list[int]:
    """Invented word numbers with loops of all kinds, also loops of loops."""
    kinds = draw.choice([1, 2, 3, 5, 60])
    words = [draw.randrange(kinds) for _ in range(draw.randint(0, 90))]
    for _ in range(draw.randint(0, 3)):
        unit = [draw.randrange(kinds) for _ in range(draw.randint(1, 9))] + [0] * draw.choice([0, 0, 6])
        at = draw.randrange(len(words) + 1)
        words[at:at] = (unit * 12)[:draw.randint(1, 6 * len(unit))]
    return words


def test_runs_of_many_texts_at_once():
    draw = random.Random(8)
    texts = [made_up_words(draw) for _ in range(2000)]
    starts = np.cumsum([0, *map(len, texts)])
    got = find_runs(np.array([w for text in texts for w in text], np.int64), starts)
    want = [(a + at, b + at, p) for text, at in zip(texts, starts.tolist()) for a, b, p in all_runs(text)]
    assert sorted(map(tuple, got.tolist())) == sorted(want) and want


def test_long_loops_cost_little():
    one_word, long_period = np.zeros(300_000, np.int64), np.tile(np.random.default_rng(1).integers(0, 900, 5_000), 30)
    codes = np.concatenate([one_word, long_period])
    assert find_runs(codes, np.array([0, 300_000, 450_000])).tolist() == [[0, 300_000, 1], [300_000, 450_000, 5_000]]


def test_collapsed_texts(spark):
    draw = random.Random(2)
    texts = [None, "", " \n ", "one", "la " * 5, "la  " * 6, "ha\nha ho " * 4 + "é"]
    texts += [" ".join("abcdefgh"[w % 8] for w in made_up_words(draw)) for _ in range(200)]
    rows = spark.createDataFrame([(i % 150, text, "mine") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    got = sorted((r["doc_id"], r["n_words"], r["collapsed_text"], [tuple(x) for x in r["runs"]]) for r in collapse_runs(rows).collect())
    want = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words)
        gone = {k for a, b, p in runs for k in range(a + p, b)}
        want.append((i % 150, len(words), " ".join(w for k, w in enumerate(words) if k not in gone),
                     sorted(((a, b - a, p) for a, b, p in runs), key=lambda r: (r[0], r[2]))))
    assert got == sorted(want)
    assert collapse_runs(rows.limit(0)).count() == 0
