"""Each text operator against a brute-force version on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from metricgate.llm import (bpe, fingerprints, language_model, licenses, near_duplicates, packing, quality, repeats,
                            rules, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, common string"


def made_up_texts() -> list[str | None]:
    """Invented texts: nulls, blanks, copies, near copies, shared passages, long repeats and other scripts."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice(["ta", "no", "ri", "Le", "mu", "é", "ß"]) for _ in range(draw.randint(1, 4)))
    passage = [word() for _ in range(45)]
    texts: list[str | None] = [None, "", " \n\t", "one", "one two", "x " * 400, "漢字 かな\n漢字 かな", "a\x0bb\x85c\xa0d e"]
    for _ in range(60):
        words = [word() for _ in range(draw.randint(3, 260))]
        if draw.random() < 0.4:
            at = draw.randrange(len(words))
            words[at:at] = passage[draw.randrange(20):]
        texts.append(" ".join(words))
        for _ in range(draw.choice([0, 0, 1, 3])):
            changed = list(words)
            for _ in range(draw.randint(0, max(1, len(words) // 60))):
                changed[draw.randrange(len(changed))] = word()
            texts.append("\n".join([" ".join(changed[:9]), " ".join(changed[9:])]))
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(7 * i % 1009, text, "en", f"host{i % 2}" if i % 5 else None, None, "mine", "mine") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(documents) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in documents.collect()}


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def words_of(text: str) -> list[bytes]:
    return text.encode().split()


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 50)])
def test_components_equal_those_of_all_pairs(documents, texts, words, percent, monkeypatch):
    sets = {}
    for i, text in texts.items():
        w = words_of("".join(c.lower() if c.isascii() else c for c in text))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(len(w) - words + 1, min(len(w), 1)))}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    expected = {i: (len(sets[i]), group[i]) for i in sets}
    # The second time even small clusters are dealt over several tasks, and few links are connected in rounds.
    for limit in (near_duplicates._TASK_DOCUMENTS, 2):
        monkeypatch.setattr(near_duplicates, "_TASK_LINKS", 0 if limit == 2 else near_duplicates._TASK_LINKS)
        monkeypatch.setattr(near_duplicates, "_TASK_DOCUMENTS", limit)
        monkeypatch.setattr(near_duplicates, "_FIRST_PIVOTS", min(limit, 32))
        got = by_id(near_duplicates.near_duplicates(documents, words, percent))
        assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == expected


def test_repeated_windows_are_removed_but_for_the_first(documents, texts):
    got, seen = by_id(repeats.remove_repeats(documents)), set()
    for i in sorted(texts):
        w = words_of(texts[i])
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            gone.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (len(w), len(gone), kept)


def test_counts_inside_documents(documents, texts):
    for i, row in by_id(rules.text_measures(documents)).items():
        w, places = words_of(texts[i]), {}
        for k in range(len(w) - 7):
            places.setdefault(tuple(w[k:k + 8]), []).append(k)
        repeated = {p for at in places.values() if len(at) > 1 for k in at for p in range(k, k + 8)}
        lines = [line for line in texts[i].split("\n") if words_of(line)]
        assert (row["n_words"], row["n_repeat_words"], row["n_dup_lines"], row["word_chars"]) == (
            len(w), len(repeated), len(lines) - len(set(lines)), sum(len(x.decode()) for x in w))


def test_rules_remove_common_lines_and_decide(documents, texts):
    most, hosts = 1, {r["doc_id"]: r["source"] or "" for r in documents.collect()}
    plain = lambda line: "".join(line.translate({c: None for c in b" \t\x0b\x0c\r"})).lower()
    holders = Counter((hosts[i], line) for i, text in texts.items() for line in {plain(x) for x in text.split("\n")} - {""})
    got = by_id(rules.apply_rules(documents, most))
    assert len(got) == len(texts) and {r["kept"] for r in got.values()} == {True, False}
    for i, row in got.items():
        lines = texts[i].split("\n")
        common = [line for line in lines if holders[hosts[i], plain(line)] > most]
        lost, chars = sum(len(plain(line)) for line in common), sum(len(x.decode()) for x in words_of(texts[i]))
        failed = row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        assert (row["clean_text"] or "") == "\n".join(line for line in lines if line not in common)
        assert (row["n_symbols"], row["common_chars"], row["base_failed"], row["kept"]) == (
            sum(texts[i].count(c) for c in "#*$%&|<>"), lost, failed, not failed and 2 * lost <= chars)


def test_rules_with_repeated_and_missing_ids(spark):
    # Made-up pages: a menu that 12 rows share; ids are missing or the same.
    rows = [(None if i % 2 else 1, f"Home | About\nown line {i}", "a", "mine") for i in range(12)] + [(None, None, None, "mine")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, common string")
    assert sorted(r["clean_text"] or "" for r in rules.apply_rules(frame).collect()) == sorted(
        ["", *[f"own line {i}" for i in range(12)]])
    assert {r["common"] for r in rules.remove_common_lines(frame).collect()} == {"mine"}


def test_lines_common_on_a_host_are_removed(spark):
    rows = [(i, f"Home | About\nown line {i}", "a" if i < 20 else "b") for i in range(25)]
    cleaned = by_id(rules.remove_common_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(cleaned[i]["text"] == (f"own line {i}" if i < 20 else rows[i][1]) for i in range(25))


def test_a_common_line_stays_common_on_a_large_host(spark):
    # Made-up pages: 30 of 4,000 documents share a banner.
    rows = [(i, f"Subscribe now\nown line {i}" if i < 30 else f"own line {i}", "a") for i in range(4000)]
    cleaned = by_id(rules.remove_common_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(cleaned[i]["text"] == f"own line {i}" for i in range(4000))


def test_encoding_equals_the_tokenizers_library(documents, texts):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(bpe.word_tokenizer())
    for i, row in by_id(bpe.encode_documents(documents, bpe.word_tokenizer())).items():
        ids = reference.encode(texts[i], add_special_tokens=False).ids
        assert row["ids"] == ids and row["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_packed_pieces_fill_sequences_without_gaps(documents, texts):
    ids = {r["doc_id"]: r["ids"] + [1] for r in bpe.encode_documents(documents, bpe.word_tokenizer()).collect()}
    rows = sorted(packing.pack_documents(documents, bpe.word_tokenizer(), 64).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    filled = Counter()
    for r in rows:
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert np.frombuffer(r["ids"], "<u4").tolist() == piece and r["start"] == 64 * r["piece"]
    assert max(filled.values()) <= 64 and sum(filled.values()) == sum(map(len, ids.values()))


def test_checksums_of_packed_pieces(spark, documents, scratch):
    ids = {r["doc_id"]: r["ids"] + [1] for r in bpe.encode_documents(documents, bpe.word_tokenizer()).collect()}
    documents.write.parquet(f"{scratch}/documents.parquet")
    rows = packing.packed_documents(spark, scratch).collect()
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))
    for r in rows:
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(piece, "<u4").tobytes())


def test_bin_completion_beats_best_fit():
    counts = np.bincount([6, 5, 4, 4, 3, 3, 3, 2], minlength=11)
    assert sum(times for _, times in packing.plan_sequences(counts, 10)) == 3


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """By trying every sequence for every piece."""
    best = len(lengths)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= lengths[i]:
                place(i + 1, rooms[:k] + [rooms[k] - lengths[i]] + rooms[k + 1:])
        place(i + 1, rooms + [capacity - lengths[i]])

    place(0, [])
    return best


def test_plans_have_the_fewest_sequences():
    draw = random.Random(4)
    cases = [([12, 8, 7, 7, 5, 5, 5, 4, 4, 3], 20)]
    cases += [(sorted(draw.choices(range(1, 24), k=draw.randint(1, 9)), reverse=True), 24) for _ in range(150)]
    for lengths, capacity in cases:
        plan = packing.plan_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
        assert Counter(n for filling, times in plan for n in filling * times) == Counter(lengths)
        assert all(sum(filling) <= capacity for filling, _ in plan)
        assert sum(times for _, times in plan) == fewest_sequences(lengths, capacity)


def test_sets_cut_from_full_sequences_fill_them_again():
    draw = np.random.default_rng(5)
    lengths = [np.diff([0, *np.sort(draw.choice(np.arange(1, 4096), 5, replace=False)), 4096]) for _ in range(40)]
    plan = packing.plan_sequences(np.bincount(np.concatenate(lengths), minlength=4097))
    assert sum(times for _, times in plan) == 40


def test_winnowing_chooses_the_rightmost_smallest_hash(documents):
    rows = documents.select("doc_id", fingerprints.fingerprint(documents["text"]).alias("own")).withColumns(
        {"at": fingerprints.positions(fingerprints.F.col("own")), "like": fingerprints.likeness(
            fingerprints.F.col("own"), fingerprints.F.col("own"))})
    for row in rows.collect():
        steps = np.diff(row["at"])
        assert row["like"] == 1.0 and (steps > 0).all() and (steps <= fingerprints.WINDOW_GRAMS).all()


def test_fingerprints_hold_the_smallest_hash_of_each_window(spark, documents, texts):
    """Compared with plain Python over the hashes of all grams, taken one gram at a time."""
    F = fingerprints.F
    grams = documents.select("doc_id", fingerprints.runs(fingerprints.hashed(fingerprints.words_of(
        documents["text"])), fingerprints.GRAM_WORDS).alias("grams"), fingerprints.fingerprint(documents["text"]).alias("own"))
    for row in grams.withColumn("at", fingerprints.positions(F.col("own"))).collect():
        found, hashes = set(), [h >> 27 for h in row["grams"]]
        for k in range(max(len(hashes) - fingerprints.WINDOW_GRAMS + 1, min(len(hashes), 1))):
            window = range(k, min(k + fingerprints.WINDOW_GRAMS, len(hashes)))
            found.add(min(window, key=lambda at: (hashes[at], -at)))
        assert row["at"] == sorted(found)
        assert len(hashes) == max(len(words_of(texts[row["doc_id"]])) - 4, min(len(words_of(texts[row["doc_id"]])), 1))


def test_edited_texts_take_their_end_from_the_next_document(spark, documents, texts, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    got, ids = by_id(fingerprints.document_fingerprints(spark, scratch)), sorted(texts, reverse=True)
    assert len(got) == len(ids)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + texts[following][:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and got[i]["n_chars"] == len(texts[i])
        own, other = ({int(x) >> 27 for x in got[k]["fingerprint"].split()} for k in (i, following))
        assert got[i]["near_next"] == pytest.approx(len(own & other) / len(own | other) if own | other else 1.0)


def test_licences_are_found_inside_texts(spark):
    rows = [(1, "Some words\nReleased under the MIT license\nmore"), (2, "a licence to kill"), (3, None), (4, licenses.TEMPLATES[5][1])]
    found = by_id(licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["licenses"][0]["license"] for i, r in found.items()} == {1: "MIT", 4: "MIT"}


def test_notices_inside_lines_and_the_nearest_licence(spark):
    # Made-up sentences around public licence texts.
    around = "We wrote this tool over a long winter. {} Please send us your questions and ideas."
    rows = [(0, "MIT", "Released under the MIT License.")] + [(i, *t) for i, t in enumerate(licenses.TEMPLATES, 1)]
    found = by_id(licenses.find_licenses(spark.createDataFrame(
        [(i, around.format(" ".join(text.split()))) for i, _, text in rows], "doc_id long, text string")))
    assert {i: found[i]["licenses"][0]["license"] for i in found} == {i: name for i, name, _ in rows}


def test_classifiers_learn_and_keep_every_row(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choice("abcdefgh") * 3 for _ in range(30)) + " vile" * (i % 3 == 0) + " !!##" * (i % 4)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None), (5, rows[5][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), i % 4) for i in range(400)] + [(1, None, None)], "doc_id long, toxic int, quality int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(scored) == 602
    assert np.mean([r["predicted"] == (r["doc_id"] % 3 == 0) for r in scored if r["doc_id"] and r["doc_id"] >= 400]) > 0.95
    graded = quality.grade_documents(docs, quality.fit_quality(docs, labels), good=2).collect()
    right = [r["kept"] == (r["doc_id"] % 4 >= 2) for r in graded if r["doc_id"] and r["doc_id"] >= 400]
    assert len(graded) == 602 and np.mean(right) > 0.9


def test_model_probabilities_are_normalised_and_beat_word_counts(documents, texts):
    pairs = np.array([[0, 90, 10], [80, 0, 20], [50, 50, 0]])
    left, right = np.nonzero(pairs)
    table = language_model.train_pairs(left, right, pairs[left, right], (3, 3), passes=800_000).table()
    assert np.allclose(np.exp(table).sum(1), 1) and table[0, 1] > table[0, 0] and table[1, 0] > table[1, 1]
    rows = by_id(language_model.score_texts(documents, language_model.fit_language_model(documents)))
    counts = Counter(w for t in texts.values() for w in [*words_of("".join(c.lower() if c.isascii() else c for c in t)), None])
    total = sum(counts.values())
    for i, text in texts.items():
        tokens = [*words_of("".join(c.lower() if c.isascii() else c for c in text)), None]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["n_known"] == rows[i]["n_tokens"] == len(tokens)


@pytest.mark.parametrize("words", [language_model.FREQUENT_WORDS, 1500])
def test_chances_of_all_words_after_a_word_sum_to_one(spark, documents, texts, words):
    model = language_model.fit_language_model(documents, words)
    lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text)
    distinct = sorted({w.decode() for text in texts.values() for w in words_of(lower(text))})
    assert len(distinct) > 1500
    # For every class a made-up word that no text holds.
    ending = lambda word: int(language_model.coded_words(language_model.pa.array([word]))[1][0])
    unseen = {}
    for i in range(20_000):
        word = "#" + chr(0x4E00 + i % 141) + chr(0x4E00 + i // 141)
        if len(unseen) == language_model.CLASSES:
            break
        unseen.setdefault(ending(word), word)
    assert len(unseen) == language_model.CLASSES
    known = next(w for w in distinct if len(w) > 3)
    # The chance of a word is that of a text that goes on with it, less what the text's end adds.
    tables = model.tables
    following = [*distinct, *unseen.values()]
    asked = [known] + [f"{known} {w}" for w in following]
    scores = {i: r["score"] for i, r in by_id(language_model.score_texts(
        spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model)).items()}

    def symbol(word: str) -> int:
        at = int(language_model.lookup(tables.vocabulary.words, language_model.hash_strings(language_model.pa.array([word])))[0])
        if at >= 0 and tables.vocabulary.group[at] == language_model.NAMED:
            return int(tables.vocabulary.member[at])
        return language_model.END + 1 + ending(word)

    end = lambda word: float(tables.symbols[symbol(word), language_model.END])
    first = scores[0] - end(known)
    chances = [10 ** (scores[i] - first - end(word)) for i, word in enumerate(following, 1)]
    assert sum(chances) + 10 ** end(known) == pytest.approx(1, abs=1e-3)


def test_a_model_scores_several_tables(documents):
    model = language_model.fit_language_model(documents)
    first, second = (by_id(language_model.score_texts(documents, model)) for _ in range(2))
    assert first == second and len(first) == len(TEXTS)


def test_empty_tables(empty):
    file = bpe.word_tokenizer()
    for frame in (near_duplicates.near_duplicates(empty), repeats.remove_repeats(empty), bpe.encode_documents(empty, file),
                  packing.pack_documents(empty, file), licenses.find_licenses(empty), rules.remove_common_lines(empty),
                  toxicity.score_toxicity(empty, toxicity.fit_ftrl([])), quality.grade_documents(empty, quality.fit_ordinal([])),
                  language_model.score_texts(empty, language_model.fit_language_model(empty))):
        assert frame.count() == 0
    assert fingerprints.beside_next(empty)[0].count() == 0
