"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts a word from the one before it, in two steps. The first step
chooses among the most frequent words, the end of a text, and classes of words
with the same last two letters. The second chooses a word of the class; the
rarest words of a class are one choice together, and have their share of it by
their counts. In both steps the product of two learned vectors and a bias is
the score of a choice, and batched matrix products normalise the scores.

Spark counts which words follow each other in the whole training corpus. The
vectors are trained on these counts with noise-contrastive estimation: one task
for each class, then the first step. More text brings more words with vectors
of their own, more pairs and more training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricgate.llm.samples import id_bucket
from metricgate.llm.words import hash_strings, split_words, text_chunks
from metricgate.session import work_dir
from metricgate.sources.tables import store_table, table_path

WORD_SYMBOLS = 1000
CLASSES = 255
# Choices of the first step: frequent words, the end of a text, then the classes.
# The end also stands before the first word of a text.
END = WORD_SYMBOLS
SYMBOLS = WORD_SYMBOLS + 1 + CLASSES
# Frequent words and the end are a group of their own after the classes.
NAMED = CLASSES
# At most so many words have vectors, which every task holds; counts of the others are joined.
FREQUENT_WORDS = 100_000
CLASS_VECTOR = 8
TRAINING_TASKS = 64
SMOOTHING = 0.1
_MEMBER_BITS = 20


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of each distinct word, the distinct word at each place, and the starts of the texts."""
    words, starts = split_words(texts, lower=True)
    coded = words.dictionary_encode()
    distinct = coded.dictionary
    hashes = hash_strings(distinct) if len(distinct) else np.zeros(0, np.uint64)
    endings = hash_strings(pc.utf8_slice_codeunits(distinct, -2)) if len(distinct) else hashes
    return hashes, (endings % np.uint64(CLASSES)).astype(np.int64), np.asarray(coded.indices, np.int64), starts


def lookup(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted hash in the ascending ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


@dataclass
class Vocabulary:
    """The words with vectors in ascending order of their hashes, and their group and place in it.

    In a class, place 0 is for all words that are not in the vocabulary.
    """

    words: np.ndarray
    counts: np.ndarray
    group: np.ndarray
    member: np.ndarray
    sizes: np.ndarray


def choose_vocabulary(words: np.ndarray, counts: np.ndarray, classes: np.ndarray) -> Vocabulary:
    """Places for ``words``, which come with the most frequent one first."""
    group = np.where(np.arange(len(words)) < WORD_SYMBOLS, NAMED, classes)
    sizes = np.bincount(group, minlength=NAMED + 1)
    by_group = np.argsort(group, kind="stable")
    member = np.empty(len(words), np.int64)
    member[by_group] = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    member += group != NAMED
    sizes = sizes + 1
    sizes[NAMED] = WORD_SYMBOLS + 1
    order = np.argsort(words)
    return Vocabulary(words[order], counts[order], group[order], member[order], sizes)


def token_pairs(hashes: np.ndarray, classes: np.ndarray, codes: np.ndarray, starts: np.ndarray,
                vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The symbol before each token, the token's group and place in it, and its text; each text ends with an end token."""
    at = lookup(vocabulary.words, hashes)
    group, member = classes, np.zeros(len(hashes), np.int64)
    if len(vocabulary.words):
        group, member = np.where(at >= 0, vocabulary.group[at], classes), np.where(at >= 0, vocabulary.member[at], 0)
    lengths = np.diff(starts)
    text = np.repeat(np.arange(len(lengths)), lengths + 1)
    inside = np.ones(len(text), bool)
    inside[starts[1:] + np.arange(len(lengths))] = False
    groups, members = np.full(len(text), NAMED), np.full(len(text), END)
    groups[inside], members[inside] = group[codes], member[codes]
    symbols = np.where(groups == NAMED, members, END + 1 + groups)
    return np.concatenate([[END], symbols[:-1]])[:len(text)], groups, members, text


@dataclass
class Factors:
    """Score of choice ``j`` after symbol ``i``: ``before[i] @ after[j] + bias[j] - norm[i]``, a natural log-probability."""

    before: np.ndarray
    after: np.ndarray
    bias: np.ndarray
    norm: np.ndarray

    def table(self) -> np.ndarray:
        return self.before @ self.after.T + self.bias - self.norm[:, None]


def train_pairs(left: np.ndarray, right: np.ndarray, times: np.ndarray, shape: tuple[int, int], size: int = 24,
                passes: int = 4, batch: int = 2048, noise: int = 8, rate: float = 0.15, seed: int = 5) -> Factors:
    """Learn how likely each choice (``right``) is after each symbol (``left``) from the number of times of each pair.

    ``passes`` times as many pairs are drawn, by their times, as there are different ones.
    """
    draw = np.random.default_rng(seed)
    unigram = np.bincount(right, weights=times, minlength=shape[1]) + SMOOTHING
    unigram /= unigram.sum()
    before = draw.normal(0, 0.1, (shape[0], size)).astype(np.float32)
    after = draw.normal(0, 0.1, (shape[1], size)).astype(np.float32)
    bias = np.log(unigram).astype(np.float32)
    sums = [np.full((len(table), 1), 1e-2, np.float32) for table in (before, after, bias)]
    reached, noise_reached = np.cumsum(times), np.cumsum(unigram)
    log_noise = (np.log(unigram) + np.log(noise)).astype(np.float32)
    for _ in range(-(-passes * len(times) // batch)):
        pair = np.searchsorted(reached, draw.random(batch) * reached[-1], side="right").clip(max=len(times) - 1)
        others = np.searchsorted(noise_reached, draw.random((batch, noise))).clip(max=shape[1] - 1)
        words = np.concatenate([right[pair][:, None], others], 1)
        vectors, context = after[words], before[left[pair]]
        score = np.einsum("bd,bkd->bk", context, vectors) + bias[words]
        # Each true word is told apart from noise words; the model's scores act as log-probabilities.
        slope = 1 / (1 + np.exp(-np.clip(score - log_noise[words], -30, 30)))
        slope[:, 0] -= 1
        for table, total, at, change in (
                (before, sums[0], left[pair], np.einsum("bk,bkd->bd", slope, vectors)),
                (after, sums[1], words.ravel(), (slope[:, :, None] * context[:, None, :]).reshape(-1, size)),
                (bias[:, None], sums[2], words.ravel(), slope.reshape(-1, 1))):
            order = np.argsort(at, kind="stable")
            first = np.flatnonzero(np.concatenate([[True], np.diff(at[order]) > 0]))
            rows, step = at[order][first], np.add.reduceat(change[order], first) / np.sqrt(batch)
            total[rows] += (step * step).mean(1, keepdims=True)
            table[rows] -= rate * step / np.sqrt(total[rows])
    norm = np.empty(shape[0], np.float32)
    # Some rows at a time, so that a class with very many words needs no large table.
    for start in range(0, shape[0], 64):
        scores = before[start:start + 64] @ after.T + bias
        top = scores.max(1)
        norm[start:start + 64] = top + np.log(np.exp(scores - top[:, None]).sum(1))
    return Factors(before, after, bias, norm)


@dataclass
class Tables:
    """What every scoring task holds; the size is bounded by ``FREQUENT_WORDS``, whatever the corpus."""

    vocabulary: Vocabulary
    # log10 probability of each symbol (column) after each symbol (row).
    symbols: np.ndarray
    # The second step of all classes: choices stand one after the other, those of class c from first[c].
    classes: Factors
    first: np.ndarray
    # log10 of the room that words outside the vocabulary have in each class.
    rare_totals: np.ndarray

    def log_scores(self, before: np.ndarray, groups: np.ndarray, members: np.ndarray) -> np.ndarray:
        """log10 probability of each token, rare words of a class taken together."""
        named = groups == NAMED
        found = self.symbols[before, np.where(named, members, END + 1 + groups)]
        at = np.flatnonzero(~named)
        choice, context = self.first[groups[at]] + members[at], groups[at] * SYMBOLS + before[at]
        parts = self.classes
        inside = np.einsum("td,td->t", parts.before[context], parts.after[choice]) + parts.bias[choice] - parts.norm[context]
        found[at] += inside / np.float32(np.log(10))
        return found


@dataclass
class LanguageModel:
    """The tables of the model, the counts of all training words, and their totals."""

    tables: Tables
    counts: DataFrame
    tokens: int
    distinct: int
    texts: int


def fit_language_model(documents: DataFrame, words: int = FREQUENT_WORDS) -> LanguageModel:
    """Count the words and word pairs of all ``documents`` and train the model on them.

    The ``words`` most frequent words have vectors of their own.
    """
    spark = documents.sparkSession
    texts = documents.select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, size=1 << 24):
                hashes, classes, codes, _ = coded_words(part.column("text"))
                yield pa.record_batch({"word": hashes.view(np.int64), "class": classes,
                                       "n": np.bincount(codes, minlength=len(hashes))})

    counts = store_table(texts.mapInArrow(count, "word long, class long, n long").groupBy("word").agg(
        F.first("class").alias("class"), F.sum("n").alias("n")), work_dir(spark, "words"))
    ends = texts.count()
    frequent = counts.orderBy(F.desc("n"), "word").limit(words).toPandas()
    vocabulary = choose_vocabulary(frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy(),
                                   frequent["class"].to_numpy())
    totals = np.zeros((CLASSES, 2))
    for row in counts.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        totals[row[0]] = row[1], row[2]
    np.subtract.at(totals, frequent["class"].to_numpy(), np.stack([frequent["n"], np.ones(len(frequent))], 1))
    symbols, classes, first = _train(texts, vocabulary)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # Each class keeps room for one unseen word.
    rare = np.log10(totals[:, 0] + SMOOTHING * (totals[:, 1] + 1))
    return LanguageModel(Tables(vocabulary, symbols, classes, first, rare), counts,
                         tokens + ends, distinct + bool(ends), ends)


def _train(texts: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, Factors, np.ndarray]:
    """The symbol table, and the vectors of all classes with the place where each class begins."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    sizes = vocabulary.sizes

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                before, groups, members, _ = token_pairs(*coded_words(part.column("text")), shared.value)
                pairs, times = np.unique((groups * SYMBOLS + before) << _MEMBER_BITS | members, return_counts=True)
                yield pa.record_batch({"pair": pairs, "n": times})

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("pair")
        pairs, times = table.column("pair").to_numpy(), table.column("n").to_numpy()
        group, before = int(pairs[0] >> _MEMBER_BITS) // SYMBOLS, (pairs >> _MEMBER_BITS) % SYMBOLS
        members = pairs & ((1 << _MEMBER_BITS) - 1)
        if group == NAMED:
            sums, parts = np.bincount(before * (END + 1) + members, weights=times, minlength=SYMBOLS * (END + 1)), []
        else:
            found = train_pairs(before, members, times, (SYMBOLS, int(sizes[group])), CLASS_VECTOR, seed=group)
            sums = np.bincount(before, weights=times, minlength=SYMBOLS)
            parts = [found.before, found.after, found.bias, found.norm]
        return pa.table({"group": [group], "sums": [sums.tobytes()],
                         "parts": pa.array([[part.tobytes() for part in parts]], pa.list_(pa.binary()))})

    # A group has at most one row for each symbol and member, however large the corpus.
    # Training takes time, not space: the number of tasks is fixed, so that small groups are not put into one.
    groups = (texts.mapInArrow(pair, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
              .withColumn("key", F.expr(f"pair div {SYMBOLS << _MEMBER_BITS}")).repartition(TRAINING_TASKS, "key")
              .groupBy("key").applyInArrow(train, "group long, sums binary, parts array<binary>"))
    first = np.cumsum(sizes[:CLASSES]) - sizes[:CLASSES]
    choices = int(sizes[:CLASSES].sum())
    classes = Factors(np.zeros((CLASSES * SYMBOLS, CLASS_VECTOR), np.float32), np.zeros((choices, CLASS_VECTOR), np.float32),
                      np.zeros(choices, np.float32), np.zeros(CLASSES * SYMBOLS, np.float32))
    sums = np.zeros((SYMBOLS, SYMBOLS))
    # One row for each group, bounded like the vectors in it.
    for row in groups.collect():
        group, found = row["group"], np.frombuffer(row["sums"])
        if group == NAMED:
            sums[:, :END + 1] = found.reshape(SYMBOLS, -1)
            continue
        sums[:, END + 1 + group] = found
        before, after, bias, norm = (np.frombuffer(part, np.float32) for part in row["parts"])
        contexts = slice(group * SYMBOLS, (group + 1) * SYMBOLS)
        members = slice(first[group], first[group] + sizes[group])
        classes.before[contexts], classes.norm[contexts] = before.reshape(SYMBOLS, -1), norm
        classes.after[members], classes.bias[members] = after.reshape(-1, CLASS_VECTOR), bias
    left, right = np.nonzero(sums)
    table = train_pairs(left, right, sums[left, right], (SYMBOLS, SYMBOLS)).table()
    return (table / np.log(10)).astype(np.float32), classes, first


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every document.

    Both scores are log10 probabilities of the whole text with its end: the base from smoothed word
    counts, the other from the model. A null text counts as empty; each repeated row has its own result.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model.tables)
    end_score = float(np.log10(model.texts + SMOOTHING))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value
        log_counts = np.log10(tables.vocabulary.counts + SMOOTHING)
        for batch in batches:
            for part in text_chunks(batch):
                hashes, classes, codes, starts = coded_words(part.column("text"))
                before, groups, members, text = token_pairs(hashes, classes, codes, starts, tables.vocabulary)
                size = part.num_rows
                found = np.bincount(text, weights=tables.log_scores(before, groups, members), minlength=size)
                at = lookup(tables.vocabulary.words, hashes)
                frequent = at >= 0
                word_score = np.where(frequent, log_counts[at] if len(log_counts) else 0.0, 0.0)
                inside_class = np.where(frequent, 0.0, -tables.rare_totals[classes])
                owner = np.repeat(np.arange(size), np.diff(starts))
                rare = ~frequent[codes]
                both, times = np.unique(owner[rare] * max(len(hashes), 1) + codes[rare], return_counts=True)
                text_of, word = np.divmod(both, max(len(hashes), 1))
                lists = pa.array(np.searchsorted(text_of, np.arange(size + 1)).astype(np.int32))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_tokens": np.diff(starts) + 1,
                    "known": np.bincount(owner, weights=frequent[codes], minlength=size).astype(np.int64),
                    "base": np.bincount(owner, weights=word_score[codes], minlength=size),
                    "score": found + np.bincount(owner, weights=inside_class[codes], minlength=size),
                    "rare": pa.ListArray.from_arrays(lists, pa.array(hashes[word].view(np.int64))),
                    "times": pa.ListArray.from_arrays(lists, pa.array(times.astype(np.int64)))})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, n_tokens long, known long, base double, score double, "
               "rare array<bigint>, times array<bigint>")
    # The numbers are stored with the rows, so that every later read finds the same ones.
    rows = store_table(scored.withColumn("row", F.monotonically_increasing_id()), work_dir(spark, "scores"))
    rare = rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select(
        "row", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    # A word that training lacks counts 0; its score is part of the total from the start.
    unseen = float(np.log10(SMOOTHING))
    added = rare.join(model.counts.select("word", "n"), "word").groupBy("row").agg(
        F.sum("times").alias("more_known"),
        F.sum(F.col("times") * (F.log10(F.col("n") + SMOOTHING) - unseen)).alias("more"))
    rare_score = F.coalesce("more", F.lit(0.0)) + unseen * F.aggregate("times", F.lit(0).cast("bigint"), lambda a, b: a + b)
    whole = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    return rows.join(added, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0)) + int(model.texts > 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rare_score + end_score - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("score") + rare_score).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; those in bucket 0 of 10 by id are held out of the training."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    model = fit_language_model(documents.where(id_bucket(10) != 0))
    return score_texts(documents, model).select(
        "doc_id", (id_bucket(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
