"""Quality rules: repetition inside a document, and lines that many documents of a host share.

A line counts as common on its host when more than a fixed number of the host's
documents hold it, so a line that is common stays so however large the host
grows. Common lines are menus, notices and other page furniture; they are
removed, and a document that loses most of its text with them is rejected.
The host is the ``source`` of a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricgate.llm.text_columns import SPACES, hashed, let, runs, without, words_of
from metricgate.sources.tables import table_path

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A line is common if more documents of a host than this hold it.
LINE_DOCUMENTS = 10
# A document is depleted if common lines hold more than this share of its characters.
MAX_COMMON_SHARE = 0.5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")


def plain_lines(text: Column) -> Column:
    """The same lines in lower case and without white space, the form in which they are compared."""
    return F.array_remove(F.split(F.lower(without(F.coalesce(text, F.lit("")), SPACES.replace("\n", ""))), "\n"), "")


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """How many words stand in windows of ``size`` words that occur twice or more, the first included."""
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        pairs = let(ordered, lambda o: F.zip_with(
            o, F.slice(o, 2, F.size(o)), lambda a, b: F.when(a["key"] == b["key"], F.array(a["at"], b["at"]))))
        starts = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))))
        # Each start adds the words that the window before it didn't reach.
        return F.aggregate(
            starts, F.struct(F.lit(-size).alias("last"), F.lit(0).alias("words")),
            lambda sofar, at: F.struct(at.alias("last"), (sofar["words"] + F.least(F.lit(size), at - sofar["last"]))
                                       .alias("words")),
            lambda sofar: sofar["words"])

    return F.when(F.size(words) < size, F.lit(0)).otherwise(let(
        runs(hashed(words), size), lambda windows: F.when(
            F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered(windows))))


def text_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with the counts that the rules inside a document use; a null text counts as empty.

    Columns that already have the names of ``COUNTS`` or ``base_failed`` are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measures = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).cast("long").alias("n_repeat_words")))
    lines = let(text_lines(text), lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (documents.withColumn("_measures", measures)
            .withColumns({name: F.col(f"_measures.{name}") for name in ("n_words", "word_chars", "n_repeat_words")})
            .withColumns({"n_symbols": (F.length(text) - F.length(without(text, "#*$%&|<>"))).cast("long"), "n_dup_lines": lines})
            .withColumn("base_failed", failed).drop("_measures"))


def common_lines(documents: DataFrame, most: int = LINE_DOCUMENTS) -> DataFrame:
    """``_row`` (see ``row_key``) and ``_common``, the keys of its lines that are common on its host, where it has any.

    A row counts once for a line, however often it repeats it. Rows without a source form one host.
    """
    host = F.coalesce(F.col("source"), F.lit(""))
    keys = F.array_distinct(hashed(plain_lines(F.col("text"))))
    lines = documents.select(row_key().alias("_row"), host.alias("host"), F.explode(keys).alias("line"))
    # Sums are formed inside each task first, so a line with very many rows is no burden.
    frequent = (lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("holders"))
                .where(F.col("holders") > most).select("host", "line"))
    return lines.join(frequent, ["host", "line"]).groupBy("_row").agg(F.collect_set("line").alias("_common"))


def row_key() -> Column:
    """A hash of what decides about a row's common lines, so that null and repeated ids do no harm."""
    return F.xxhash64("doc_id", "source", "text")


def without_common(text: Column) -> Column:
    """A text without the lines whose keys are in ``_common``; other lines stay as they are."""
    return F.when(F.col("_common").isNull(), text).otherwise(F.array_join(F.filter(
        F.split(text, "\n"), lambda line: ~F.array_contains("_common", F.xxhash64(F.lower(without(line, SPACES))))), "\n"))


def remove_common_lines(documents: DataFrame, most: int = LINE_DOCUMENTS) -> DataFrame:
    """``documents`` without the lines that are common on their host; all other columns stay."""
    return (documents.withColumn("_row", row_key()).join(common_lines(documents, most), "_row", "left")
            .withColumn("text", without_common(F.col("text"))).select(*documents.columns))


def apply_rules(documents: DataFrame, most: int = LINE_DOCUMENTS) -> DataFrame:
    """Remove common lines, measure what is left and what repeats, and decide on every document.

    Returns ``doc_id``, ``clean_text`` (without common lines; null for a null text), the counts of
    ``text_measures``, ``common_chars`` (characters lost with common lines, white space not counted),
    ``base_failed`` and ``kept``. A document is kept if it passes the rules on its counts and is not
    depleted. One row for every input row; input columns other than the three used are not carried along.
    """
    # Each line's key and length travel in place of the text, which is only read again for ``clean_text``.
    sizes = F.transform(plain_lines(F.col("text")), lambda line: F.struct(
        F.xxhash64(line).alias("key"), F.length(line).alias("chars")))
    measured = text_measures(documents.select("doc_id", "text", "source")).withColumns({"_row": row_key(), "_lines": sizes})
    lost = F.when(F.col("_common").isNull(), F.lit(0)).otherwise(F.aggregate(
        "_lines", F.lit(0), lambda total, line: total + F.when(
            F.array_contains("_common", line["key"]), line["chars"]).otherwise(0)))
    return (measured.join(common_lines(documents, most), "_row", "left")
            .withColumns({"clean_text": without_common(F.col("text")), "common_chars": lost.cast("long")})
            .withColumn("kept", ~F.col("base_failed") & (F.col("common_chars") <= MAX_COMMON_SHARE * F.col("word_chars")))
            .select("doc_id", "clean_text", *COUNTS, "base_failed", "kept", "common_chars"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, whether it fails the rules on them, and whether it is kept."""
    return apply_rules(spark.read.parquet(table_path(tables_dir, "documents"))).drop("clean_text")
