"""Document fingerprints by winnowing.

Every run of five words gets a hash. From each window of four neighbouring
hashes the smallest is chosen, the rightmost of equal ones, and kept with its
position. Any passage of eight words that two documents share therefore leaves
at least one hash that both fingerprints hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricgate.llm.text_columns import hashed, let, over_runs, runs, words_of
from metricgate.sources.tables import table_path

GRAM_WORDS = 5
WINDOW_GRAMS = 4
# The low bits of a fingerprint entry hold the position, counted down from the largest.
_POSITION_BITS = 27
_LAST = (1 << _POSITION_BITS) - 1


def fingerprint(text: Column, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> Column:
    """The chosen hashes of a text in text order, each as one BIGINT with its position.

    A shorter text is a single gram, a text without words has an empty fingerprint.
    """
    # The smallest entry of a window has the smallest hash and, among equal ones, the last position.
    placed = F.transform(runs(hashed(words_of(text)), gram), lambda key, at: key.bitwiseAND(
        F.lit(~_LAST)).bitwiseOR(F.lit(_LAST) - at % _LAST))
    return F.array_distinct(over_runs(placed, window, lambda a, b: F.least(a, b)))


def gram_hashes(entries: Column) -> Column:
    """The distinct hashes of a fingerprint, without their positions."""
    return F.array_distinct(F.transform(entries, lambda entry: F.shiftright(entry, _POSITION_BITS)))


def positions(entries: Column) -> Column:
    """The word at which each chosen gram begins, from 0."""
    return F.transform(entries, lambda entry: F.lit(_LAST) - entry.bitwiseAND(F.lit(_LAST)))


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes of two fingerprints over all their hashes, 0 to 1; two empty ones are alike."""
    def share(a: Column, b: Column) -> Column:
        both = F.size(F.array_intersect(a, b))
        every = F.size(a) + F.size(b) - both
        return F.when(every == 0, F.lit(1.0)).otherwise(both / every)

    return let(gram_hashes(left), lambda a: let(gram_hashes(right), lambda b: share(a, b)))


def beside_next(documents: DataFrame, ranges: int | None = None) -> tuple[DataFrame, Window]:
    """Every document beside the next one in descending ``doc_id``, and a window over them.

    Documents are dealt into ranges of ids of about equal size. The largest document of each range
    also goes, marked ``guest``, to the end of the range above it (that of the highest to the lowest),
    so each range holds what its last document needs. Guests are to be dropped after the last use of
    the window. Equal ids are ordered by text; null ids come last.
    """
    spark = documents.sparkSession
    ranges = ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)] or [1.0]
    # At most one bound and one largest id per range reach the driver.
    bounds = documents.agg(F.percentile_approx("doc_id", steps, 10 * ranges)).first()[0] or []
    bounds = sorted(set(bounds))
    inside = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < F.col("doc_id"))) if bounds else F.lit(0)
    place = F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(inside)
    largest = sorted(documents.groupBy(place.alias("range")).agg(F.max("doc_id").alias("id")).collect())
    above = {row["id"]: largest[(i + 1) % len(largest)]["range"] for i, row in enumerate(largest) if row["id"] is not None}
    own = F.struct(place.alias("range"), F.lit(False).alias("guest"))
    to = F.create_map(*[F.lit(x) for pair in above.items() for x in pair]) if above else None
    both = own if to is None else None
    places = F.array(own) if both is not None else F.when(
        F.col("doc_id").isin(list(above)), F.array(own, F.struct(to[F.col("doc_id")].alias("range"), F.lit(True).alias("guest")))
    ).otherwise(F.array(own))
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    rows = documents.select("*", F.explode(places).alias("_place")).select(
        *documents.columns, F.col("_place.range").alias("range"), F.col("_place.guest").alias("guest"))
    return rows.withColumn("next_text", F.lead("text").over(order)), order


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy has its second half replaced by the beginning of the next document.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, order = beside_next(documents)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    return (rows.withColumn("own", fingerprint(F.col("text")))
            .withColumn("following", F.lead("own").over(order))
            .where(~F.col("guest"))
            .withColumn("edited_text", edited)
            .withColumn("edited", fingerprint(F.col("edited_text")))
            .select("doc_id", F.length("text").cast("long").alias("n_chars"),
                    F.sha2("edited_text", 256).alias("edited_sha256"),
                    F.array_join(F.col("own").cast("array<string>"), " ").alias("fingerprint"),
                    F.array_join(F.col("edited").cast("array<string>"), " ").alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                    likeness(F.col("own"), F.col("following")).alias("near_next")))
