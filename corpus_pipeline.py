"""From raw documents to packed training sequences.

The stages drop toxic documents, drop documents of low quality, keep one
document of each group of near copies, cut passages that repeat an earlier one,
and pack what is left into sequences. Each stage is stored as Parquet and read
again by the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricgate.llm.bpe import word_tokenizer
from metricgate.llm.near_duplicates import near_duplicates
from metricgate.llm.packing import pack_documents
from metricgate.llm.quality import fit_quality, grade_documents
from metricgate.llm.repeats import remove_repeats
from metricgate.llm.toxicity import fit_toxicity, score_toxicity
from metricgate.session import work_dir
from metricgate.sources.tables import store_table, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not predict to be toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return score_toxicity(docs, fit_toxicity(docs, labels)).where("predicted = 0").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than not."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return grade_documents(docs, fit_quality(docs, labels)).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; documents without words stay."""
    others = near_duplicates(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 20 words or more that repeat an earlier one.

    A text that loses words has single spaces between the others. A document that loses all its words goes.
    """
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    cut = remove_repeats(docs).where(~changed | (F.col("n_removed") < F.col("n_words")))
    n_chars = F.when(changed, F.length("kept_text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumns({"text": text, "n_chars": n_chars}).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document, their checksum, and where they lie in the training sequences."""
    return pack_documents(docs, word_tokenizer()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), work_dir(spark, name))
    return docs
