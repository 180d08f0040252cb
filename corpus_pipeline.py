"""Turns a table of documents into packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept, and its result is written
before the next one reads it, so a lost executor costs no more than its stage.

Documents need the columns ``doc_id, text, lang, n_chars``.  Others are handed on as they are,
whatever their names, until packing.  Ids may be null or repeated: no stage but packing reads
them, and that one keeps them.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.llm import decontaminate, language_id, packing, personal_data, shingle_join
from planar.llm.queries import table, vocabulary
from planar.session import cut_lineage


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those in which no language has half the weight.

    Null and empty texts have no letter.  Fills in missing languages.  The model learns from
    the languages that are given; without any, no document stays.
    """
    model = language_id.learn(docs, vocabulary("piece_bpe_32k.model"))
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    found = language_id.identify(docs.select(others, "text"), model)
    kept = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5))
    new = {"text": F.col("text"), "lang": F.coalesce("others.lang", "lang_pred").alias("lang")}
    return kept.select(*(new[c] if c in new else F.col("others")[c].alias(c) for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share most of their runs of five words, keep one; also of repeated rows and those without an id.

    Null texts, and those without words, are like no other and all stay.
    """
    rows = docs.select(F.struct("*").alias("row")).withColumn("doc_id", F.monotonically_increasing_id())
    rows = cut_lineage(rows, "numbered")  # so that each row keeps its number
    groups = shingle_join.similar_documents(rows.select("doc_id", "row.text"), width=5, percent=80)
    return rows.join(groups.where("doc_id = component_id"), "doc_id", "left_semi").select("row.*")


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the benchmark's passages out of the texts; null texts stay null."""
    clean = decontaminate.remove_passages(docs, table(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace addresses, card numbers and telephone numbers by their kind; null texts stay null."""
    clean = personal_data.redact(docs, personal_data.learn(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4,096; a null text is one closing token."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("benchmarks", remove_benchmarks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name)
    return docs
