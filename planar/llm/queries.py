"""Queries over a folder of tables, each applying one operator to a whole table."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.llm import collocations, decontaminate, language_id, language_model, manifest, packing, personal_data, shingle_join, token_counts, toxicity, vector_search, web_archive, word_pieces


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_of_ids(parts: int) -> Column:
    """A document's part among ``parts``, from its id: the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    documents = table(spark, folder, "documents").withColumn("held_out", share_of_ids(3) == 1)
    model = language_id.learn(documents.where("NOT held_out"), vocabulary("piece_bpe_32k.model"))
    texts = documents.select("doc_id", "held_out", "text")
    return language_id.identify(texts, model).select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of them is held out from learning."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(share_of_ids(4) != 2)
    model = toxicity.learn(documents, labels)
    return toxicity.score(documents, model).select(
        "doc_id",
        (share_of_ids(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "toxic_words",
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a web archive and read back through its index."""
    pages = table(spark, folder, "pages").select(
        F.col("page_id").alias("id"), "url", F.encode("html", "UTF-8").alias("payload")
    )
    return web_archive.archive(pages).select(
        F.col("id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes")).alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def pages_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Captured pages and their bytes for each host; null for addresses without one.

    A host is what follows http:// or https://, without a user before it or a port behind,
    in lower case.
    """
    place = F.regexp_extract("url", r"^(?i:https?)://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(place, r"^[\s\S]*@", ""), r":[0-9]*\z", "")
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    pages = table(spark, folder, "pages").select(F.when(host != "", host).alias("host"), F.octet_length("html").alias("bytes"))
    return pages.groupBy("host").agg(F.count("*").alias("pages"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of how many items."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(documents, table(spark, folder, "benchmark"))
    hit = F.zip_with("found.ends", "found.starts", lambda end, start: end - start)
    return found.select(
        "doc_id",
        "found.n_words",
        F.aggregate(hit, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.items") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds a context of 2,048 tokens."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 4,096 tokens."""
    return packing.pack(table(spark, folder, "documents"), vocabulary())


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document: those the strict rules find, and all."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find(documents, personal_data.learn(documents))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(listed("certain"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words, directly or by way of others."""
    return shingle_join.similar_documents(table(spark, folder, "documents"), width=4, percent=85)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood of every document under a language model; a seventh of them is held out from learning."""
    documents = table(spark, folder, "documents").select("doc_id", (share_of_ids(7) == 2).alias("held_out"), "text")
    return language_model.score_texts(documents, documents.where("NOT held_out"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all vectors to every twentieth one."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = vector_search.nearest(vectors, vectors.where("id % 20 = 0"), k=20)
    return found.withColumnRenamed("id", "vec_id")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as identifiers of word pieces, and decoded again: their number and digests."""
    pieces = vocabulary("piece_bpe_32k.model")
    encoded = word_pieces.encode(table(spark, folder, "documents"), pieces).withColumn("doc_id", F.struct("doc_id", "ids"))
    return word_pieces.decode(encoded, pieces).select(
        "doc_id.doc_id",
        (F.octet_length("doc_id.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("doc_id.ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The digest of every document, of its language and of the table, with a digest of its proof.

    For a third of the documents the proof is tested with a text in other letters, which it has to refuse.
    """
    documents = table(spark, folder, "documents")
    lowered = F.when(share_of_ids(3) == 0, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = documents.select(
        "doc_id", "lang", manifest.row_digest(*fields, "text").alias("leaf"), manifest.row_digest(*fields, lowered).alias("claim")
    )
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return manifest.manifest(leaves).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """For each language, the 2,000 phrases of two to four words that hold together best."""
    return collocations.collocations(table(spark, folder, "documents")).withColumnRenamed("section", "lang")
