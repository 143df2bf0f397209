"""Ready-to-run jobs over a folder of corpus tables, each (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import (
    bm25_search,
    byte_bpe,
    circulant_minhash,
    license_scan,
    packing,
    quality_classifier,
    quality_rules,
    similarity_join,
    substring_dedup,
    surrogates,
    training_order,
)
from orderflow.llm.storage import new_folder

ACCEPT = 0.3
SURROGATE_KEY = "corpus-surrogates"
ORDER_KEY = "corpus-order"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, folder: str) -> quality_classifier.QualityModel:
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return quality_classifier.fit_quality(table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Is each document worth training on? Its calibrated score and the decision."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_classifier.score_quality(docs, quality_model(spark, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as digests."""
    return byte_bpe.digest_documents(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as fixed-stride token shards in a keyed training order, read back from them."""
    docs = table(spark, folder, "documents")
    path = new_folder(spark, "training-order")
    sequences = training_order.training_sequences(docs, vocabulary("word_bpe_49k.json"), ORDER_KEY)
    training_order.write_shards(sequences, path)
    return training_order.read_shards(spark, path)


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in place of personal data, and how many there are."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY).select(
        "doc_id", "text", F.size("replaced").alias("n_replaced"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names or quotes."""
    return license_scan.scan_licenses(table(spark, folder, "documents")).drop("spans")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))
    return packed.select(*packing.PIECES)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that decide it."""
    return quality_rules.apply_rules(table(spark, folder, "documents")).drop("text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to, and its links."""
    return similarity_join.similarity_groups(table(spark, folder, "documents")).select("doc_id", "group_id", "n_links")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that stand elsewhere too."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated(docs).drop("text")


def most_relevant_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each fiftieth document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return bm25_search.search(docs, docs.where("doc_id % 50 = 0"))


def linked_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies or near copies of others, by the least document they lead to."""
    return circulant_minhash.linked_documents(table(spark, folder, "documents"))
