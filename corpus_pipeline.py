"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder) and returns a DataFrame that is stored before the
next one reads it. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import packing, quality_classifier, queries, similarity_join, substring_dedup, surrogates
from orderflow.llm.storage import stored

#: Bytes of a repeated passage: 51 words of one letter and the blanks between them have 101.
PASSAGE = 100


def _as_documents(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs, with n_chars counted again if there is such a column."""
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)


def _unnamed(docs: DataFrame) -> DataFrame:
    """docs with other names for the columns that no stage needs, so that they can't clash with new ones."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)])


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    plain = _unnamed(docs)
    scored = quality_classifier.score_quality(plain, queries.quality_model(spark, folder))
    return scored.where(F.col("score") >= queries.ACCEPT).select(*plain.columns).toDF(*docs.columns)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return similarity_join.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the long passages that stand elsewhere too."""
    plain = _unnamed(docs)
    cut = substring_dedup.remove_repeated(plain, length=PASSAGE)
    return _as_documents(cut.select(*plain.columns).toDF(*docs.columns), docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with surrogates in place of personal data."""
    plain = _unnamed(docs)
    replaced = surrogates.replace_personal_data(plain, queries.SURROGATE_KEY)
    return _as_documents(replaced.select(*plain.columns).toDF(*docs.columns), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences, as pieces of documents with their tokens."""
    return packing.pack_documents(docs, queries.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("n-gram Jaccard join", drop_similar_texts),
    ("suffix-array dedup", cut_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of the folder."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
