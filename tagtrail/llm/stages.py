"""Stages of the corpus pipeline; each takes and returns documents (doc_id, text, lang, source, n_chars)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.bpe import encode_decode
from tagtrail.llm.identifiers import mask_identifiers
from tagtrail.llm.mixing import mix_sources
from tagtrail.llm.near_duplicates import ROW, near_duplicate_groups, numbered_rows
from tagtrail.llm.quality import THRESHOLD, fit_quality, score_quality
from tagtrail.llm.queries import id_remainder, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from the folder's labels, does not reject."""
    model = fit_quality(docs, table(spark, folder, "labels"), usable=id_remainder(5) != 0)
    return score_quality(docs, model, keep=docs.columns, score="_score_").where(F.col("_score_") >= THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows that lack an id or repeat one are documents of their own: they leave only if their text is a
    near-duplicate of one that stays. Of a group, a row without an id stays only if no row has one.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        kept = near_duplicate_groups(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
        return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
    rows = numbered_rows(docs)
    groups = near_duplicate_groups(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))
    kept = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


def mask_personal_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal identifiers replaced by their kind."""
    masked = mask_identifiers(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_document_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated to balance their sources, shuffled together."""
    return mix_sources(docs, copy="_copy_").select(*docs.columns)


def tokenize_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their ``token_ids``, joined by spaces, and ``n_tokens``."""
    return encode_decode(docs, keep=docs.columns).drop("decoded")
