"""Jobs over a folder of tables: each applies one operator to whole tables and returns its result.

Every job takes ``(spark, folder)``. Texts come from ``documents`` (doc_id, text, lang, source, n_chars),
labels from ``labels`` (doc_id, quality, toxic) and vectors from ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.bpe import encode_decode
from tagtrail.llm.embeddings import near_duplicate_vectors
from tagtrail.llm.identifiers import KINDS, find_identifiers
from tagtrail.llm.language_model import score_texts
from tagtrail.llm.mixing import mix_sources
from tagtrail.llm.near_duplicates import near_duplicate_groups
from tagtrail.llm.quality import THRESHOLD, fit_quality, score_quality
from tagtrail.llm.repeated_text import remove_repeated_text
from tagtrail.llm.repetition import repetition_rules
from tagtrail.llm.shared_lines import drop_shared_lines


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """Which part of a split by document id a row is in."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score, predicted: quality of every document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, table(spark, folder, "labels"), usable=id_remainder(5) != 0)
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics, repetition and verdict of every document."""
    return repetition_rules(table(spark, folder, "documents").select("doc_id", "text"))


def _span_list(column: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers of every document: counts and digest of the plain ones, and the list of all."""
    found = find_identifiers(table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(_span_list("plain").cast("binary"), 256).alias("base_sha256"), _span_list("spans").alias("spans")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that sources weigh their document counts to a power, shuffled together."""
    return mix_sources(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the decoded text."""
    encoded = encode_decode(table(spark, folder, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2(F.col("token_ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under an n-gram model of six sevenths of the documents."""
    part = id_remainder(7)
    scored = score_texts(table(spark, folder, "documents"), part != 2)
    return scored.select("doc_id", (part == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of what is left."""
    cut = remove_repeated_text(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of near-duplicates of every vector."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def document_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document many others share, with a digest of the text without them."""
    cut = drop_shared_lines(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
