"""Removes lines that many documents share, such as licence texts and page furniture.

Lines are compared by a key: without blanks at both ends and with A to Z in lower case. Each document's keys are
hashed and the documents of each hash counted; partial counts collapse common lines before they move. Lines of
common keys are then found again by their hash, and every text is put together from its other lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.config import run_folder

BLANKS = " \t\n\x0b\f\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3
# Two 64-bit hashes with different seeds tell keys apart.
KEY = ["key", "key2"]
SEED = 20261


def line_keys(rows: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, print, place`` and the hashed key of every line that is long enough to count."""
    lines = rows.select("doc_id", "print", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    plain = F.translate(F.btrim("line", F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)
    # The generator keeps the key from being made anew for each of its uses.
    keyed = lines.where(F.length("line") >= min_chars).select("doc_id", "print", "place", F.explode(F.array(plain)).alias("plain"))
    return keyed.where(F.length("plain") >= min_chars).select(
        "doc_id", "print", "place", F.xxhash64("plain").alias("key"), F.xxhash64(F.lit(SEED), "plain").alias("key2")
    )


def without_lines(rows: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept`` of rows ``doc_id, text, places``, the numbers of the lines to drop."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, dropped, kept = [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                lines = (text.as_py() or "").split("\n")
                leaving = set(places.as_py() or ())
                counts.append(len(lines))
                dropped.append(len(leaving))
                kept.append("\n".join(line for i, line in enumerate(lines) if i not in leaving))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_lines", "n_dropped", "kept"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "places").mapInArrow(run, f"doc_id {kind}, n_lines long, n_dropped long, kept string")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept`` for every row of ``docs`` (``doc_id, text``; others are ignored).

    A key of at least ``min_chars`` characters that occurs in at least ``min_documents`` documents loses all its
    lines but those in the document with the largest id. ``n_lines`` counts the lines before that, and ``kept`` is
    the rest of the text. Null and empty texts are one empty line. Rows that repeat an id count as one document.
    Rows without an id keep all lines and count for nothing.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("print"), "text")
    keys = line_keys(rows, min_chars)
    found_in = keys.groupBy(*KEY).agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last"))
    # Written, the common keys have a known size, so that Spark broadcasts them while they are few.
    path = run_folder(docs.sparkSession, "shared_lines")
    found_in.where(F.col("documents") >= min_documents).select(*KEY, "last").write.parquet(path)
    common = docs.sparkSession.read.parquet(path)
    places = (
        keys.join(common, KEY).where(F.col("doc_id") != F.col("last"))
        .groupBy("doc_id", "print").agg(F.collect_set("place").alias("places"))
    )
    return without_lines(rows.join(places, ["doc_id", "print"], "left"))
