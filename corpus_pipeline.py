"""Corpus pipeline: from raw documents to a mixed, tokenized training set.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run`` writes the result of each stage
as Parquet in the shared checkpoint folder and reads it back as the documents of the next one, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrail.config import run_folder
from tagtrail.llm import stages

STAGES = [
    ("quality classifier", stages.keep_good_documents),
    ("near duplicates", stages.drop_near_duplicates),
    ("personal identifiers", stages.mask_personal_identifiers),
    ("source mixture", stages.mix_document_sources),
    ("tokens", stages.tokenize_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    root = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
