"""Stored tables that grow by appended changes.

A batch adds its rows as new Parquet files and touches nothing else. Readers merge the rows of each key: the latest fetch
of a hit, the union of keyword sets, the smallest first day, the largest guest count. All of these stay the same when a
batch is added again, so a run that failed or stopped is simply repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


@dataclass(frozen=True)
class StoredTable:
    """Columns of a stored table, and how rows with the same key merge."""

    columns: str
    merge: Callable[[DataFrame], DataFrame]

    def append(self, changes: DataFrame, path: str) -> None:
        """Add ``changes`` to the table at ``path``."""
        changes.select(*DataType.fromDDL(self.columns).fieldNames()).write.mode("append").parquet(path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """The merged rows of the table at ``path``; none before the first append."""
        schema = DataType.fromDDL(self.columns)
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return self.merge(spark.read.schema(schema).parquet(path))


def _latest_fetches(rows: DataFrame) -> DataFrame:
    fields = [c for c in rows.columns if c not in ("keyword", "event_id")]
    latest = F.max_by(F.struct(*fields), "fetched_at").alias("h")
    return rows.groupBy("keyword", "event_id").agg(latest).select("keyword", "event_id", "h.*")


def _united_sets(rows: DataFrame) -> DataFrame:
    pairs = rows.select("day", "city", F.explode_outer("keywords").alias("keyword"))
    return pairs.groupBy("day", "city").agg(F.array_sort(F.collect_set("keyword")).alias("keywords"))


HITS = StoredTable(
    "keyword string, event_id string, fetched_at timestamp, name string, description string, attending_count long, start_time timestamp, city string",
    _latest_fetches,
)
DAY_CITY_KEYWORDS = StoredTable("day string, city string, keywords array<string>", _united_sets)
FIRST_DAYS = StoredTable(
    "keyword string, first_day string", lambda rows: rows.groupBy("keyword").agg(F.min("first_day").alias("first_day"))
)
GUEST_COUNTS = StoredTable(
    "attendee_id string, attendee_name string, occurrences long",
    lambda rows: rows.groupBy("attendee_id", "attendee_name").agg(F.max("occurrences").alias("occurrences")),
)
