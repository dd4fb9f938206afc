"""Incremental maintenance of stored tables: hits upserted from new search pages,
and the keywords-by-day-and-city table merged one arrival day at a time.

Every merge is idempotent: merging the same input twice leaves the same
table, so a rerun after a failure never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrail.config import materialize
from tagtrail.operators import events, log
from tagtrail.plans.stored import DAY_CITY_KEYWORDS, HITS
from tagtrail.sources.pages import read_event_pages

DONE_FILES = T.StructType([T.StructField("source_file", T.StringType())])
# Files whose path names no arrival day are merged together under this name.
NO_DAY = "none"


def upsert_hits(spark: SparkSession, pages_batch: DataFrame, keywords: DataFrame, root: str) -> DataFrame:
    """Add one batch of search pages to the stored hits of the log keywords; returns all stored hits."""
    HITS.append(events.latest_page_hits(read_event_pages(pages_batch), keywords), root)
    return HITS.read(spark, root)


def stored_hits_view(stored: DataFrame, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Stored hits with the day and city keys, in the columns of the page hits."""
    return events.with_event_keys(stored, pattern).select(*events.HIT_COLUMNS)


def merge_arrival_day(
    spark: SparkSession, day_lines: DataFrame, keyword_latest: DataFrame, city_latest: DataFrame, root: str, arrival_day: str
) -> DataFrame:
    """Merge the log lines of one arrival day into the stored table, then record their files as done.

    Late lines carry an older day and land in that day's rows. The table is written before the files are
    recorded; a stop between the two merges them again, which the set union absorbs.
    """
    changes = log.keywords_by_day_city(log.parse_log_lines(day_lines), keyword_latest, city_latest)
    _merge_changes(changes, day_lines.select("source_file").distinct(), root, arrival_day)
    return DAY_CITY_KEYWORDS.read(spark, f"{root}/table")


def _merge_changes(changes: DataFrame, files: DataFrame, root: str, arrival_day: str) -> None:
    DAY_CITY_KEYWORDS.append(changes, f"{root}/table")
    files.write.mode("append").parquet(f"{root}/done/arrival_day={arrival_day}")


def done_days(spark: SparkSession, root: str) -> set[str]:
    """Arrival days of which files are merged into the table at ``root``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/done")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return set()
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return {n.split("=", 1)[1] for n in names if n.startswith("arrival_day=")}


def done_files(spark: SparkSession, root: str) -> DataFrame:
    """``source_file`` of every log file merged into the table at ``root``."""
    if not done_days(spark, root):
        return spark.createDataFrame([], DONE_FILES)
    return spark.read.schema(DONE_FILES).parquet(f"{root}/done/arrival_day=*")


def merge_arrival_days(
    spark: SparkSession,
    log_lines: DataFrame,
    keyword_latest: DataFrame,
    city_latest: DataFrame,
    root: str,
    days: list[str] | None = None,
) -> DataFrame:
    """Merge every log file not yet merged, one arrival day after another; returns the stored table.

    ``days`` limits the arrival days (a short list: one entry per day of files) and gives their order, oldest
    first by default. Files that arrive for a day already merged are merged by the next run, and files
    whose path names no day come first. A restart resumes with the files not recorded.

    The pending files are scanned and parsed once, and the dictionaries are joined once: the keywords by
    arrival day, day and city are written to the checkpoint folder, and each day's merge reads its slice of
    that small table. The first and last pending path bound the scan, so that it skips older files.
    """
    arrival = F.coalesce(log.arrival_day(F.col("source_file")), F.lit(NO_DAY)).alias("arrival_day")
    files = log_lines.select("source_file").distinct().join(done_files(spark, root), "source_file", "left_anti")
    files = materialize(files.select("source_file", arrival).where(F.col("arrival_day").isin(days) if days is not None else F.lit(True)))
    first, last = files.agg(F.min("source_file"), F.max("source_file")).first()
    if first is not None:
        pending = [r[0] for r in files.select("arrival_day").distinct().collect()]
        order = sorted(pending, key=lambda d: (d != NO_DAY, d)) if days is None else [d for d in days if d in pending]
        lines = log_lines.where(F.col("source_file").between(first, last)).join(files.select("source_file"), "source_file", "left_semi")
        parsed = log.parse_log_lines(lines).withColumn("arrival_day", arrival)
        changes = materialize(log.keywords_by_day_city(parsed, keyword_latest, city_latest, "arrival_day"))
        for day in order:
            in_day = F.col("arrival_day") == day
            _merge_changes(changes.where(in_day), files.where(in_day).select("source_file"), root, day)
    return DAY_CITY_KEYWORDS.read(spark, f"{root}/table")
