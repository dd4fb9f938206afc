"""Streaming jobs over a folder of tables: each processes what is available and stops.

The jobs read their input table as a file stream with an ``availableNow``
trigger, the way a scheduled streaming job catches up: new files in the
input folder are picked up by the next run, and the checkpoint under
``output`` makes a rerun continue where the last one stopped. Every micro-batch
takes up to ``files_per_batch`` files; each one adds files to the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrail.config import materialize, run_folder
from tagtrail.operators.events import visitors_by_keyword_day_city
from tagtrail.plans.incremental import stored_hits_view
from tagtrail.plans.inputs import Inputs
from tagtrail.plans.stored import DAY_CITY_KEYWORDS, FIRST_DAYS, GUEST_COUNTS, HITS
from tagtrail.sources.tables import FILES_PER_BATCH
from tagtrail.streaming import jobs as stream


def streaming_keywords_by_day_city(spark: SparkSession, folder: str, output: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keywords by day and city kept current from the log stream; malformed lines go to ``quarantine``."""
    root = output or run_folder(spark, "streaming_keywords_by_day_city")
    inp = Inputs(spark, folder)
    keyword_latest, city_latest = materialize(inp.keyword_latest), materialize(inp.city_latest)
    lines = inp.tables.stream("bid_log_lines", files_per_batch)
    report = stream.keywords_by_day_city_stream(
        lines, keyword_latest, city_latest, f"{root}/report", f"{root}/_checkpoints/report"
    )
    side = stream.log_quarantine_stream(lines, f"{root}/quarantine", f"{root}/_checkpoints/quarantine")
    report.awaitTermination()
    side.awaitTermination()
    return DAY_CITY_KEYWORDS.read(spark, f"{root}/report")


def streaming_distinct_keywords(spark: SparkSession, folder: str, output: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Referenced keywords with their first log day, kept current from the log stream."""
    root = output or run_folder(spark, "streaming_distinct_keywords")
    inp = Inputs(spark, folder)
    query = stream.first_keyword_days_stream(
        inp.tables.stream("bid_log_lines", files_per_batch), materialize(inp.keyword_latest), f"{root}/table", f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return FIRST_DAYS.read(spark, f"{root}/table")


def streaming_log_quarantine(spark: SparkSession, folder: str, output: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Malformed log lines appended once each to a quarantine table as the log streams in."""
    root = output or run_folder(spark, "streaming_log_quarantine")
    query = stream.log_quarantine_stream(
        Inputs(spark, folder).tables.stream("bid_log_lines", files_per_batch), f"{root}/quarantine", f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/quarantine")


def streaming_attendee_counts(spark: SparkSession, folder: str, output: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Guest occurrence counts kept current as guest-list pages stream in; hits are static."""
    root = output or run_folder(spark, "streaming_attendee_counts")
    inp = Inputs(spark, folder)
    hits = materialize(inp.hits_with([]).select("keyword", "event_id"))
    query = stream.attendee_counts_stream(
        inp.tables.stream("attendee_pages", files_per_batch), hits, f"{root}/table", f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return GUEST_COUNTS.read(spark, f"{root}/table")


def streaming_visitors_by_keyword_day_city(spark: SparkSession, folder: str, output: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Visitor totals per keyword, event day and city kept current as search pages stream in."""
    root = output or run_folder(spark, "streaming_visitors_by_keyword_day_city")
    inp = Inputs(spark, folder)
    query = stream.page_hits_stream(
        inp.tables.stream("event_pages", files_per_batch), inp.keywords, f"{root}/hits", f"{root}/_checkpoint"
    )
    query.awaitTermination()
    return visitors_by_keyword_day_city(stored_hits_view(HITS.read(spark, f"{root}/hits")))
