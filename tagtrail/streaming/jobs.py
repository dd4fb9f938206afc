"""Streaming versions of the reports.

Each builder takes a streaming DataFrame of input rows plus static lookup
tables and starts a query whose progress lives in ``checkpoint``. Results
are appended to stored tables (:mod:`tagtrail.plans.stored`) from
``foreachBatch``. Their rows merge by key when read, so a micro-batch replayed
after a failure adds the same rows again instead of counting twice. Quarantined lines go to a file sink, which commits each
micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtrail.operators import attendees, events, log
from tagtrail.plans.stored import DAY_CITY_KEYWORDS, FIRST_DAYS, GUEST_COUNTS, HITS, StoredTable
from tagtrail.sources.pages import read_event_pages

def _appender(table: StoredTable, path: str):
    return lambda batch, epoch: table.append(batch, path)


def _start(frame, checkpoint: str, output_mode: str, handler, trigger: dict | None) -> StreamingQuery:
    writer = frame.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(handler)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def log_quarantine_stream(
    lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each rejected log line once to the parquet folder ``path``."""
    rejected = log.rejected_log_lines(lines)
    writer = (
        rejected.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def keywords_by_day_city_stream(
    lines: DataFrame,
    keyword_latest: DataFrame,
    city_latest: DataFrame,
    table_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the keywords-by-day-and-city table current as log lines arrive.

    The query's state holds each (day, city) group's keyword set; every
    micro-batch adds the groups it changed.
    """
    parsed = log.parse_log_lines(lines)
    named = parsed.join(city_latest, "city_id", "left").join(keyword_latest, "tags_id", "left")
    pairs = named.select("day", "city", F.explode_outer("keywords").alias("keyword"))
    sets = pairs.groupBy("day", "city").agg(F.array_sort(F.collect_set("keyword")).alias("keywords"))
    return _start(sets, checkpoint, "update", _appender(DAY_CITY_KEYWORDS, table_root), trigger)


def first_keyword_days_stream(
    lines: DataFrame,
    keyword_latest: DataFrame,
    table_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each referenced keyword's first log day current; late lines may lower it."""
    parsed = log.parse_log_lines(lines).select("day", "tags_id")
    per_set = parsed.join(keyword_latest, "tags_id", "inner")
    firsts = per_set.select(F.explode("keywords").alias("keyword"), "day").groupBy("keyword").agg(
        F.min("day").alias("first_day")
    )
    return _start(firsts, checkpoint, "update", _appender(FIRST_DAYS, table_root), trigger)


def attendee_counts_stream(
    pages: DataFrame,
    hits: DataFrame,
    table_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep guest occurrence counts current as guest-list pages arrive.

    Page rows seen before are dropped through state keyed by the page's
    event, number, fetch time and a digest of its guest list; each guest
    entry then adds the number of hits of its event.
    """
    digest = F.sha2(F.to_json(F.col("data")), 256)
    distinct = pages.withColumn("_digest", digest).dropDuplicates(["event_id", "page_no", "fetched_at", "_digest"])
    guests = distinct.select("event_id", F.explode("data").alias("g")).where(F.col("g").isNotNull())
    entries = guests.select("event_id", F.col("g.id").alias("attendee_id"), F.col("g.name").alias("attendee_name"))
    weighted = entries.join(attendees.hit_weights(hits), "event_id")
    counts = weighted.groupBy("attendee_id", "attendee_name").agg(F.sum("w").alias("occurrences"))
    return _start(counts, checkpoint, "update", _appender(GUEST_COUNTS, table_root), trigger)


def page_hits_stream(
    pages: DataFrame, keywords: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the hits of the log keywords current as search pages arrive.

    Visitor totals are sums over the stored hits. There, a keyword and event count once however often they are fetched.
    """

    def append(batch: DataFrame, epoch: int) -> None:
        HITS.append(events.latest_page_hits(read_event_pages(batch), keywords), table_root)

    return _start(pages, checkpoint, "append", append, trigger)
