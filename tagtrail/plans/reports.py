"""The three reports and the runs that write them.

* keywords by day and city (from the log and dictionaries),
* visitors and top description words per keyword, event day and event city,
* the most frequent guests over all hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagtrail.config import materialize
from tagtrail.operators import attendees, events, log, tokens
from tagtrail.operators.ranking import top_n
from tagtrail.plans.inputs import Inputs
from tagtrail.plans.sinks import row_count_table, write_table


def keywords_by_day_city(inp: Inputs) -> DataFrame:
    """day, city, keywords."""
    return log.keywords_by_day_city(inp.log_source, inp.keyword_latest, inp.city_latest)


def event_report_from_hits(hits: DataFrame, k: int = 10) -> DataFrame:
    """keyword, day, city, total_visitors, top_tokens from hits carrying their descriptions."""
    visitors = events.visitors_by_keyword_day_city(hits)
    top = tokens.top_tokens(tokens.merge_token_counts(hits), k)
    return tokens.keyword_event_report(visitors, top)


def event_report_from_pages(inp: Inputs, k: int = 10) -> DataFrame:
    """The keyword-event report over recorded page hits.

    The hits feed both the visitor sums and the word counts. They are written
    once to the checkpoint folder, carrying only the keys, the visitor count
    and the description, so the log and the pages are processed once.
    """
    return event_report_from_hits(materialize(inp.hits_with(["description", "attending_count"])), k)


def event_report_from_search(inp: Inputs, k: int = 10) -> DataFrame:
    """The keyword-event report over catalogue search hits; each event is tokenized once.

    The search runs once: its hits, without the event texts, are written to
    the checkpoint folder and read by the visitor sums, the event filter of
    the word counts and the merge.
    """
    hits = materialize(inp.search_hits.select("keyword", "event_id", "attending_count", "day", "city"))
    visitors = events.visitors_by_keyword_day_city(hits)
    counts = tokens.event_token_counts(inp.tables.event_catalogue.join(hits.select("event_id").distinct(), "event_id", "left_semi"))
    top = tokens.top_tokens(tokens.merge_event_token_counts(hits, counts), k)
    return tokens.keyword_event_report(visitors, top)


def top_attendees(hits: DataFrame, attendance: DataFrame, n: int = 20) -> DataFrame:
    """rank, attendee_id, attendee_name, occurrences: the n most frequent guests."""
    counts = attendees.attendee_counts(hits, attendance)
    return top_n(counts, attendees.guest_order(), n).select(
        "rank", "attendee_id", "attendee_name", "occurrences"
    )


def full_run(inp: Inputs, output: str, k: int = 10, n: int = 20) -> DataFrame:
    """Write all three reports under ``output`` and return each one's written row count.

    The log's day-city-set combinations and the hits are materialized once:
    the log and the pages are each read once, and the keyword-event report
    and the guest report see the same hits.
    """
    spark = inp.spark
    inp.share_log_combos()
    hits = materialize(inp.hits)
    written = {
        "keywords_by_day_city": write_table(keywords_by_day_city(inp), f"{output}/keywords_by_day_city"),
        "keyword_event_report": write_table(event_report_from_hits(hits, k), f"{output}/keyword_event_report"),
        "top_attendees": write_table(top_attendees(hits, inp.attendance, n), f"{output}/top_attendees"),
    }
    return row_count_table(spark, {name: df.count() for name, df in written.items()})
