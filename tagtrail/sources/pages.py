"""Flattening of recorded search and guest-list pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_event_pages(pages: DataFrame) -> DataFrame:
    """One row per non-null event on every search page, repeats included.

    Columns: keyword, page_no, fetched_at, event_id, name, description,
    attending_count, start_time, city (null when place, location or city is).
    """
    events = pages.select("keyword", "page_no", "fetched_at", F.explode("data").alias("e"))
    return events.where(F.col("e").isNotNull()).select(
        "keyword",
        "page_no",
        "fetched_at",
        F.col("e.id").alias("event_id"),
        F.col("e.name").alias("name"),
        F.col("e.description").alias("description"),
        F.col("e.attending_count").alias("attending_count"),
        F.col("e.start_time").alias("start_time"),
        F.col("e.place.location.city").alias("city"),
    )


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched twice occur as identical rows; keep one of each."""
    return pages.dropDuplicates()


def read_attendee_pages(pages: DataFrame) -> DataFrame:
    """One row per guest entry of the distinct guest-list pages: event_id, attendee_id, attendee_name.

    A guest listed twice for an event gives two rows; null entries are skipped.
    """
    guests = distinct_pages(pages).select("event_id", F.explode("data").alias("g"))
    return guests.where(F.col("g").isNotNull()).select(
        "event_id",
        F.col("g.id").alias("attendee_id"),
        F.col("g.name").alias("attendee_name"),
    )
