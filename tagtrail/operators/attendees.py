"""Guests of the events found for keywords.

An occurrence is one pair of a hit and a guest entry of the hit's event, so
an event found by three keywords adds three to each of its guests. Counting
never materializes those pairs: hits are first counted per event (a weight),
then the weight is joined to the guest entries and summed per guest. Only the
pair-level output of :func:`join_attendees` expands the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.functions.dates import utc_day

GUEST_KEY = ["attendee_id", "attendee_name"]


def guest_order() -> list:
    """Most occurrences first, then id and name ascending with nulls first."""
    return [
        F.desc("occurrences"),
        F.asc_nulls_first("attendee_id"),
        F.asc_nulls_first("attendee_name"),
    ]


def join_attendees(hits: DataFrame, attendance: DataFrame) -> DataFrame:
    """keyword, event_id, attendee_id, attendee_name: one row per hit and guest entry."""
    return hits.select("keyword", "event_id").join(attendance, "event_id").select(
        "keyword", "event_id", *GUEST_KEY
    )


def hit_weights(hits: DataFrame) -> DataFrame:
    """event_id, w: how many hits (keywords) found each event."""
    return hits.groupBy("event_id").agg(F.count("*").alias("w"))


def attendee_counts(hits: DataFrame, attendance: DataFrame) -> DataFrame:
    """attendee_id, attendee_name, occurrences over all hits; nulls are valid keys."""
    weighted = attendance.join(hit_weights(hits), "event_id")
    return weighted.groupBy(*GUEST_KEY).agg(F.sum("w").alias("occurrences"))


def attendees_by_name(counts: DataFrame) -> DataFrame:
    """attendee_name, occurrences, ids: counts merged over ids sharing a name."""
    return counts.groupBy("attendee_name").agg(
        F.sum("occurrences").alias("occurrences"), F.count("attendee_id").alias("ids")
    )


def attendees_per_keyword(hits: DataFrame, attendance: DataFrame, k: int = 5) -> DataFrame:
    """keyword, rank, attendee_id, attendee_name, events: each keyword's k most frequent guests.

    ``events`` counts distinct events of the keyword listing the guest.
    """
    guests = attendance.where(F.col("attendee_id").isNotNull()).select("event_id", *GUEST_KEY).distinct()
    pairs = hits.select("keyword", "event_id").distinct().join(guests, "event_id")
    counted = pairs.groupBy("keyword", *GUEST_KEY).agg(F.count("*").alias("events"))
    order = Window.partitionBy("keyword").orderBy(
        F.desc("events"), F.asc("attendee_id"), F.asc_nulls_first("attendee_name")
    )
    ranked = counted.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("keyword", "rank", *GUEST_KEY, "events")


def attendee_name_collisions(attendance: DataFrame) -> DataFrame:
    """attendee_name, ids: names listed under two or more distinct guest ids."""
    named = attendance.where(F.col("attendee_id").isNotNull() & F.col("attendee_name").isNotNull())
    return named.groupBy("attendee_name").agg(F.count_distinct("attendee_id").alias("ids")).where(
        F.col("ids") >= 2
    )


def guest_city_clashes(attendance: DataFrame, catalogue: DataFrame) -> DataFrame:
    """attendee_id, events, clash_days, most_cities: guests listed in several cities on one UTC day.

    Only events with a start time and a city count. ``events`` are all such events of the guest,
    ``clash_days`` the days with two cities or more, and ``most_cities`` the most cities of one day.
    """
    city = F.col("place.location.city")
    placed = catalogue.where(F.col("start_time").isNotNull() & (city != "")).select(
        "event_id", utc_day(F.col("start_time"), "yyyy-MM-dd").alias("day"), city.alias("city")
    )
    listed = attendance.where(F.col("attendee_id").isNotNull()).select("attendee_id", "event_id").distinct()
    # Events per city first, so that no guest's day needs a list of its cities.
    by_city = listed.join(placed, "event_id").groupBy("attendee_id", "day", "city").agg(F.count("*").alias("events"))
    by_day = by_city.groupBy("attendee_id", "day").agg(F.sum("events").alias("events"), F.count("*").alias("cities"))
    guests = by_day.groupBy("attendee_id").agg(
        F.sum("events").alias("events"), F.count_if(F.col("cities") >= 2).alias("clash_days"), F.max("cities").alias("most_cities")
    )
    return guests.where(F.col("clash_days") >= 1)


def event_attendance_gap(catalogue: DataFrame, attendance: DataFrame) -> DataFrame:
    """event_id, declared, listed, gap: declared visitors against distinct listed guests."""
    listed = attendance.groupBy("event_id").agg(F.count_distinct("attendee_id").alias("listed"))
    joined = catalogue.select("event_id", F.col("attending_count").alias("declared")).join(
        listed, "event_id", "left"
    )
    listed_col = F.coalesce(F.col("listed"), F.lit(0).cast("bigint"))
    return joined.select("event_id", "declared", listed_col.alias("listed"), (F.col("declared") - listed_col).alias("gap"))


def place_visitors(hits: DataFrame, attendance: DataFrame) -> DataFrame:
    """place, city, attendee_id, attendee_name, occurrences, events: who visits each place, and how often.

    ``hits`` has event_id, place and city. Hits without a place are left out, and a missing city is 'unknown'.
    """
    placed = hits.where(F.col("place").isNotNull()).select("event_id", "place", F.coalesce("city", F.lit("unknown")).alias("city"))
    weights = placed.groupBy("event_id", "place", "city").agg(F.count("*").alias("w"))
    entries = attendance.groupBy("event_id", *GUEST_KEY).agg(F.count("*").alias("entries"))
    return weights.join(entries, "event_id").groupBy("place", "city", *GUEST_KEY).agg(
        F.sum(F.col("w") * F.col("entries")).alias("occurrences"), F.count("*").alias("events")
    )
