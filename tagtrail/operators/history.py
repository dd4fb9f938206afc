"""How events change over time, and how long their guests keep coming."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.functions.dates import utc_day

STATE = ["attending_count", "start_time", "city"]


def event_versions(sightings: DataFrame) -> DataFrame:
    """event_id, valid_from, valid_to and the ``STATE`` of each version of an event.

    ``sightings`` has event_id, seen_at and ``STATE``; those without an id or a time are passed over. Of several at one
    instant the greatest counts, nulls being lowest. A sighting that differs from the one before starts a version.
    """
    known = sightings.where(F.col("event_id").isNotNull() & F.col("seen_at").isNotNull())
    states = known.groupBy("event_id", "seen_at").agg(F.max(F.struct(*STATE)).alias("state"))
    in_time = Window.partitionBy("event_id").orderBy("seen_at")
    before = states.withColumn("before", F.lag("state").over(in_time))
    starts = before.where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    return starts.select("event_id", F.col("seen_at").alias("valid_from"), F.lead("seen_at").over(in_time).alias("valid_to"), "state.*")


def guest_retention(pages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """cohort_week, weeks_later, guests, share: guests of a first week who attend again in a later one.

    ``pages`` are guest-list pages. Weeks start on Monday, UTC. Events without a start time are passed over.
    """
    day = utc_day(F.col("start_time"), "yyyy-MM-dd").cast("date")
    weeks = catalogue.where(F.col("start_time").isNotNull()).select("event_id", F.date_sub(day, F.weekday(day)).alias("week"))
    listed = pages.select("event_id", F.explode("data.id").alias("guest")).where(F.col("guest").isNotNull())
    attended = listed.join(weeks, "event_id").select("guest", "week").distinct()
    # A guest has one row per week at most.
    cohorts = attended.select("week", F.min("week").over(Window.partitionBy("guest")).alias("cohort_week"))
    later = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    counts = cohorts.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("guests"))
    everyone = F.max("guests").over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_later", "guests", (F.col("guests") / everyone).alias("share"))
