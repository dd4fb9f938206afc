"""Raw responses of the search service, saved as one JSON text per line.

Searches, guest lists and error answers lie mixed in the same files, and some lines are cut off. Each line is told
by its structure: a search names its ``keyword``, a guest list its ``event_id``, and both hold a ``data`` array.
All other lines are unusable and kept with their place, so that someone can look at them or fetch them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tagtrail.functions.text import line_digest

# Instants look like 2026-10-04T19:30:00+0200.
INSTANT = "yyyy-MM-dd'T'HH:mm:ssZ"

EVENTS = (
    "array<struct<id: string, name: string, description: string, attending_count: bigint, start_time: string,"
    " place: struct<name: string, location: struct<city: string>>, rank: bigint>>"
)
GUESTS = "array<struct<id: string, name: string>>"

STORED = (
    "row long, source_file string, line_no long, line string, reason string, d1 long, d2 long, keyword string, event_id string,"
    f" page_no int, fetched_at timestamp, more boolean, events {EVENTS}, guests {GUESTS}, kind string"
)


def instant(text: Column) -> Column:
    """The timestamp that a text with a UTC offset names; null for any other text."""
    return F.try_to_timestamp(text, F.lit(INSTANT))


def classify_responses(lines: DataFrame) -> DataFrame:
    """Each line of ``lines`` (``source_file, line_no, line``) with its ``kind`` and what it holds.

    ``kind`` is ``search``, ``guests`` or ``unusable``; only unusable lines keep their text, with a ``reason``:
    ``no_json_object`` (cut off, or more than one object), ``error``, ``no_subject`` or ``no_data``.
    """
    # In brackets, a line with anything behind its object is no JSON either.
    whole = F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]")))
    parsed = lines.select("source_file", "line_no", "line", F.explode(F.array(whole)).alias("v"))

    def part(path: str, kind: str) -> Column:
        return F.try_variant_get("v", f"$[0]{path}", kind)

    def is_text(name: str) -> Column:
        return F.coalesce(F.schema_of_variant(part(f".{name}", "variant")) == "STRING", F.lit(False))

    is_object = F.schema_of_variant(part("", "variant")).startswith("OBJECT") & part("", "variant").isNotNull() & F.try_variant_get("v", "$[1]", "variant").isNull()
    has_data = part(".data", "array<variant>").isNotNull()
    reason = (
        F.when(~F.coalesce(is_object, F.lit(False)), "no_json_object")
        .when(part(".error", "variant").isNotNull() & ~has_data, "error")
        .when(~is_text("keyword") & ~is_text("event_id"), "no_subject")
        .when(~has_data, "no_data")
    )
    told = parsed.select(
        "*", reason.alias("reason"), F.when(is_text("keyword"), "search").when(is_text("event_id"), "guests").alias("subject")
    ).withColumn("kind", F.when(F.col("reason").isNull(), F.col("subject")).otherwise("unusable"))
    search, guests = F.col("kind") == "search", F.col("kind") == "guests"
    return told.select(
        F.monotonically_increasing_id().alias("row"), "source_file", "line_no",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason", *line_digest(F.col("line")),
        F.when(search, part(".keyword", "string")).alias("keyword"), F.when(guests, part(".event_id", "string")).alias("event_id"),
        part(".page_no", "int").alias("page_no"), instant(part(".fetched_at", "string")).alias("fetched_at"),
        part(".paging.next", "string").isNotNull().alias("more"),
        F.when(search, part(".data", EVENTS)).alias("events"), F.when(guests, part(".data", GUESTS)).alias("guests"), "kind",
    )


class StoredResponses:
    """Responses sorted into searches, guest lists and unusable lines, each read once and stored apart."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @classmethod
    def write(cls, lines: DataFrame, path: str) -> "StoredResponses":
        """Sort ``lines`` into the new folder ``path``."""
        classify_responses(lines).write.partitionBy("kind").parquet(path)
        return cls(lines.sparkSession, path)

    def _of(self, kind: str) -> DataFrame:
        return self.spark.read.schema(DataType.fromDDL(STORED)).parquet(self.path).where(F.col("kind") == kind)

    @property
    def searches(self) -> DataFrame:
        """keyword, page_no, fetched_at, more (whether another page follows), events."""
        return self._of("search").select("keyword", "page_no", "fetched_at", "more", "events")

    @property
    def guest_lists(self) -> DataFrame:
        """event_id, page_no, fetched_at, more, guests, with the row number and digest of the line."""
        return self._of("guests").select("row", "d1", "d2", "event_id", "page_no", "fetched_at", "more", "guests")

    @property
    def unusable(self) -> DataFrame:
        """source_file, line_no, line, reason of every line that is neither a search nor a guest list."""
        return self._of("unusable").select("source_file", "line_no", "line", "reason")

    def found_events(self) -> DataFrame:
        """One row per event of a search, as recorded search pages give them, with its place's name and its rank.

        Fetches without a time count as older than all others.
        """
        return self._events(F.coalesce("fetched_at", F.timestamp_seconds(F.lit(-62135596800))))

    def timed_events(self) -> DataFrame:
        """:meth:`found_events` of the fetches whose time is known."""
        return self._events(F.col("fetched_at")).where(F.col("fetched_at").isNotNull())

    def _events(self, fetched: Column) -> DataFrame:
        events = self.searches.select("keyword", "page_no", fetched.alias("fetched_at"), F.explode("events").alias("e"))
        return events.where(F.col("e.id").isNotNull()).select(
            "keyword", "page_no", "fetched_at", F.col("e.id").alias("event_id"), "e.name", "e.description", "e.attending_count",
            instant(F.col("e.start_time")).alias("start_time"), F.col("e.place.location.city").alias("city"),
            F.col("e.place.name").alias("place"), "e.rank",
        )

    def guest_entries(self) -> DataFrame:
        """event_id, attendee_id, attendee_name: one row per entry; lines with equal text count once."""
        lists = self.guest_lists
        same = lists.groupBy("d1", "d2").agg(F.count("*").alias("copies"), F.min("row").alias("first")).where("copies > 1")
        # Only digests and row numbers move to find the few repeats.
        extra = lists.select("d1", "d2", "row").join(same, ["d1", "d2"]).where(F.col("row") != F.col("first")).select("row")
        guests = lists.join(extra, "row", "left_anti").select("event_id", F.explode("guests").alias("g"))
        return guests.where(F.col("g").isNotNull()).select(
            "event_id", F.col("g.id").alias("attendee_id"), F.col("g.name").alias("attendee_name")
        )
