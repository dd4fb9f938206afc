"""Explicit schemas of the input tables; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# A text file as a table: one row per line with its place.
TEXT_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PLACE = T.StructType(
    [T.StructField("location", T.StructType([T.StructField("city", T.StringType())]))]
)

# Fields of an event as the search service returns it.
EVENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("attending_count", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("place", PLACE),
    ]
)

EVENT_CATALOGUE = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("attending_count", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("place", PLACE),
        T.StructField("updated_time", T.TimestampType()),
    ]
)

EVENT_PAGES = T.StructType(
    [
        T.StructField("keyword", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("data", T.ArrayType(EVENT)),
    ]
)

GUEST = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])

ATTENDEE_PAGES = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("data", T.ArrayType(GUEST)),
    ]
)

TABLE_SCHEMAS = {
    "bid_log_lines": TEXT_LINES,
    "keyword_dict_lines": TEXT_LINES,
    "city_dict_lines": TEXT_LINES,
    "event_catalogue": EVENT_CATALOGUE,
    "event_pages": EVENT_PAGES,
    "attendee_pages": ATTENDEE_PAGES,
    "api_response_lines": TEXT_LINES,
}
