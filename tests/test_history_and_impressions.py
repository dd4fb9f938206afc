"""Impressions, event versions, guest retention and place visitors against results worked out by hand."""

from __future__ import annotations

import datetime as dt

from tagtrail.operators import attendees, history, impressions
from tagtrail.sources.schemas import TEXT_LINES


def test_impression_fields_are_typed(spark):
    def line(stamp="20161004090000123", visitor="v1", agent="Agent (X; 1)", paid="5", region="7"):
        return f"b1 {stamp} 1 {visitor} {agent} 1.2.3.4 {region} 10 2 dom url null slot 300 250 Na Fixed 20 crea {paid} 33 adv"

    texts = [line(), line() , line(visitor="null", paid="-5", region="9" * 12), line(stamp="20161304090000123", agent="one"), line(agent=""), "too short"]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], TEXT_LINES)
    found = {(r.visitor_id, r.user_agent): r for r in impressions.impressions(lines).collect()}
    assert set(found) == {("v1", "Agent (X; 1)"), (None, "Agent (X; 1)"), ("v1", "one")}
    first = found["v1", "Agent (X; 1)"].asDict()
    stamp = first.pop("shown_at")
    assert stamp.astimezone(dt.timezone.utc) == dt.datetime(2016, 10, 4, 9, 0, 0, 123000, dt.timezone.utc)
    assert list(first.values()) == [
        "b1", "20161004", "1", "v1", "Agent (X; 1)", "1.2.3.4", 7, 10, "2", "dom", "url", None, "slot", 300, 250, "Na", "Fixed", 20, "crea", 5, 33, "adv",
    ]
    assert found["v1", "one"].shown_at is None
    assert (found[None, "Agent (X; 1)"].paid, found[None, "Agent (X; 1)"].region_id) == (None, None)
    others = {(r.line_no, r.reason) for r in impressions.lines_without_impression(lines).collect()}
    assert others == {(4, "missing_fields"), (5, "too_few_tokens")}


def test_a_changed_sighting_starts_a_version(spark):
    at = lambda hour: dt.datetime(2016, 10, 4, hour)
    rows = [("e", 1, 5, "A"), ("e", 1, 5, "A"), ("e", 1, None, "Z"), ("e", 2, 5, "A"), ("e", 3, 5, None), ("e", 4, 5, None), ("e", 5, 5, "A"), ("n", 1, None, None), (None, 1, 1, "A")]
    seen = spark.createDataFrame([(e, at(h), n, None, c) for e, h, n, c in rows], "event_id string, seen_at timestamp, attending_count long, start_time timestamp, city string")
    found = sorted((r.event_id, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.attending_count, r.city) for r in history.event_versions(seen).collect())
    assert found == [("e", 1, 3, 5, "A"), ("e", 3, 5, 5, None), ("e", 5, None, 5, "A"), ("n", 1, None, None, None)]


def test_guests_who_return_in_later_weeks(spark):
    at = lambda day: dt.datetime(2016, 10, day, 12)
    catalogue = spark.createDataFrame([("mon", at(3)), ("sun", at(9)), ("later", at(17)), ("open", None)], "event_id string, start_time timestamp")
    lists = {"mon": ["a", "b", "b", None], "sun": ["a"], "later": ["a", "c"], "open": ["d"], "unlisted": ["e"]}
    pages = spark.createDataFrame([(e, [(g, "name") for g in guests]) for e, guests in lists.items()], "event_id string, data array<struct<id string, name string>>")
    found = sorted(map(tuple, history.guest_retention(pages.union(pages), catalogue).collect()))
    assert found == [(dt.date(2016, 10, 3), 0, 2, 1.0), (dt.date(2016, 10, 3), 2, 1, 0.5), (dt.date(2016, 10, 17), 0, 1, 1.0)]


def test_place_visits_count_each_hit_and_entry(spark):
    hits = spark.createDataFrame([("e1", "Hall", "A"), ("e1", "Hall", "A"), ("e2", "Hall", "A"), ("e3", "Hall", None), ("e4", None, "A")], "event_id string, place string, city string")
    guests = spark.createDataFrame([("e1", "g", "n"), ("e1", "g", "n"), ("e2", "g", "n"), ("e3", None, None), ("e4", "g", "n")], "event_id string, attendee_id string, attendee_name string")
    found = set(map(tuple, attendees.place_visitors(hits, guests).collect()))
    assert found == {("Hall", "A", "g", "n", 5, 2), ("Hall", "unknown", None, None, 1, 1)}
