"""Advertiser spend, coming local events and distinctive words against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

from tagtrail.operators import events, log, tokens
from tagtrail.sources.schemas import TEXT_LINES

UTC = dt.timezone.utc


def test_repeated_lines_change_no_spend(spark):
    def line(ident, paid, tags="1", advertiser="77"):
        return " ".join([ident, "20161004090000000", "agent", "10"] + ["f"] * 11 + [paid, tags, advertiser])

    texts = [line("a", "5"), line("a", "5"), line("b", "7"), line("c", "-3"), line("d", "9" * 19), line("e", "4", tags="2"), line("f", "1", advertiser="8") + " \t", line("g", "1", tags="99"), "too short"]
    lines = spark.createDataFrame([(f"f{i}", i, t) for i, t in enumerate(texts)], TEXT_LINES)
    sets = spark.createDataFrame([(1, ["", "tea"]), (2, ["tea"])], "tags_id long, keywords array<string>")
    found = sorted(map(tuple, log.advertiser_keyword_spend(lines, sets).collect()))
    assert found == [("20161004", "77", "", 4, 12), ("20161004", "77", "tea", 5, 16), ("20161004", "8", "", 1, 1), ("20161004", "8", "tea", 1, 1)]


def test_events_of_the_coming_week_in_the_city_of_the_traffic(spark):
    at = lambda day, hour=12: dt.datetime(2016, 10, day, hour, tzinfo=UTC)
    hits = [
        ("tea", "same day", at(4, 23), "Oslo"), ("tea", "sixth day", at(10), "Oslo North"), ("tea", "seventh day", at(11), "Oslo"), ("tea", "day before", at(3), "Oslo"),
        ("tea", "no start", None, "Oslo"), ("tea", "no city", at(4), "unknown"), ("tea", "other case", at(4), "oslo"), ("tea", "led by a blank", at(4), " Oslo"), ("jazz", "other keyword", at(4), "Oslo"),
    ]
    rows = [(k, i, None, 3, start, city) for k, i, start, city in hits]
    found = spark.createDataFrame(rows, "keyword string, event_id string, name string, attending_count long, start_time timestamp, city string")
    traffic = spark.createDataFrame([("20161004", "Oslo", "tea"), ("2016x004", "Oslo", "tea"), ("20161341", "Oslo", "tea")], "day string, city string, keyword string")
    got = sorted((r.day, r.event_id, r.days_ahead) for r in events.upcoming_local_events(traffic, found).collect())
    assert got == [("20161004", "same day", 0), ("20161004", "sixth day", 6)]


def test_distinctive_words_weigh_rare_terms_up(spark):
    texts = {"e1": "The jazz, jazz!", "e2": "the jazz", "e3": "the tea", "e4": " -- ", "e5": None, "e6": "jazz unfound"}
    catalogue = spark.createDataFrame(list(texts.items()), "event_id string, description string")
    hits = spark.createDataFrame([("m", "e1"), ("m", "e2"), ("n", "e3"), ("n", "e4"), ("n", "e5"), ("o", "e4")], "keyword string, event_id string")
    found = sorted(map(tuple, tokens.distinctive_words(hits, catalogue).collect()))
    assert found == [
        ("m", 1, "jazz", 2, round(2 * math.log(3 / 2), 6)), ("m", 2, "the", 2, 0.0), ("n", 1, "tea", 1, round(math.log(3), 6)), ("n", 2, "the", 1, 0.0),
    ]
