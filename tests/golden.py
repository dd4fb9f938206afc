"""A tiny hand-made set of input tables with known reports.

All rows are made up for the tests: a few log lines, two dictionaries with
repeated headers, a duplicate id and a malformed line, search pages with a
null event and a place-less event, and guest lists with a page fetched twice.
"""

from __future__ import annotations

import datetime as dt

from tagtrail.sources.schemas import TABLE_SCHEMAS

UTC = dt.timezone.utc


def log_line(ident: str, stamp: str, agent: str, city: int, tags: str) -> str:
    """A log line with 12 filler fields between the city id and the keyword-set id."""
    return " ".join([ident, stamp, agent, str(city)] + ["f"] * 12 + [tags, "0"])


KEYWORD_LINES = [
    ("dict/keyword-sets-000.txt", 1, "id keywords status"),
    ("dict/keyword-sets-000.txt", 2, "1 jazz,food ON"),
    ("dict/keyword-sets-000.txt", 3, "2 food,run,food, ON"),
    ("dict/keyword-sets-000.txt", 4, "id keywords status"),
    ("dict/keyword-sets-000.txt", 5, "3 stale ON"),
    ("dict/keyword-sets-000.txt", 6, "3 chess ON"),
    ("dict/keyword-sets-000.txt", 7, "4 unused ON"),
    ("dict/keyword-sets-000.txt", 8, "12x9 broken ON"),
]

CITY_LINES = [
    ("dict/cities.txt", 1, "id city region"),
    ("dict/cities.txt", 2, "10 Oslo 1"),
    ("dict/cities.txt", 3, "20\tNew York\t2"),
    ("dict/cities.txt", 4, "x17 Nowhere 3"),
]

LOG_LINES = [
    ("bidlog/20161004/c-000.log", 1, log_line("r1", "20161004090000000", "agent", 10, "1")),
    ("bidlog/20161004/c-000.log", 2, log_line("r2", "20161004100000000", "agent with spaces", 10, "2") + " \t"),
    ("bidlog/20161004/c-000.log", 3, log_line("r3", "20161004110000000", "agent", 20, "1")),
    ("bidlog/20161004/c-000.log", 4, "too short line"),
    ("bidlog/20161005/c-000.log", 1, log_line("r4", "20161005090000000", "agent", 10, "3")),
    ("bidlog/20161005/c-000.log", 2, log_line("r1", "20161004090000000", "agent", 10, "1")),
    ("bidlog/20161005/c-000.log", 3, log_line("r5", "20161005100000000", "agent", 99, "77")),
]


def event(ident, name, description, count, start, city):
    place = None if city is None else {"location": {"city": city}}
    return {
        "id": ident,
        "name": name,
        "description": description,
        "attending_count": count,
        "start_time": start,
        "place": place,
    }


T0 = dt.datetime(2016, 10, 1, tzinfo=UTC)
E1 = event("e1", "Jazz and food", "live jazz live", 10, dt.datetime(2016, 10, 4, 19, 30, tzinfo=UTC), "Oslo")
E2 = event("e2", "Jazz night", " Live jazz, live ", 5, dt.datetime(2016, 10, 4, 21, 0, tzinfo=UTC), "Oslo")
E3 = event("e3", "Park run", "  ", 2, None, None)

EVENT_PAGES = [
    ("jazz", 0, T0, [E1, None]),
    ("jazz", 1, T0, [E2]),
    ("food", 0, T0, [E1]),
    ("run", 0, T0, [E3]),
    ("chess", 0, T0, []),
    ("unused", 0, T0, [E3]),
]

ATTENDEE_PAGES = [
    ("e1", 0, T0, [{"id": "u1", "name": "Alex"}, {"id": "u2", "name": "Sam"}]),
    ("e1", 0, T0, [{"id": "u1", "name": "Alex"}, {"id": "u2", "name": "Sam"}]),
    ("e1", 1, T0, [{"id": "u3", "name": "Alex"}]),
    ("e2", 0, T0, [{"id": "u1", "name": "Alex"}]),
    ("e3", 0, T0, []),
]

CATALOGUE = [
    (e["id"], e["name"], e["description"], e["attending_count"], e["start_time"], e["place"], T0)
    for e in (E1, E2, E3)
]


def write_tables(spark, folder: str, **overrides) -> str:
    """Write the golden tables (or overrides by table name) as parquet under ``folder``."""
    rows = {
        "bid_log_lines": LOG_LINES,
        "keyword_dict_lines": KEYWORD_LINES,
        "city_dict_lines": CITY_LINES,
        "event_catalogue": CATALOGUE,
        "event_pages": EVENT_PAGES,
        "attendee_pages": ATTENDEE_PAGES,
    }
    rows.update(overrides)
    for name, data in rows.items():
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
