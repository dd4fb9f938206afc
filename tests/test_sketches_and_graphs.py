"""Approximate counts within their error bounds; components equal a brute-force union-find."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tagtrail.operators import attendees, sketches
from tagtrail.plans import jobs
from tagtrail.plans.inputs import Inputs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_keywords_estimates(spark, folder):
    exact = {(r.day, r.city): len(r.keywords) for r in jobs.daily_city_keywords_report(spark, folder).collect()}
    approx = {(r.day, r.city): r.keywords_estimate for r in jobs.approx_distinct_keywords_by_day_city(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert (approx[key] == 0) if n == 0 else abs(approx[key] - n) <= 0.1 * n


def test_distinct_guest_estimates(spark, folder):
    pairs = jobs.join_attendees(spark, folder)
    exact = {r.keyword: r.n for r in pairs.groupBy("keyword").agg(F.count_distinct("attendee_id").alias("n")).collect()}
    approx = {r.keyword: r.guests_estimate for r in jobs.approx_distinct_guests_by_keyword(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert (approx[key] == 0) if n == 0 else abs(approx[key] - n) <= 0.1 * n


@pytest.mark.parametrize("capacity", [3, 2000])
def test_heavy_guests_bounds(spark, folder, capacity):
    inp = Inputs(spark, folder)
    counts = {(r.attendee_id, r.attendee_name): r.occurrences for r in jobs.all_attendee_counts_view(spark, folder).collect()}
    weighted = inp.attendance.join(attendees.hit_weights(inp.hits_with([])), "event_id")
    got = {(r.attendee_id, r.attendee_name): r.occurrences_estimate for r in sketches.approx_top_guests(weighted, 20, capacity).collect()}
    total = sum(counts.values())
    bound = total / (capacity + 1)
    ordered = sorted(counts.values(), reverse=True)
    c20 = ordered[19] if len(ordered) >= 20 else 0
    assert len(got) <= 20
    for key, est in got.items():
        assert counts[key] <= est <= counts[key] + bound
        assert counts[key] >= c20 - 2 * bound
    for key, n in counts.items():
        if n > c20 + 2 * bound:
            assert key in got


def test_summarizer_keeps_null_keys_and_bounds_counters():
    summarize = sketches.misra_gries_summarizer(["a", "b"], 2)
    batches = [
        pd.DataFrame({"a": ["x", None, "y", "z"], "b": [None, None, "q", "q"], "w": [5, 4, 1, 1]}),
        pd.DataFrame({"a": ["x", None], "b": [None, None], "w": [2, 1]}),
    ]
    out = next(summarize(iter(batches)))
    items = out[out["kind"] == "item"]
    decrement = int(out[out["kind"] == "decrement"]["c"].iloc[0])
    assert len(items) <= 2
    exact = {("x", None): 7, (None, None): 5, ("y", "q"): 1, ("z", "q"): 1}
    items = items.astype(object).where(items.notna(), None)
    found = {(r.a, r.b): r.c for r in items.itertuples()}
    for key, n in exact.items():
        assert found.get(key, 0) <= n <= found.get(key, 0) + decrement


def test_mention_estimates(spark, folder):
    exact = {(r.day, r.keyword): r.lines for r in jobs.keyword_mentions_by_day(spark, folder).collect()}
    approx = {(r.day, r.keyword): r.lines_estimate for r in jobs.approx_keyword_mentions_by_day(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    per_day = defaultdict(int)
    for (day, _), n in exact.items():
        per_day[day] += n
    for (day, kw), n in exact.items():
        assert n <= approx[(day, kw)] <= n + 0.001 * per_day[day]


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_keyword_components_match_union_find(spark, folder):
    inp = Inputs(spark, folder)
    used = inp.keyword_latest.join(inp.log.select("tags_id").distinct(), "tags_id", "left_semi").collect()
    nodes = [r.keyword for r in inp.keywords.collect()]
    edges = [(s.keywords[0], k) for s in used for k in s.keywords]
    expected = union_find(nodes, edges)
    got = {r.keyword: (r.component, r.component_size) for r in jobs.keyword_cooccurrence_components(spark, folder).collect()}
    assert got == expected


def test_event_components_match_union_find(spark, folder):
    rows = Inputs(spark, folder).attendance.where("attendee_id IS NOT NULL").collect()
    nodes = sorted({r.event_id for r in rows})
    by_guest = defaultdict(list)
    for r in rows:
        by_guest[r.attendee_id].append(r.event_id)
    edges = [(events[0], e) for events in by_guest.values() for e in events]
    expected = union_find(nodes, edges)
    got = {r.event_id: (r.component, r.component_size) for r in jobs.event_co_attendance_components(spark, folder).collect()}
    assert got == expected
