"""Jobs without reference SQL, checked against brute force or their batch counterparts."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tagtrail.plans import jobs
from tagtrail.plans.inputs import Inputs
from tagtrail.streaming import runs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def as_rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def test_report_map_holds_the_top_words(spark, folder):
    report = {(r.keyword, r.day, r.city): {t.token: t.n for t in r.top_tokens} for r in jobs.keyword_event_report_from_pages(spark, folder).collect()}
    mapped = {(r.keyword, r.day, r.city): dict(r.token_map) for r in jobs.keyword_event_report_map(spark, folder).collect()}
    assert mapped == report


def test_city_event_visitors_by_brute_force(spark, folder):
    page_hits = Inputs(spark, folder).page_hits.collect()
    latest = {}
    for h in page_hits:
        if h.event_id not in latest or h.fetched_at > latest[h.event_id].fetched_at:
            latest[h.event_id] = h
    hits = {(r.event_id): (r.day, r.city) for r in jobs.hits_from_pages(spark, folder).collect()}
    expected = defaultdict(lambda: [0, 0])
    for event_id, h in latest.items():
        day, _ = hits[event_id]
        key = (day, h.city if h.city is not None else "unknown")
        expected[key][0] += 1
        expected[key][1] += h.attending_count or 0
    got = {(r.day, r.city): [r.events, r.total_visitors] for r in jobs.city_event_visitors(spark, folder).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize(
    "streamed, batch",
    [
        (runs.streaming_keywords_by_day_city, jobs.daily_city_keywords_report),
        (runs.streaming_distinct_keywords, jobs.new_keywords_by_day),
        (runs.streaming_attendee_counts, jobs.all_attendee_counts_view),
        (runs.streaming_visitors_by_keyword_day_city, jobs.visitors_by_keyword_day_city),
        (jobs.incremental_daily_keywords_merge, jobs.daily_city_keywords_report),
        (jobs.hits_upsert_from_pages, jobs.hits_from_pages),
    ],
)
def test_incremental_results_equal_batch(spark, folder, streamed, batch):
    assert as_rows(streamed(spark, folder)) == as_rows(batch(spark, folder))


def test_streamed_quarantine_equals_batch(spark, folder):
    streamed = as_rows(runs.streaming_log_quarantine(spark, folder))
    batch = as_rows(jobs.quarantine_malformed_lines(spark, folder).where("source = 'log'"))
    assert streamed == batch


def test_sort_positions_are_a_permutation(spark, folder):
    ranks = sorted(r.rank for r in jobs.sort_attendees(spark, folder).collect())
    assert ranks == list(range(1, len(ranks) + 1))
    ranking = sorted(r.rank for r in jobs.keyword_visitor_ranking(spark, folder).collect())
    assert ranking == list(range(1, len(ranking) + 1))


def test_keyword_local_events_by_brute_force(spark, folder):
    enriched = jobs.enriched_log(spark, folder).collect()
    lines = {(r.source_file, r.line_no): r for r in Inputs(spark, folder).log_with_lines.collect()}
    traffic = defaultdict(set)
    for r in enriched:
        if r.city is None or r.keywords is None:
            continue
        text = lines[(r.source_file, r.line_no)].line
        for k in r.keywords:
            traffic[(k, r.city)].add(text)
    local = defaultdict(lambda: [0, 0])
    for h in jobs.hits_from_pages(spark, folder).collect():
        key = (h.keyword, re.match(r"[ \t\n\x0b\f\r]*([^ \t\n\x0b\f\r]*)", h.city).group(1))
        local[key][0] += 1
        local[key][1] += h.attending_count or 0
    expected = {key: (len(texts), *local.get(key, [0, 0])) for key, texts in traffic.items()}
    got = {(r.keyword, r.city): (r.traffic_lines, r.local_events, r.local_visitors) for r in jobs.keyword_local_events(spark, folder).collect()}
    assert got == expected
