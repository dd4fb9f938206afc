"""The three reports over the hand-made golden tables."""

from __future__ import annotations

import pytest

from tagtrail.plans import jobs

import golden


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_keywords_by_day_city(spark, folder, scratch):
    got = rows(jobs.daily_city_keywords_report(spark, folder, f"{scratch}/r1"))
    assert got == sorted(
        [
            ("20161004", "New", ["food", "jazz"]),
            ("20161004", "Oslo", ["food", "jazz", "run"]),
            ("20161005", "Oslo", ["chess"]),
            ("20161005", None, []),
        ],
        key=repr,
    )


def test_keyword_event_report(spark, folder, scratch):
    got = {
        (r.keyword, r.day, r.city): (r.total_visitors, [(t.token, t.n) for t in r.top_tokens])
        for r in jobs.keyword_event_report_from_pages(spark, folder, f"{scratch}/r2").collect()
    }
    assert got == {
        ("food", "2016-10-04", "Oslo"): (10, [("live", 2), ("jazz", 1)]),
        ("jazz", "2016-10-04", "Oslo"): (15, [("live", 3), ("", 1), ("Live", 1), ("jazz", 1), ("jazz,", 1)]),
        ("run", "1990-01-01", "unknown"): (2, []),
    }


def test_legacy_day_pattern_splits_by_minute(spark, folder):
    got = {
        (r.keyword, r.day): r.total_visitors
        for r in jobs.legacy_day_pattern_event_report(spark, folder).collect()
        if r.keyword == "jazz"
    }
    assert got == {("jazz", "2016-30-04"): 10, ("jazz", "2016-00-04"): 5}


def test_top_attendees_in_order(spark, folder):
    got = [tuple(r) for r in jobs.top_attendees_report(spark, folder).orderBy("rank").collect()]
    assert got == [(1, "u1", "Alex", 3), (2, "u2", "Sam", 2), (3, "u3", "Alex", 2)]


def test_view_and_sort_cover_all_guests(spark, folder):
    jobs.all_attendee_counts_view(spark, folder)
    total = spark.sql("SELECT sum(occurrences) AS s FROM allAttendees").first().s
    assert total == jobs.join_attendees(spark, folder).count() == 7
    ranked = [tuple(r) for r in jobs.sort_attendees(spark, folder).orderBy("rank").collect()]
    assert [r[0] for r in ranked] == [1, 2, 3]


def test_full_run_counts_match(spark, folder, scratch):
    counts = {r.report: r.row_count for r in jobs.full_report_run(spark, folder, scratch).collect()}
    assert counts == {"keywords_by_day_city": 4, "keyword_event_report": 3, "top_attendees": 3}
    again = {r.report: r.row_count for r in jobs.full_report_run(spark, folder, scratch).collect()}
    assert again == counts


def test_text_exports(spark, folder, scratch):
    lines = {r.line for r in jobs.keyword_report_text_export(spark, folder, f"{scratch}/t1").collect()}
    assert "City : Oslo and date : 20161004 have next tags: food jazz run " in lines
    assert "City : null and date : 20161005 have next tags: " in lines
    event_lines = {r.line for r in jobs.event_report_text_export(spark, folder, f"{scratch}/t2").collect()}
    assert (
        "KEYWORD : food DAY : 2016-10-04 CITY : Oslo TOTAL_AMOUNT_OF_VISITORS : 10 TOKEN_MAP : live 2 | jazz 1 | "
        in event_lines
    )
    assert "KEYWORD : run DAY : 1990-01-01 CITY : unknown TOTAL_AMOUNT_OF_VISITORS : 2 TOKEN_MAP : " in event_lines


def test_quarantine_reasons(spark, folder, scratch):
    got = {(r.source, r.line_no, r.reason) for r in jobs.quarantine_malformed_lines(spark, folder, f"{scratch}/q").collect()}
    assert got == {("log", 4, "too_few_tokens"), ("keyword_dict", 8, "bad_id"), ("city_dict", 4, "bad_id")}


def test_search_hits_match_recorded_ones(spark, folder):
    searched = {(r.keyword, r.event_id) for r in jobs.search_events(spark, folder).collect()}
    recorded = {(r.keyword, r.event_id) for r in jobs.hits_from_pages(spark, folder).collect()}
    assert recorded == {("food", "e1"), ("jazz", "e1"), ("jazz", "e2"), ("run", "e3")}
    assert searched == recorded


def test_events_by_keyword_round_trip(spark, folder):
    nested = {r.keyword: [e.event_id for e in r.events] for r in jobs.events_by_keyword(spark, folder).collect()}
    assert nested == {"chess": [], "food": ["e1"], "jazz": ["e1", "e2"], "run": ["e3"]}
    flat = {tuple(r) for r in jobs.events_by_keyword_flatten(spark, folder).collect()}
    hits = {
        tuple(r)
        for r in jobs.hits_from_pages(spark, folder)
        .select("keyword", "event_id", "name", "attending_count", "day", "city")
        .collect()
    }
    assert flat == hits


def test_late_and_repeated_lines(spark, folder):
    late = [tuple(r) for r in jobs.late_log_lines(spark, folder).collect()]
    assert late == [("bidlog/20161005/c-000.log", 2, "20161004", "20161005", 1)]
    repeated = [tuple(r) for r in jobs.repeated_log_lines(spark, folder).collect()]
    assert repeated == [(golden.LOG_LINES[0][2], 2, "bidlog/20161004/c-000.log", 1)]


def test_dictionary_diagnostics(spark, folder):
    dups = [tuple(r) for r in jobs.duplicate_dictionary_ids(spark, folder).collect()]
    assert dups == [("keyword", 3, 2, "dict/keyword-sets-000.txt", 6)]
    kept = jobs.drop_dictionary_header_lines(spark, folder)
    assert kept.where("line = 'id keywords status'").count() == 0
    assert kept.count() == 6 + 3
