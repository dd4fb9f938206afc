"""Jobs on raw responses, against results worked out by hand; all responses are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tagtrail.operators.fetches import missing_pages
from tagtrail.plans import jobs
from tagtrail.sources.responses import StoredResponses
from tagtrail.sources.schemas import TEXT_LINES

import golden


def search(keyword, page_no, fetched_at, events, more=False):
    paging = {"next": "after"} if more else {}
    return json.dumps({"keyword": keyword, "page_no": page_no, "fetched_at": fetched_at, "data": events, "paging": paging})


def guests(event_id, page_no, listed, **more):
    return json.dumps({"event_id": event_id, "page_no": page_no, "fetched_at": "2016-10-01T00:00:00+0000", "data": listed} | more)


def event(ident, count, start="2016-10-04T23:30:00-0200", text="live jazz live", city="Oslo"):
    return {"id": ident, "description": text, "attending_count": count, "start_time": start, "place": {"name": "Hall", "location": {"city": city}}}


OLD, NEW = "2016-10-01T10:00:00+0200", "2016-10-01T09:00:00+0000"
UNUSABLE = ['{"keyword": "jazz", "data": [{"id', '{"error": {"code": 4}}', '{"keyword": 5, "data": []}', '{"keyword": "jazz"}', "[]", "", search("jazz", 0, OLD, []) + " x"]
LINES = [
    search("jazz", 0, OLD, [event("e1", 10), None, event("e2", None, start="soon", text=None), {"name": "no id"}], more=True),
    search("jazz", 1, NEW, [event("e1", 12, city=None)]),
    search("jazz", 1, NEW, [event("e1", 12, city=None)]),
    search("food", 0, OLD, [event("e1", 10)]),
    search("unused", 0, OLD, [event("e9", 99)]),
    guests("e1", 0, [{"id": "u1", "name": "Alex"}, {"id": "u1", "name": "Alex"}, None, {"name": "Sam"}]),
    guests("e1", 0, [{"id": "u1", "name": "Alex"}, {"id": "u1", "name": "Alex"}, None, {"name": "Sam"}]),
    guests("e2", 2, [{"id": "u2"}]),
    *UNUSABLE,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [("responses/20161001/a.jsonl", i, line) for i, line in enumerate(LINES, 1)]
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("responses")), api_response_lines=rows)


def test_report_takes_the_latest_fetch_and_sets_lines_aside(spark, folder, scratch):
    report = jobs.event_report_from_responses(spark, folder, output=scratch)
    words = [("live", 2), ("jazz", 1)]
    assert sorted((r.keyword, r.day, r.city, r.total_visitors, [tuple(t) for t in r.top_tokens]) for r in report.collect()) == [
        ("food", "2016-10-05", "Oslo", 10, words),
        ("jazz", "1990-01-01", "Oslo", 0, []),
        ("jazz", "2016-10-05", "unknown", 12, words),
    ]
    aside = spark.read.parquet(f"{scratch}/unusable_lines").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in aside] == [(9 + i, line) for i, line in enumerate(UNUSABLE)]
    assert [r.reason for r in aside] == ["no_json_object", "error", "no_subject", "no_data", "no_json_object", "no_json_object", "no_json_object"]


def test_guests_count_once_per_hit_and_line(spark, folder):
    found = [tuple(r) for r in jobs.guest_counts_from_responses(spark, folder).orderBy("rank").collect()]
    assert found == [(1, "u1", "Alex", 4), (2, None, "Sam", 2), (3, "u2", None, 1)]


def test_text_files_give_the_same_report(spark, folder, tmp_path):
    (tmp_path / "a.jsonl").write_text("\n".join(LINES[:6]), encoding="utf-8")
    (tmp_path / "b.jsonl").write_text("\n".join(LINES[6:]), encoding="utf-8")
    tables, files = (jobs.guest_counts_from_responses(spark, folder, source).collect() for source in (None, str(tmp_path)))
    assert sorted(tables, key=repr) == sorted(files, key=repr)


def test_worklist_of_responses(spark, folder):
    found = sorted(tuple(r) for r in jobs.fetch_worklist(spark, folder).collect())
    assert found == [("guests", "e2", 0), ("guests", "e2", 1), ("search", "chess", 0), ("search", "run", 0)]


def test_missing_pages(spark):
    pages = [
        ("whole", 0, True), ("whole", 1, False), ("gap", 0, True), ("gap", 3, False), ("gap", 5, False), ("open", 0, True), ("open", 0, True),
        ("doubt", 0, True), ("doubt", 0, False), ("late", 2, True), ("other", 7, True), ("below", -1, True),
    ]
    subjects = spark.createDataFrame([(s,) for s in ("whole", "gap", "open", "doubt", "late", "never", "below")], "subject string")
    found = missing_pages(subjects, spark.createDataFrame(pages, "subject string, page_no int, more boolean")).collect()
    assert sorted(map(tuple, found)) == [
        ("below", 0), ("gap", 1), ("gap", 2), ("gap", 4), ("late", 0), ("late", 1), ("late", 3), ("never", 0), ("open", 1),
    ]


def test_no_responses_at_all(spark, scratch):
    stored = StoredResponses.write(spark.createDataFrame([], TEXT_LINES), f"{scratch}/none")
    assert stored.searches.count() == stored.unusable.count() == stored.guest_entries().count() == 0


def test_events_come_in_the_order_of_the_service(spark, data_root, scratch):
    folder = f"{data_root}/sf0.1"
    ranked = jobs.ranked_event_search(spark, folder, output=scratch).cache()
    assert ranked.where("score is null or isnan(score)").isEmpty()
    stored = StoredResponses.write(spark.read.parquet(f"{folder}/api_response_lines.parquet"), f"{scratch}/stored")
    recorded = stored.found_events().groupBy("keyword", "event_id").agg(F.max_by("rank", "fetched_at").alias("place")).join(ranked, ["keyword", "event_id"])
    a, b = recorded.alias("a"), recorded.alias("b")
    pairs = a.join(b, F.expr("a.keyword = b.keyword and a.place < b.place"))
    share = pairs.agg(F.avg(F.expr("double(a.score > b.score)")), F.count("*")).first()
    assert share[0] >= 0.7 and share[1] >= 1000
    quality = spark.read.parquet(f"{scratch}/quality").first()
    assert quality.metric == "pairs_in_order" and quality.value >= 0.7 and quality.pairs > 100
