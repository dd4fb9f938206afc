"""Day keys under clock changes, long chains, late files, and raw text and JSON inputs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tagtrail.functions.dates import LEGACY_DAY_PATTERN, utc_day
from tagtrail.operators import log
from tagtrail.operators.graphs import connected_components
from tagtrail.plans import incremental, jobs
from tagtrail.plans.sinks import write_text
from tagtrail.sources.tables import malformed_json_pages, read_json_pages

import golden


def test_day_keys_do_not_depend_on_clock_changes(spark):
    # 00:30 and 01:30 UTC on the day the clocks go back in Chisinau.
    instants = spark.range(2).select(F.timestamp_seconds(F.lit(1603585800) + F.col("id") * 3600).alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Chisinau")
    try:
        rows = instants.select(utc_day(F.col("t")), utc_day(F.col("t"), LEGACY_DAY_PATTERN)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [("2020-10-25", "2020-30-25")] * 2
    assert spark.range(1).select(utc_day(F.lit(None).cast("timestamp"))).first()[0] == "1990-01-01"


def test_long_chain_is_one_component(spark):
    order = [0, *range(299, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    found = connected_components(spark.range(301).toDF("node"), edges).collect()
    assert {(r.component, r.component_size) for r in found} == {(0, 300), (300, 1)}


def test_arrival_day_of_full_paths(spark):
    paths = ["bidlog/20161004/a.log", "hdfs://host/tmp/bidlog/20161005/a.log", "elsewhere/a.log"]
    days = spark.createDataFrame([(p,) for p in paths], "p string").select(log.arrival_day(F.col("p"))).collect()
    assert [d[0] for d in days] == ["20161004", "20161005", None]


def test_late_and_undated_files_are_merged(spark, scratch):
    def line(name, day, city):
        tail = f"ip 1 {city} 1 d u null s 1 1 v f 1 c 1 7 9"
        return (name, 1, f"bid {day}120000000 1 v agent {tail}")

    columns = "source_file string, line_no long, line string"
    sets = spark.createDataFrame([(7, ["tea"])], "tags_id long, keywords array<string>")
    cities = spark.createDataFrame([(1, "Aba"), (2, "Bab"), (3, "Cac")], "city_id int, city string")
    rows = [line("bidlog/20161004/a.log", "20161004", 1)]
    incremental.merge_arrival_days(spark, spark.createDataFrame(rows, columns), sets, cities, scratch)
    rows += [line("bidlog/20161004/late.log", "20161004", 2), line("plain.log", "20161003", 3)]
    for _ in range(2):
        merged = incremental.merge_arrival_days(spark, spark.createDataFrame(rows, columns), sets, cities, scratch)
    assert sorted((r.day, r.city, tuple(r.keywords)) for r in merged.collect()) == [
        ("20161003", "Cac", ("tea",)), ("20161004", "Aba", ("tea",)), ("20161004", "Bab", ("tea",)),
    ]


def test_malformed_json_pages_are_set_aside(spark, tmp_path):
    # Made up for the test: the second page is cut off, the last two are an error answer and a page without data.
    page = {"keyword": "tea", "page_no": 0, "fetched_at": "2026-10-01T00:00:00Z", "data": []}
    (tmp_path / "pages.jsonl").write_text(json.dumps(page) + '\n{"keyword": "te\n' + json.dumps(page | {"page_no": 1}) + '\n{"error": {}}\n{"keyword": "tea"}\n')
    assert [r.page_no for r in read_json_pages(spark, str(tmp_path), "event").orderBy("page_no").collect()] == [0, 1]
    assert [r.line for r in malformed_json_pages(spark, str(tmp_path), "event").collect()] == ['{"keyword": "te', '{"error": {}}', '{"keyword": "tea"}']


def test_written_lines_stay_one_per_row(spark, scratch):
    lines = spark.createDataFrame([("a\nb",), ("c\r\nd",), ("e\u2028\x0bf\x85",)], "line string")
    assert sorted(r.line for r in write_text(lines, f"{scratch}/t").collect()) == ["a b", "c d", "e\u2028\x0bf\x85"]


def test_start_times_before_1970(spark):
    early = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 5, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert early.select(utc_day(F.col("t"))).first()[0] == "1969-12-31"


def test_report_from_text_files_sets_lines_aside(spark, tmp_path, scratch):
    for name, rows in {"log": golden.LOG_LINES, "keywords": golden.KEYWORD_LINES, "cities": golden.CITY_LINES}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.txt").write_text("\n".join(r[2] for r in rows))
    report = jobs.keywords_report_from_text_files(spark, *(str(tmp_path / n) for n in ("log", "keywords", "cities")), output=scratch)
    tables = golden.write_tables(spark, str(tmp_path / "tables"))
    expected = jobs.daily_city_keywords_report(spark, tables)
    assert sorted(map(repr, report.collect())) == sorted(map(repr, expected.collect())) and report.count() == 4
    aside = spark.read.parquet(f"{scratch}/malformed_lines").collect()
    assert sorted(r.line for r in aside) == ["12x9 broken ON", "too short line", "x17 Nowhere 3"]
