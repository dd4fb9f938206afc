"""Raw text files and exported JSON pages read back to the same rows as the tables."""

from __future__ import annotations

import json
import os

import pytest

from pyspark.sql import functions as F

from tagtrail.operators import dictionaries, log
from tagtrail.sources.pages import read_event_pages
from tagtrail.sources.schemas import TABLE_SCHEMAS
from tagtrail.sources.tables import read_json_pages, read_text_lines

import golden


def write_text_files(folder, rows):
    by_file = {}
    for source, line_no, line in rows:
        by_file.setdefault(source, []).append((line_no, line))
    for source, lines in by_file.items():
        path = os.path.join(folder, source.replace("/", "_"))
        with open(path, "w", encoding="utf-8") as f:
            for _, line in sorted(lines):
                f.write(line + "\n")


def test_text_files_parse_like_the_table(spark, tmp_path):
    os.makedirs(tmp_path / "log")
    write_text_files(str(tmp_path / "log"), golden.LOG_LINES)
    from_files = log.parse_log_lines(read_text_lines(spark, str(tmp_path / "log")))
    table = spark.createDataFrame(golden.LOG_LINES, TABLE_SCHEMAS["bid_log_lines"])
    cols = ["day", "city_id", "tags_id"]
    assert sorted(map(tuple, from_files.select(*cols).collect())) == sorted(
        map(tuple, log.parse_log_lines(table).select(*cols).collect())
    )


def test_text_file_order_finds_header_and_latest_line(spark, tmp_path):
    os.makedirs(tmp_path / "dict")
    write_text_files(str(tmp_path / "dict"), golden.KEYWORD_LINES)
    lines = read_text_lines(spark, str(tmp_path / "dict"))
    latest = {r.tags_id: r.keywords for r in dictionaries.keyword_dictionary_latest(lines).collect()}
    assert latest == {1: ["food", "jazz"], 2: ["food", "run"], 3: ["chess"], 4: ["unused"]}


def test_json_pages_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(golden.EVENT_PAGES, TABLE_SCHEMAS["event_pages"])
    pages.write.mode("overwrite").json(str(tmp_path / "pages"))
    back = read_json_pages(spark, str(tmp_path / "pages"), "event")
    assert sorted(map(repr, read_event_pages(back).collect())) == sorted(map(repr, read_event_pages(pages).collect()))
    records = [json.loads(x) for x in back.toJSON().collect()]
    assert {r["keyword"] for r in records} == {"jazz", "food", "run", "chess", "unused"}


def test_each_rejection_reason(spark):
    # Made-up malformed lines, one per rule; the first failing test names the reason.
    rows = [
        ("f", 1, "a b c"),
        ("f", 2, golden.log_line("r", "2016100", "agent", 10, "1")),
        ("f", 3, golden.log_line("r", "20161004000000000", "agent", 10, "1").replace(" 10 ", " 1o ", 1)),
        ("f", 4, golden.log_line("r", "20161004000000000", "agent", 10, "x1")),
        ("f", 5, golden.log_line("r", "20161004000000000", "agent", 10, "99999999999999999999")),
        ("f", 6, golden.log_line("r", "20161004000000000", "agent", 10, "+7")),
    ]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["bid_log_lines"])
    got = {r.line_no: r.reason for r in log.classify_log_lines(df).collect()}
    assert got == {1: "too_few_tokens", 2: "bad_timestamp", 3: "bad_city_id", 4: "bad_keyword_set_id",
                   5: "bad_keyword_set_id", 6: None}
    assert log.parse_log_lines(df).where(F.col("tags_id") == 7).count() == 1


def test_malformed_lines_can_stop_the_job(spark):
    table = spark.createDataFrame(golden.LOG_LINES, TABLE_SCHEMAS["bid_log_lines"])
    assert log.parse_log_lines(table).count() == len(golden.LOG_LINES) - 1
    with pytest.raises(Exception, match="malformed line"):
        log.parse_log_lines(table, on_malformed="fail").count()
    keywords = spark.createDataFrame(golden.KEYWORD_LINES, TABLE_SCHEMAS["keyword_dict_lines"])
    with pytest.raises(Exception, match="bad_id"):
        dictionaries.parse_keyword_dictionary(keywords, on_malformed="fail").collect()


def test_header_only_and_empty_dictionaries_are_empty(spark):
    schema = TABLE_SCHEMAS["city_dict_lines"]
    header_only = spark.createDataFrame([("c.txt", 1, "id city"), ("c.txt", 2, "id city")], schema)
    empty = spark.createDataFrame([], schema)
    assert dictionaries.parse_city_dictionary(header_only).count() == 0
    assert dictionaries.parse_city_dictionary(empty).count() == 0
    assert dictionaries.city_dictionary_latest(empty).count() == 0
