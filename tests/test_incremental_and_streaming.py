"""Incremental merges and streams: restarts, repeats and out-of-order input."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from tagtrail.config import materialize
from tagtrail.operators import log as logops
from tagtrail.plans import incremental, reports
from tagtrail.plans.inputs import Inputs
from tagtrail.plans.stored import DAY_CITY_KEYWORDS, FIRST_DAYS, GUEST_COUNTS, HITS
from tagtrail.sources.schemas import TABLE_SCHEMAS, TEXT_LINES
from tagtrail.sources.tables import TableFolder
from tagtrail.streaming import jobs as stream

import golden


def as_rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def write_lines(spark, folder, rows):
    spark.createDataFrame(rows, TEXT_LINES).coalesce(1).write.mode("append").parquet(folder)


def test_stream_restart_adds_late_lines_once(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path / "tables"))
    inp = Inputs(spark, tables)
    kw, city = materialize(inp.keyword_latest), materialize(inp.city_latest)
    incoming = str(tmp_path / "incoming")
    first, rest = golden.LOG_LINES[:3], golden.LOG_LINES[3:]
    write_lines(spark, incoming, first)

    def run():
        lines = spark.readStream.schema(TEXT_LINES).option("maxFilesPerTrigger", 1).parquet(incoming)
        q1 = stream.keywords_by_day_city_stream(lines, kw, city, str(tmp_path / "report"), str(tmp_path / "cp1"))
        q2 = stream.log_quarantine_stream(lines, str(tmp_path / "quarantine"), str(tmp_path / "cp2"))
        q1.awaitTermination()
        q2.awaitTermination()

    run()
    write_lines(spark, incoming, rest)
    run()
    run()
    got = as_rows(DAY_CITY_KEYWORDS.read(spark, str(tmp_path / "report")))
    assert got == as_rows(reports.keywords_by_day_city(inp))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantined.count() == 1 and quarantined.first().reason == "too_few_tokens"


def test_stream_counts_repeated_pages_once(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path / "tables"))
    inp = Inputs(spark, tables)
    hits = materialize(inp.hits_with([]).select("keyword", "event_id"))
    incoming = str(tmp_path / "pages")
    schema = TABLE_SCHEMAS["attendee_pages"]
    for part in (golden.ATTENDEE_PAGES[:2], golden.ATTENDEE_PAGES[2:], golden.ATTENDEE_PAGES[:1]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(incoming)
    pages = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(incoming)
    stream.attendee_counts_stream(pages, hits, str(tmp_path / "t"), str(tmp_path / "cp")).awaitTermination()
    got = {tuple(r[:2]): r[2] for r in GUEST_COUNTS.read(spark, str(tmp_path / "t")).collect()}
    assert got == {("u1", "Alex"): 3, ("u2", "Sam"): 2, ("u3", "Alex"): 2}


def test_daily_merge_in_any_order_and_twice(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path / "tables"))
    inp = Inputs(spark, tables)
    kw, city = materialize(inp.keyword_latest), materialize(inp.city_latest)
    root = str(tmp_path / "store")
    lines = inp.tables.log_lines
    day = logops.arrival_day(F.col("source_file"))
    incremental.merge_arrival_day(spark, lines.where(day == "20161005"), kw, city, root, "20161005")
    incremental.merge_arrival_day(spark, lines.where(day == "20161005"), kw, city, root, "20161005")
    assert incremental.done_days(spark, root) == {"20161005"}
    result = incremental.merge_arrival_days(spark, lines, kw, city, root)
    assert incremental.done_days(spark, root) == {"20161004", "20161005"}
    assert as_rows(result) == as_rows(reports.keywords_by_day_city(inp))


def test_daily_merge_reads_the_dictionaries_once_for_all_days(spark, tmp_path):
    inp = Inputs(spark, golden.write_tables(spark, str(tmp_path / "tables")))
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(tags_id):
        read.add(1)
        return tags_id

    kw = materialize(inp.keyword_latest)
    watched = kw.withColumn("tags_id", counted.asNondeterministic()("tags_id"))
    root = str(tmp_path / "store")
    result = incremental.merge_arrival_days(spark, inp.tables.log_lines, watched, materialize(inp.city_latest), root)
    assert len(incremental.done_days(spark, root)) == 2
    assert read.value == kw.count()
    assert as_rows(result) == as_rows(reports.keywords_by_day_city(inp))


def test_appends_write_only_their_changes_and_merge_when_read(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "keyword string, first_day string").coalesce(1)
    assert FIRST_DAYS.read(spark, path).count() == 0
    FIRST_DAYS.append(rows(*[(f"k{i}", "1") for i in range(20)], (None, "1")), path)
    before = set(glob.glob(f"{path}/*.parquet"))
    for _ in range(2):
        FIRST_DAYS.append(rows(("k3", "0"), (None, "0"), ("k4", "2")), path)
    added = set(glob.glob(f"{path}/*.parquet")) - before
    assert before < before | added and [spark.read.parquet(f).count() for f in added] == [3, 3]
    assert dict(tuple(r) for r in FIRST_DAYS.read(spark, path).collect()) == {**{f"k{i}": "1" for i in range(20)}, "k3": "0", None: "0"}


def test_hits_upsert_newest_fetch_wins_and_repeats_change_nothing(spark, tmp_path):
    tables = golden.write_tables(spark, str(tmp_path / "tables"))
    inp = Inputs(spark, tables)
    keywords = materialize(inp.keywords)
    root = str(tmp_path / "hits")
    schema = TABLE_SCHEMAS["event_pages"]
    newer = dict(golden.E1, attending_count=99)
    later = golden.T0.replace(day=2)
    incremental.upsert_hits(spark, spark.createDataFrame([("food", 0, later, [newer])], schema), keywords, root)
    pages = inp.tables.event_pages
    incremental.upsert_hits(spark, pages, keywords, root)
    incremental.upsert_hits(spark, pages, keywords, root)
    stored = {(r.keyword, r.event_id): r.attending_count for r in HITS.read(spark, root).collect()}
    assert stored == {("food", "e1"): 99, ("jazz", "e1"): 10, ("jazz", "e2"): 5, ("run", "e3"): 2}


def test_streams_read_tables_stored_as_folders_or_files(spark, tmp_path):
    folder = golden.write_tables(spark, str(tmp_path / "tables"))
    as_folder = TableFolder(spark, folder).stream("bid_log_lines")
    single = str(tmp_path / "single")
    spark.read.parquet(f"{folder}/bid_log_lines.parquet").coalesce(1).write.parquet(str(tmp_path / "tmpwrite"))
    part = glob.glob(str(tmp_path / "tmpwrite" / "*.parquet"))[0]
    os.makedirs(single)
    shutil.copy(part, f"{single}/bid_log_lines.parquet")
    as_file = TableFolder(spark, single).stream("bid_log_lines")
    counts = []
    for i, stream_df in enumerate((as_folder, as_file)):
        q = stream_df.writeStream.format("memory").queryName(f"lines_{i}").option(
            "checkpointLocation", str(tmp_path / f"cp{i}")
        ).trigger(availableNow=True).start()
        q.awaitTermination()
        counts.append(spark.table(f"lines_{i}").count())
    assert counts == [len(golden.LOG_LINES), len(golden.LOG_LINES)]
