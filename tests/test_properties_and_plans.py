"""Invariants of the reports and the shape of their physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagtrail.operators import log as logops
from tagtrail.plans import jobs, reports
from tagtrail.plans.inputs import Inputs

import golden


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_duplicated_log_lines_change_no_keyword_report(spark, tmp_path):
    doubled = golden.LOG_LINES + [(f, n + 100, line) for f, n, line in golden.LOG_LINES]
    base = golden.write_tables(spark, str(tmp_path / "a"))
    twice = golden.write_tables(spark, str(tmp_path / "b"), bid_log_lines=doubled)
    one = sorted(map(tuple, reports.keywords_by_day_city(Inputs(spark, base)).collect()), key=repr)
    two = sorted(map(tuple, reports.keywords_by_day_city(Inputs(spark, twice)).collect()), key=repr)
    assert one == two


def test_report_keywords_equal_distinct_keywords(spark, folder):
    inp = Inputs(spark, folder)
    union = reports.keywords_by_day_city(inp).select(F.explode("keywords").alias("k")).distinct()
    assert {r.k for r in union.collect()} == {r.keyword for r in inp.keywords.collect()}


def test_guest_counts_sum_to_pairs(spark, folder):
    total = jobs.all_attendee_counts_view(spark, folder).agg(F.sum("occurrences")).first()[0]
    assert total == jobs.join_attendees(spark, folder).count()


def test_results_do_not_depend_on_partitioning(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, jobs.keyword_mentions_by_day(spark, folder).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, jobs.keyword_mentions_by_day(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, f: reports.keywords_by_day_city(Inputs(s, f)),
        lambda s, f: reports.event_report_from_hits(Inputs(s, f).hits),
        lambda s, f: reports.event_report_from_search(Inputs(s, f)),
        lambda s, f: reports.top_attendees(Inputs(s, f).hits, Inputs(s, f).attendance),
    ],
)
def test_core_plans_stay_in_the_jvm(spark, folder, build):
    plan = plan_text(build(spark, folder))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_log_parse_splits_each_line_once(spark, folder):
    plan = plan_text(logops.parse_log_lines(Inputs(spark, folder).tables.log_lines))
    assert plan.count("split(") == 1


def test_scans_read_only_needed_columns(spark, folder):
    df = reports.keywords_by_day_city(Inputs(spark, folder))
    log_scans = [line.split("ReadSchema: ")[1] for line in plan_text(df).splitlines() if "bid_log_lines" in line and "ReadSchema" in line]
    assert log_scans and all(schema.startswith("struct<line:string>") for schema in log_scans)
    # The page reader's null check needs each event struct whole, so Parquet
    # reads it; a job without descriptions must still drop them at the scan.
    pages = jobs.visitors_by_keyword_day_city(spark, folder)
    beyond_scans = [line for line in plan_text(pages).splitlines() if "FileScan" not in line]
    assert not any("description" in line for line in beyond_scans)
