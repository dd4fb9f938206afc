"""Edge cases of tokenizing, validation, search terms and day keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagtrail.functions.dates import utc_day
from tagtrail.functions.text import description_words, integer_text, keyword_set, search_terms, split_fields


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_keyword_sets(spark):
    got = one_column(spark, ["a,,b,", ",", "Velmo,velmo,Velmo", "b,a"], keyword_set)
    assert got == [["", "a", "b"], [], ["Velmo", "velmo"], ["a", "b"]]


def test_field_splitting(spark):
    got = one_column(spark, ["a\tb  ", " a", "a\u00a0b c", "", "x\x0by"], split_fields)
    assert got == [["a", "b"], ["", "a"], ["a\u00a0b", "c"], [""], ["x", "y"]]


def test_description_words(spark):
    got = one_column(spark, ["\t\t", "\u2003 ", None, " x", "a\u00a0b", "Live live,"], description_words)
    assert got == [[], [], [], ["", "x"], ["a\u00a0b"], ["Live", "live,"]]


def test_integer_tokens(spark):
    values = ["+5", "-7", "1.5", "99999999999", "٣", "12x9", "007"]
    assert one_column(spark, values, lambda c: integer_text(c, 32)) == [5, -7, None, None, None, None, 7]
    assert one_column(spark, values, lambda c: integer_text(c, 64))[3] == 99999999999


def test_search_terms(spark):
    got = one_column(spark, ["hip-hop", "Hip hop", "-", None, "Ünïcode 42x"], search_terms)
    assert got == [["hip", "hop"], ["hip", "hop"], [], [], ["ünïcode", "42x"]]


def test_day_key_is_utc_whatever_the_session_zone(spark):
    stamp = dt.datetime(2016, 10, 4, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(stamp,), (None,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [r[0] for r in df.select(utc_day(F.col("t"))).collect()]
        legacy = [r[0] for r in df.select(utc_day(F.col("t"), "yyyy-mm-dd")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2016-10-04", "1990-01-01"]
    assert legacy == ["2016-30-04", "1990-01-01"]
