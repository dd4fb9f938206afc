"""Long runs, repeated ids and clashing column names; all texts and numbers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagtrail.llm import stages
from tagtrail.llm.identifiers import disguised_spans, plain_spans
from tagtrail.llm.mixing import mix_sources
from tagtrail.llm.revisits import resolve_revisits

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_emails_and_addresses_equal_their_patterns():
    pick = random.Random(2)
    parts = ["a", "1", "25", "@", ".", "-", "_", " ", "x.org", "1.2.3.4", "é", "@@"]
    for _ in range(30_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(16)))
        expected = [("email", *m.span()) for m in EMAIL.finditer(text)]
        expected += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in plain_spans(text) if s[0] in ("email", "ip")] == expected


@pytest.mark.parametrize("run", ["1" * 10**6, "a" * 10**6, "x (at) y" + " " * 10**6 + "z", "a@" * 500_000, "1." * 500_000])
def test_long_runs_take_linear_time(run):
    start = time.process_time()
    disguised_spans(run, plain_spans(run))
    assert time.process_time() - start < 5


def test_rows_without_ids_draw_copies_of_their_own(spark):
    docs = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.format_string("text %05d", "id").alias("text"), F.lit("web").alias("source"))
    mixed = mix_sources(docs)
    assert abs(mixed.count() - 4000) < 300
    assert mixed.groupBy(F.spark_partition_id()).count().count() > 4


def test_headers_and_body_of_a_repeated_response_belong_together(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("r", "http://a.org/x", at, 200, [("server", str(i))], str(i)) for i in range(20)]
    rows.append(("q", "http://a.org/x", at + dt.timedelta(hours=1), 304, [], None))
    schema = "record_id string, url string, fetched_at timestamp, status int, headers array<struct<name: string, value: string>>, body string"
    for seed in range(3):
        found = resolve_revisits(spark.createDataFrame(rows, schema).orderBy(F.rand(seed)).repartition(4)).first()
        assert found.headers[0].value == found.body


def test_stages_keep_columns_named_like_results(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    named = docs.withColumn("score", F.lit("own")).withColumn("copy", F.lit("own"))
    for stage in (stages.keep_good_documents, stages.mix_document_sources):
        kept = stage(spark, named, f"{data_root}/sf0.001")
        assert kept.columns == named.columns and kept.where("score = 'own' and copy = 'own'").count() == kept.count() > 0


def test_pipeline_tokens_stand_beside_the_text(spark, data_root):
    done = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert {"doc_id", "text", "token_ids", "n_tokens"} <= set(done.columns)
    rows = done.collect()
    assert len(rows) > 20 and all(len(r.token_ids.split()) == r.n_tokens for r in rows)
    assert not any(EMAIL.search(r.text or "") for r in rows)
