"""Operator rules that the golden tables do not reach."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from tagtrail.operators import attendees, events, tokens
from tagtrail.operators.ranking import rank_all, top_n
from tagtrail.sources.schemas import EVENT_CATALOGUE


def test_visitor_sums_are_64_bit(spark):
    hits = spark.createDataFrame(
        [("k", "d", "c", 2_000_000_000), ("k", "d", "c", 2_000_000_000), ("k", "d", "c", None)],
        "keyword string, day string, city string, attending_count bigint",
    )
    assert events.visitors_by_keyword_day_city(hits).first().total_visitors == 4_000_000_000


def test_ties_break_by_token(spark):
    words = [f"w{i:02d}" for i in range(12)]
    merged = spark.createDataFrame([("k", "d", "c", w, 1) for w in reversed(words)], "keyword string, day string, city string, token string, n bigint")
    got = [r.token for r in tokens.top_tokens(merged, 10).orderBy("rank").collect()]
    assert got == words[:10]


def test_cut_happens_after_merging(spark):
    # "z" ranks 11th in each of two events but first once their counts are added.
    per_event = [("k", "d", "c", f"a{i}", 2) for i in range(10)] + [("k", "d", "c", "z", 1)]
    other = [("k", "d", "c", f"b{i}", 2) for i in range(10)] + [("k", "d", "c", "z", 5)]
    df = spark.createDataFrame(per_event + other, "keyword string, day string, city string, token string, n bigint")
    merged = df.groupBy("keyword", "day", "city", "token").agg(F.sum("n").alias("n"))
    assert tokens.top_tokens(merged, 10).where("rank = 1").first().token == "z"


def test_search_needs_every_term(spark):
    ts = dt.datetime(2016, 1, 1)
    catalogue = spark.createDataFrame(
        [
            ("1", "Hip hop", None, 1, ts, None, ts),
            ("2", "Hip", "", 1, ts, None, ts),
            ("3", "Ship shop", "x", 1, ts, None, ts),
            ("4", None, "HOP and hip", 1, ts, None, ts),
        ],
        EVENT_CATALOGUE,
    )
    keywords = spark.createDataFrame([("hip-hop",), ("",), ("-",), ("Hip",)], "keyword string")
    got = {(r.keyword, r.event_id) for r in events.search_events(keywords, catalogue).collect()}
    assert got == {("hip-hop", "1"), ("hip-hop", "4"), ("Hip", "1"), ("Hip", "2"), ("Hip", "4")}


def test_search_equals_brute_force_with_a_term_every_event_holds(spark):
    # Made-up events: every one holds "the", so joining on any shared term
    # would pair each keyword holding "the" with every event.
    rng = random.Random(11)
    vocab = ["jazz", "Rock", "café", "open", "air", "night", "42", "x1"]
    ts = dt.datetime(2016, 1, 1)
    rows = []
    for i in range(80):
        words = ["the", *rng.sample(vocab, rng.randint(0, 4))]
        cut = rng.randint(0, len(words))
        name = " ".join(words[:cut]) if cut or rng.random() < 0.5 else None
        description = "-".join(words[cut:]) if rng.random() < 0.8 else None
        rows.append((str(i), name, description, 1, ts, None, ts))
    catalogue = spark.createDataFrame(rows, EVENT_CATALOGUE)
    keywords = ["the", "The jazz", "the the", "jazz-air night", "CAFÉ", "absent", "the absent", "", "--", "42 x1 Rock"]
    found = events.search_events(spark.createDataFrame([(k,) for k in keywords], "keyword string"), catalogue)

    def terms(text):
        return {t.lower() for t in re.findall(r"[^\W_]+", text or "")}

    expected = {
        (k, event_id)
        for k in keywords
        for event_id, name, description, *_ in rows
        if terms(k) and terms(k) <= terms(name) | terms(description)
    }
    got = [(r.keyword, r.event_id) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_rank_all_matches_a_single_sort(spark):
    rng = random.Random(7)
    rows = [(f"id{i}", rng.choice(["a", None, "b"]), rng.randint(1, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "attendee_id string, attendee_name string, occurrences bigint").repartition(13)
    order = attendees.guest_order()
    got = {(r.attendee_id, r.rank) for r in rank_all(df, order).collect()}
    expected = {
        (r.attendee_id, r.rank)
        for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()
    }
    assert got == expected
    top = sorted((r.rank, r.attendee_id) for r in top_n(df, order, 20).collect())
    assert top == sorted((rank, i) for i, rank in expected if rank <= 20)


def test_guest_counts_weight_hits(spark):
    hits = spark.createDataFrame([("a", "e1"), ("b", "e1"), ("c", "e1"), ("a", "e2")], "keyword string, event_id string")
    guests = spark.createDataFrame(
        [("e1", "u1", None), ("e1", None, None), ("e2", "u1", None), ("e3", "u9", "x")],
        "event_id string, attendee_id string, attendee_name string",
    )
    got = {(r.attendee_id, r.attendee_name): r.occurrences for r in attendees.attendee_counts(hits, guests).collect()}
    assert got == {("u1", None): 4, (None, None): 3}
    assert attendees.join_attendees(hits, guests).count() == 7
