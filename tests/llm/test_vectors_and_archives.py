"""Vector links against all comparisons, and revisits of made-up archive records."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tagtrail.llm.embeddings import near_duplicate_vectors
from tagtrail.llm.revisits import canonical_url, resolve_revisits


def test_links_reach_the_recall_and_hold_none_below(spark):
    pick = np.random.RandomState(4)
    centres = pick.standard_normal((900, 16))
    points = np.concatenate([centres, centres[:60].repeat(8, axis=0) + 0.12 * pick.standard_normal((480, 16))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [])]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    own = np.array([found[i].n_links for i in range(len(points))])
    assert (own <= links).all() and own.sum() >= 0.97 * links.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(9000, 9005))


def test_canonical_urls(spark):
    urls = ["HTTP://A.org:80/x/?b=2&utm_source=f&a=1#top", "https://a.org/x?a=1&b=2", "no url", None]
    found = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url("u")).collect()
    assert [r[0] for r in found] == ["a.org/x?a=1&b=2", "a.org/x?a=1&b=2", "no url", None]


def test_revisits_find_the_latest_earlier_response(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 10, day, hour)

    rows = [
        (1, "http://a.org/", at(1), 200, [("ETag", '"v1"'), ("Content-Length", "3")], "old"),
        (2, "http://a.org", at(5), 200, [("ETag", 'W/"v2"'), ("Content-Length", "3")], "new"),
        (3, "http://a.org/#x", at(3), 304, [("ETag", '"v1"'), ("Content-Length", "0"), ("Date", "d3")], None),
        (4, "http://a.org/", at(5, 2), 304, [("etag", '"v2"')], None),
        (5, "http://a.org/", at(6), 304, [("ETag", '"v9"')], None),
        (6, "http://b.org/", at(6), 304, [], None),
        (7, "http://a.org/", at(7), 304, None, None),
        (8, None, None, 304, None, None),
    ]
    schema = "record_id long, url string, fetched_at timestamp, status int, headers array<struct<name:string,value:string>>, body string"
    records = spark.createDataFrame(rows, schema)
    found = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {k: (r.response_id, r.outcome, r.body) for k, r in found.items()} == {
        3: (1, "confirmed", "old"), 4: (2, "confirmed", "new"), 5: (2, "changed", None), 6: (None, "no response", None),
        7: (2, "unchecked", "new"), 8: (None, "no response", None),
    }
    assert {h["name"]: h["value"] for h in found[3].headers} == {"Content-Length": "3", "ETag": '"v1"', "Date": "d3"}
    assert resolve_revisits(records.where(F.lit(False))).count() == 0
