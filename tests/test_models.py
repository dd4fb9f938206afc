"""Held-out accuracy of the learned estimates on made-up events with a known signal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagtrail.operators import models
from tagtrail.sources.schemas import EVENT_CATALOGUE

WORDS = ["alpha", "bravo", "carmine", "delta", "echo", "foxtrot", "golf", "hotel", "india", "juliet"]


def made_up_catalogue(spark, n=400):
    """Events (made up for the test): the count depends on one name word and the city.

    Each keyword word sits in the name of some events and only in the
    description of others.
    """
    rows = []
    for i in range(n):
        big = i % 3 == 0
        city = ["Oslo", "Rome", "Lima"][i % 3 if i % 5 else 0]
        word = WORDS[i % len(WORDS)]
        in_name = (i // 10) % 2 == 0
        name = f"{'festival' if big else 'meetup'} {word if in_name else 'plain'}"
        description = f"about {word} and more" if not in_name else "about things"
        count = None if i % 29 == 0 else (5000 + i % 7 if big else 20 + i % 5) * (2 if city == "Rome" else 1)
        start = dt.datetime(2026, 10, 1 + i % 20, i % 24)
        rows.append((str(i), name, description, count, start, {"location": {"city": city}}, start))
    return spark.createDataFrame(rows, EVENT_CATALOGUE)


def test_visitor_model_beats_the_mean_on_held_out_events(spark):
    catalogue = made_up_catalogue(spark)
    metrics = models.evaluate_visitor_model(catalogue, num_features=1 << 10).first()
    assert metrics.model < 0.5 * metrics.baseline
    imputed = {r.event_id: r.predicted_attending_count for r in models.impute_visitor_counts(catalogue, 1 << 10).collect()}
    assert set(imputed) == {str(i) for i in range(400) if i % 29 == 0}
    assert imputed["0"] > 1000 and imputed["29"] < 1000


def test_relevance_model_learns_the_service_rule(spark):
    catalogue = made_up_catalogue(spark)
    keywords = spark.createDataFrame([(w,) for w in WORDS], "keyword string")
    t0 = dt.datetime(2026, 9, 1)
    # The made-up service returns an event only when the keyword is in its name.
    returned = models.candidate_pairs(keywords, catalogue).where("phrase_in_name = 1")
    found = returned.select("keyword", F.lit(0).alias("page_no"), F.lit(t0).alias("fetched_at"), "event_id")
    auc = models.evaluate_relevance_model(found, catalogue, percent=30).first().value
    assert auc > 0.95
    searched = found.where(F.col("keyword") != "alpha")
    scored = models.score_unsearched_keywords(searched, catalogue, keywords)
    assert {r.keyword for r in scored.collect()} == {"alpha"}
    named = {r.event_id for r in catalogue.where(F.col("name").contains("alpha")).collect()}
    assert {r.event_id for r in scored.where("score >= 0.5").collect()} == named
