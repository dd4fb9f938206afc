"""The order in which the search service returns events, learned from its recorded answers.

The service ranks events by rules of its own. A logistic model learns them from pairs of events that one search
returned: which of the two came first, given the difference of their features. Its weights then score any event for
any keyword, so catalogue events can be put in the same order for keywords that were never searched.

Pairs are an event and those 1, 2, 4, 8, ... places further down, so their number grows with the number of
events times its logarithm, never with its square. Each stands for all pairs of about its distance and has their
number as its weight.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.functions.text import TERM_PATTERN, search_terms
from tagtrail.operators.models import holdout

FEATURES = ["in_name", "name_hits", "in_text", "text_hits", "log_text_hits", "text_share", "log_visitors"]
# Places between the two events of a pair.
DISTANCES = [1 << i for i in range(16)]


def _hits(text: str) -> tuple[Column, Column]:
    """How many words of a text are terms of the keyword, and how many words it has."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM_PATTERN), F.lit(0))
    hits = F.size(F.filter(words, lambda w: F.array_contains("terms", F.lower(w))))
    return hits.cast("double"), F.size(words).cast("double")


def match_features(matches: DataFrame) -> DataFrame:
    """keyword, event_id and :data:`FEATURES` of rows with a keyword and the event's name, description and visitors."""
    (name_hits, _), (text_hits, text_words) = _hits("name"), _hits("description")
    counted = matches.withColumn("terms", search_terms(F.col("keyword"))).select(
        "keyword", "event_id", "attending_count", name_hits.alias("name_hits"), text_hits.alias("text_hits"), text_words.alias("text_words")
    )
    return counted.select(
        "keyword", "event_id", (F.col("name_hits") > 0).cast("double").alias("in_name"), "name_hits",
        (F.col("text_hits") > 0).cast("double").alias("in_text"), "text_hits", F.log1p("text_hits").alias("log_text_hits"),
        (F.col("text_hits") / (F.col("text_words") + 1)).alias("text_share"),
        F.log1p(F.greatest(F.coalesce("attending_count", F.lit(0)), F.lit(0)).cast("double")).alias("log_visitors"),
    )


def ordered_pairs(features: DataFrame, found: DataFrame) -> DataFrame:
    """keyword, label, weight and feature differences of pairs of events that one search ranked.

    ``found`` has ``keyword, event_id, fetched_at, rank``; the latest rank of an event counts. Half of the pairs hold
    the better event first (label 1), the others the worse one (label 0).
    """
    latest = found.where(F.col("rank").isNotNull()).groupBy("keyword", "event_id").agg(F.max_by("rank", "fetched_at").alias("rank"))
    ranked = latest.join(features, ["keyword", "event_id"])
    by_rank = Window.partitionBy("keyword").orderBy("rank", "event_id")
    own = F.struct("rank", *FEATURES)
    others = F.array(*[F.lead(own, distance).over(by_rank) for distance in DISTANCES])
    pairs = ranked.select("keyword", "event_id", own.alias("a"), others.alias("others")).select(
        "keyword", "event_id", "a", F.posexplode("others").alias("distance", "b")
    ).where(F.col("b").isNotNull() & (F.col("a.rank") < F.col("b.rank")))
    label = F.pmod(F.xxhash64("keyword", "event_id", "distance"), F.lit(2)).cast("double")
    sign = 2 * label - 1
    weight = F.element_at(F.array(*map(F.lit, DISTANCES)), F.col("distance") + 1).cast("double")
    return pairs.select("keyword", label.alias("label"), weight.alias("weight"), *[(sign * (F.col(f"a.{f}") - F.col(f"b.{f}"))).alias(f) for f in FEATURES])


def fit_order(pairs: DataFrame) -> LogisticRegressionModel | None:
    """A model whose weights score events, or none without pairs; it has no intercept, since a pair has no side to favour."""
    if pairs.isEmpty():
        return None
    prepared = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(pairs)
    learner = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", fitIntercept=False, regParam=1e-4, maxIter=100)
    return learner.fit(prepared)


def order_score(model: LogisticRegressionModel | None) -> Column:
    """Higher for events that the service would place further up, from the features alone; 0 without a model."""
    if model is None:
        return F.lit(0.0)
    return reduce(add, [F.lit(float(w)) * F.col(f) for w, f in zip(model.coefficients.toArray(), FEATURES)])


def order_quality(pairs: DataFrame, percent: int = 20) -> DataFrame:
    """metric, value, pairs: share of the pairs of kept-out keywords that a model of the other keywords puts in order."""
    train, test = holdout(pairs, "keyword", percent)
    if train.isEmpty() or test.isEmpty():
        return pairs.sparkSession.createDataFrame([("pairs_in_order", None, 0)], "metric string, value double, pairs long")
    score = order_score(fit_order(train))
    right = F.when(score == 0, 0.5).otherwise(((score > 0) == (F.col("label") == 1)).cast("double"))
    share = F.sum(right * F.col("weight")) / F.sum("weight")
    return test.agg(F.lit("pairs_in_order").alias("metric"), share.alias("value"), F.count("*").alias("pairs"))


def rank_matches(features: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """keyword, event_id, score, rank: every match with its place among those of its keyword."""
    by_score = Window.partitionBy("keyword").orderBy(F.desc("score"), F.asc("event_id"))
    scored = features.select("keyword", "event_id", order_score(model).alias("score"))
    return scored.withColumn("rank", F.row_number().over(by_score).cast("bigint"))
