"""Learned estimates with Spark ML.

* Visitor counts: a linear model on the log of the declared count, from
  hashed words of the name and description, the city and the start time;
  it fills in counts that events do not declare.
* Keyword-event relevance: a logistic model of the search service's
  matching, trained on recorded pages. Candidate pairs come from the term
  equi-join (a keyword and an event sharing at least one term), never from
  all pairs, and are scored for keywords that were never searched.

Train/test splits are taken by a hash of the key, so they are reproducible
and need no sampling state.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import FeatureHasher, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.text import search_terms
from tagtrail.operators.events import event_city

# Hashed word features of the visitor model.
HASHED_WORDS = 1 << 14
HASHED_CITIES = 1 << 12


def holdout(df: DataFrame, key: str, percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """(train, test) split by a hash of ``key``: about ``percent`` percent go to test."""
    in_test = F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < percent
    return df.where(~in_test), df.where(in_test)


def visitor_features(catalogue: DataFrame) -> DataFrame:
    """event_id, text, city, start-time parts and the label log1p(attending_count)."""
    start = F.col("start_time")
    # In UTC, whatever the session time zone.
    seconds = F.unix_seconds(start)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return catalogue.select(
        "event_id",
        F.concat_ws(" ", F.col("name"), F.col("description")).alias("text"),
        event_city(F.col("place.location.city")).alias("city_key"),
        F.coalesce(F.month(day), F.lit(0)).cast("double").alias("month"),
        F.coalesce(F.dayofweek(day), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.pmod(F.floor(seconds / 3600), F.lit(24)), F.lit(-1)).cast("double").alias("hour"),
        F.when(start.isNull(), 1.0).otherwise(0.0).alias("no_start"),
        F.log1p(F.col("attending_count").cast("double")).alias("label"),
    )


def visitor_feature_pipeline(num_features: int = HASHED_WORDS) -> Pipeline:
    """Words hashed, city one-hot encoded, all assembled into ``features``."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{Nd}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
            # Cities are free text and grow with the data; hashing needs no list of them.
            FeatureHasher(inputCols=["city_key"], outputCol="city_vec", numFeatures=HASHED_CITIES),
            VectorAssembler(
                inputCols=["tf", "city_vec", "month", "weekday", "hour", "no_start"], outputCol="features"
            ),
        ]
    )


def tuned_visitor_model(train: DataFrame, num_features: int = HASHED_WORDS) -> PipelineModel:
    """Fit the features once, then choose the ridge strength on a validation split.

    The featurized rows are persisted for the search, so the text is
    tokenized once however many settings are tried. With no signal in the
    features the strongest penalty wins and the model falls back to about
    the mean log count.
    """
    features = visitor_feature_pipeline(num_features).fit(train)
    prepared = features.transform(train).select("features", "label").persist()
    try:
        regression = LinearRegression(
            featuresCol="features", labelCol="label", elasticNetParam=0.0, solver="l-bfgs", maxIter=10
        )
        grid = ParamGridBuilder().addGrid(regression.regParam, [0.1, 1.0, 10.0, 100.0]).build()
        evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
        search = TrainValidationSplit(
            estimator=regression, estimatorParamMaps=grid, evaluator=evaluator, trainRatio=0.8, seed=17
        )
        best = search.fit(prepared).bestModel
    finally:
        prepared.unpersist()
    return PipelineModel(stages=[*features.stages, best])


def fit_visitor_model(catalogue: DataFrame, num_features: int = HASHED_WORDS) -> PipelineModel:
    """Fit on the events that declare a visitor count."""
    return tuned_visitor_model(visitor_features(catalogue).where(F.col("label").isNotNull()), num_features)


def evaluate_visitor_model(catalogue: DataFrame, percent: int = 20, num_features: int = HASHED_WORDS) -> DataFrame:
    """metric, model, baseline: held-out RMSE on log counts against predicting the training mean."""
    labelled = visitor_features(catalogue).where(F.col("label").isNotNull())
    train, test = holdout(labelled, "event_id", percent)
    model = tuned_visitor_model(train, num_features)
    rmse = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
    mean = train.agg(F.avg("label")).scalar()
    baseline = test.select("label", mean.alias("prediction"))
    scored = model.transform(test)
    spark = catalogue.sparkSession
    return spark.createDataFrame(
        [("rmse_log_count", float(rmse.evaluate(scored)), float(rmse.evaluate(baseline)))],
        "metric string, model double, baseline double",
    )


def impute_visitor_counts(catalogue: DataFrame, num_features: int = HASHED_WORDS) -> DataFrame:
    """event_id, predicted_attending_count for every event without a declared count."""
    model = fit_visitor_model(catalogue, num_features)
    missing = visitor_features(catalogue).where(F.col("label").isNull())
    predicted = F.greatest(F.round(F.expm1(F.col("prediction"))), F.lit(0.0)).cast("bigint")
    return model.transform(missing).select("event_id", predicted.alias("predicted_attending_count"))


def candidate_pairs(keywords: DataFrame, catalogue: DataFrame) -> DataFrame:
    """keyword, event_id and match features for pairs sharing at least one search term."""
    keyword_terms = keywords.select("keyword", F.explode(search_terms(F.col("keyword"))).alias("term"))
    needed = keyword_terms.groupBy("keyword").agg(F.count("*").alias("needed"))
    name_terms = catalogue.select("event_id", F.explode(search_terms(F.col("name"))).alias("term")).withColumn(
        "in_name", F.lit(1)
    )
    all_terms = catalogue.select(
        "event_id", F.explode(search_terms(F.concat_ws(" ", F.col("name"), F.col("description")))).alias("term")
    )
    shared = (
        all_terms.join(keyword_terms, "term")
        .join(name_terms, ["event_id", "term"], "left")
        .groupBy("keyword", "event_id")
        .agg(F.count("*").alias("shared"), F.count("in_name").alias("shared_in_name"))
    )
    events = catalogue.select(
        "event_id",
        F.lower(F.coalesce(F.col("name"), F.lit(""))).alias("lname"),
        F.log1p(F.coalesce(F.col("attending_count"), F.lit(0)).cast("double")).alias("log_visitors"),
        F.log1p(F.coalesce(F.length("description"), F.lit(0)).cast("double")).alias("log_text_length"),
    )
    pairs = shared.join(needed, "keyword").join(events, "event_id")
    return pairs.select(
        "keyword",
        "event_id",
        (F.col("shared") / F.col("needed")).alias("term_share"),
        (F.col("shared_in_name") / F.col("needed")).alias("name_share"),
        (F.col("shared") == F.col("needed")).cast("double").alias("all_terms"),
        F.col("lname").contains(F.lower(F.col("keyword"))).cast("double").alias("phrase_in_name"),
        "log_visitors",
        "log_text_length",
    )


RELEVANCE_FEATURES = ["term_share", "name_share", "all_terms", "phrase_in_name", "log_visitors", "log_text_length"]


def labelled_pairs(found: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Candidate pairs of searched keywords, labelled 1 when the recorded search returned the event."""
    searched = found.select("keyword").distinct()
    returned = found.where(F.col("event_id").isNotNull()).select("keyword", "event_id").distinct().withColumn(
        "label", F.lit(1.0)
    )
    candidates = candidate_pairs(searched, catalogue)
    return candidates.join(returned, ["keyword", "event_id"], "left").fillna(0.0, ["label"])


def relevance_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=RELEVANCE_FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )


def evaluate_relevance_model(found: DataFrame, catalogue: DataFrame, percent: int = 20) -> DataFrame:
    """metric, value: held-out area under the ROC curve, splitting by keyword."""
    data = labelled_pairs(found, catalogue)
    train, test = holdout(data, "keyword", percent)
    model = relevance_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    return catalogue.sparkSession.createDataFrame([("area_under_roc", float(auc))], "metric string, value double")


def score_unsearched_keywords(found: DataFrame, catalogue: DataFrame, keywords: DataFrame) -> DataFrame:
    """keyword, event_id, score for every candidate event of the log keywords never searched."""
    model = relevance_pipeline().fit(labelled_pairs(found, catalogue))
    unsearched = keywords.join(found.select("keyword").distinct(), "keyword", "left_anti")
    scored = model.transform(candidate_pairs(unsearched, catalogue))
    score = F.element_at(vector_to_array(F.col("probability")), 2)
    return scored.select("keyword", "event_id", score.alias("score"))
