"""Jobs over the hand review labels: how the commentary rule agrees with
reviewers, and a classifier that extends their labels to the whole corpus."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.text import TOKEN_PATTERN, is_commentary
from tidewire.operators.headlines import distinct_articles
from tidewire.plans.common import new_store
from tidewire.sources.tables import read_table

HOLDOUT_SHARE = 0.2
HASH_FEATURES = 1 << 16


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Each article's latest review (ties broken by reviewer, then label)."""
    latest = F.max(F.struct("reviewed_at", "reviewer", "label"))
    return reviews.groupBy("article_id").agg(latest.alias("r")).select("article_id", "r.reviewed_at", "r.label")


def titled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    arts = distinct_articles(read_table(spark, data_dir, "news_articles"), ("article_id", "title"))
    return arts.filter(F.col("title").isNotNull()).select("article_id", "title")


def commentary_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the commentary rule's kept headlines as events."""
    reviewed = latest_reviews(read_table(spark, data_dir, "review_labels")).join(
        titled_articles(spark, data_dir), "article_id")
    kept = ~is_commentary(F.col("title"))
    event = F.col("label") == "event"
    agg = reviewed.agg(F.count("*").alias("reviewed"), F.count_if(kept).alias("kept"),
                       F.count_if(event).alias("events"), F.count_if(kept & event).alias("_ke"))
    return agg.select("reviewed", "kept", "events",
                      F.when(F.col("kept") > 0, F.col("_ke") / F.col("kept")).alias("precision"),
                      F.when(F.col("events") > 0, F.col("_ke") / F.col("events")).alias("recall"))


def event_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="title", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=0.01)])


def classify_with_reviews(articles: DataFrame, reviews: DataFrame, store=None):
    """(scored articles, held-out metrics).

    The latest fifth of all reviews is held out of the fit. The
    features depend on the title alone, so exact copies of a title score the
    same, and every article is scored where it lies, without a join on titles.
    """
    labelled = latest_reviews(reviews).join(articles, "article_id").withColumn(
        "y", (F.col("label") == "event").cast("double"))
    if store is not None:
        # Read by the hold-out cut, the fit and the held-out test.
        labelled = store.write(labelled, "labelled_reviews")
    micros = F.unix_micros("reviewed_at")
    cut = reviews.agg(F.percentile_approx(micros, 1 - HOLDOUT_SHARE, 100000).alias("c")).first()["c"]
    held = micros > F.lit(cut) if cut is not None else F.lit(False)
    labelled = labelled.withColumn("held_out", held)
    model = event_pipeline().fit(labelled.filter(~F.col("held_out")))
    p_event = vector_to_array("probability")[1]
    scored = model.transform(articles).select("article_id", (p_event >= 0.5).alias("is_event"),
                                              p_event.alias("p_event"))
    test = model.transform(labelled.filter("held_out")).withColumn("pred", (p_event >= 0.5).cast("double"))
    metrics = test.agg(
        F.count("*").alias("held_out"),
        F.try_divide(F.count_if((F.col("pred") == 1) & (F.col("y") == 1)),
                     F.count_if(F.col("pred") == 1)).alias("precision"),
        F.avg((F.col("pred") == F.col("y")).cast("double")).alias("accuracy"),
        F.greatest(F.avg("y"), 1 - F.avg("y")).alias("majority"))
    if store is not None:
        store.write(metrics, "held_out_metrics")
    return scored, metrics


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every titled article classified as event or commentary from the hand
    labels; held-out precision for events is written beside the result."""
    store = new_store(spark, "classify_events")
    scored, _ = classify_with_reviews(titled_articles(spark, data_dir),
                                      read_table(spark, data_dir, "review_labels"), store)
    return store.write(scored, "event_scores")
