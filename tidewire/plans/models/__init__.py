"""Model jobs: the headline classifier (train, save, reload, score) and the
label-fitted token encoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import ids
from tidewire.operators import models as md
from tidewire.operators.sampling import chronological_split
from tidewire.plans import common
from tidewire.plans.common import new_store

CLASSIFIER = "headline_classifier"
VALIDATION_SHARE = 0.2


def split_pairs(spark: SparkSession, data_dir: str, store):
    pairs = common.training_pairs(spark, data_dir, store, "next")
    numbered = ids.assign_row_ids(pairs, ["date", "title"], store)
    split = store.write(chronological_split(numbered, VALIDATION_SHARE), "split_pairs")
    catalog = store.read(spark, "class_catalog")
    return split, catalog


def train_headline_classifier(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Text classifier of next-session return classes, fitted on the earliest four
    fifths of the pairs and validated on the latest fifth; reports accuracy beside the
    majority-class share. Model and class catalog are saved as ``headline_classifier``
    at ``location``, in place of earlier ones."""
    store = new_store(spark, "train_headline_classifier")
    split, catalog = split_pairs(spark, data_dir, store)
    num_classes = catalog.count()
    model = md.fit_headline_classifier(split.filter(F.col("split") == "train"), num_classes)
    md.save_classifier(common.saved(spark, data_dir, location), CLASSIFIER, model, catalog)
    store.write(md.loss_history(model, spark), "loss_history")
    scored = model.transform(split).withColumn("hit", (F.col("prediction") == F.col("label")).cast("double"))
    counts = split.groupBy("split", "label").agg(F.count("*").alias("n"))
    majority = counts.groupBy("split").agg((F.max("n") / F.sum("n")).alias("majority"))
    metrics = (scored.groupBy("split").agg(F.count("*").alias("rows"), F.avg("hit").alias("accuracy"))
               .join(majority, "split").select("split", "rows", "accuracy", "majority"))
    return store.write(metrics, "classifier_metrics")


def score_headlines_saved_model(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Every headline scored by the classifier that ``train_headline_classifier`` saved;
    that job is run first if it never was."""
    tables = common.saved(spark, data_dir, location)
    if tables.latest(CLASSIFIER) is None:
        train_headline_classifier(spark, data_dir, location)
    model, catalog = md.load_classifier(tables, CLASSIFIER)
    return md.score_headlines(model, catalog, common.ingest(spark, data_dir, new_store(spark, "score_headlines_saved_model")))


def fit_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token vectors fitted to next-session return classes; headline embeddings
    by mean pooling are written beside them."""
    store = new_store(spark, "fit_encoder")
    split, catalog = split_pairs(spark, data_dir, store)
    train = split.filter(F.col("split") == "train")
    classes = catalog.count()
    tokens = store.write(md.fit_encoder(train, classes), "token_vectors")
    store.write(md.encode_with_tokens(store.read(spark, "headlines"), tokens, classes), "learned_embeddings")
    return tokens
