"""Headline models: a text classifier of next-session return classes, saved
with its class catalog, and an encoder whose token vectors are fitted to
market labels."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.text import TOKEN_PATTERN, tokens
from tidewire.sources.store import NamedTables

HASH_FEATURES = 1 << 16
# Titles without any tendency that are added to each word's counts.
SMOOTHING = 5.0


def nominal_label(col: str, num_classes: int, out: str = "y"):
    """The label as a double carrying its class count, so a model always has
    one output per catalog class even when the fit set lacks some classes."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_classes), "name": out}}
    return F.col(col).cast("double").alias(out, metadata=meta)


def headline_pipeline(max_iter: int = 40, reg: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="title", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", family="multinomial",
                           maxIter=max_iter, regParam=reg)])


def fit_headline_classifier(train: DataFrame, num_classes: int) -> PipelineModel:
    return headline_pipeline().fit(train.withColumn("y", nominal_label("label", num_classes)))


def loss_history(model: PipelineModel, spark: SparkSession) -> DataFrame:
    history = model.stages[-1].summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, loss double")


def save_classifier(tables: NamedTables, name: str, model: PipelineModel, catalog: DataFrame) -> None:
    """Saves the pipeline with its class catalog, in place of an earlier classifier of that name."""
    folder = tables.new_folder(name)
    model.write().save(f"{folder}/pipeline")
    catalog.select("class_name", "label", "bin").write.parquet(f"{folder}/catalog")
    tables.publish(name, folder)


def load_classifier(tables: NamedTables, name: str) -> tuple[PipelineModel, DataFrame]:
    """The classifier saved most recently under ``name`` and its class catalog."""
    folder = tables.folder(name)
    return PipelineModel.load(f"{folder}/pipeline"), tables.spark.read.parquet(f"{folder}/catalog")


def score_headlines(model: PipelineModel, catalog: DataFrame, headlines: DataFrame) -> DataFrame:
    """Class index, catalog name and per-class probabilities of each title."""
    scored = model.transform(headlines.select("title"))
    out = scored.select("title", F.col("prediction").cast("bigint").alias("predicted"),
                        vector_to_array("probability").alias("probs"))
    names = F.broadcast(catalog.select(F.col("label").alias("predicted"), "class_name"))
    return out.join(names, "predicted", "left").select("title", "predicted", "class_name", "probs")


def fit_encoder(pairs: DataFrame, num_classes: int) -> DataFrame:
    """A vector for every word of the titles, learned from market labels.

    Component ``c`` is the log of how much more often class ``c`` follows titles
    with the word than titles at large, smoothed towards 0 for rare words. So
    headlines whose words precede the same market reaction end up close together.
    """
    classes = range(num_classes)
    per_class = [F.count_if(F.col("label") == c).alias(f"_n{c}") for c in classes]
    # With a plain explode, Spark would also extract each title's words to see whether there are any.
    words = pairs.select("label", F.explode_outer(F.array_distinct(tokens(F.col("title")))).alias("token")).filter(F.col("token").isNotNull())
    counts = words.groupBy("token").agg(F.count("*").alias("_n"), *per_class)
    totals = pairs.agg(F.count("*").alias("_n"), *per_class).first()
    shares = [(totals[f"_n{c}"] + 1) / (totals["_n"] + num_classes) for c in classes]
    lift = [F.log((F.col(f"_n{c}") + SMOOTHING * s) / (F.col("_n") + SMOOTHING) / s) for c, s in enumerate(shares)]
    return counts.select("token", F.array(*lift).cast("array<float>").alias("vector"))


def encode_with_tokens(headlines: DataFrame, token_vectors: DataFrame, dim: int) -> DataFrame:
    """Mean of a headline's known token vectors (zeros when none is known).

    Words carry their title's hash, not the title, which would make a long title cost
    its length times its number of words.
    """
    titles = headlines.select("title").distinct().withColumn("_key", F.md5("title"))
    words = titles.select("_key", tokens(F.col("title")).alias("_words")).select("_key", F.explode_outer("_words").alias("token"))
    sums = words.join(token_vectors, "token").groupBy("_key").agg(
        F.count("vector").alias("_n"), *[F.sum(F.col("vector")[i]).alias(f"_s{i}") for i in range(dim)])
    vec = F.array(*[F.coalesce(F.col(f"_s{i}") / F.greatest(F.col("_n"), F.lit(1)), F.lit(0.0)) for i in range(dim)])
    return titles.join(sums, "_key", "left").select("title", vec.cast("array<float>").alias("vector"))
