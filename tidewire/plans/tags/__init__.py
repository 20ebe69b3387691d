"""Tag and corpus-profile jobs, and measures over the article embeddings."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.vectors import euclidean
from tidewire.operators import tags as tg
from tidewire.operators.headlines import distinct_articles, with_parsed_dates
from tidewire.operators import labels as lb
from tidewire.plans.common import new_store
from tidewire.sources.tables import read_table

ENCODER = "enc-2024a"
WIDTH = 32
COMPONENTS = 8


def clean_tags(spark: SparkSession, data_dir: str, store) -> DataFrame:
    raw = read_table(spark, data_dir, "article_tags")
    store.write(tg.off_list_counts(raw), "off_list_counts")
    return store.write(tg.clean_tags(raw), "clean_tags")


def article_vectors(spark: SparkSession, data_dir: str, encoder: str = ENCODER) -> DataFrame:
    """One stored vector per article of ``encoder``, non-null and of full width."""
    v = read_table(spark, data_dir, "article_vectors")
    return (v.filter((F.col("encoder") == encoder) & F.col("vector").isNotNull() & (F.size("vector") == WIDTH))
            .select("article_id", "vector"))


def clean_article_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's latest tags, normalised to the fixed vocabularies; off-list
    values become null and are counted."""
    return clean_tags(spark, data_dir, new_store(spark, "clean_article_tags"))


def encode_event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tagged article's tags as sixteen 0/1 features."""
    return tg.encode_tags(clean_tags(spark, data_dir, new_store(spark, "encode_event_tags")))


def profile_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article counts by year, tagged category, title length and timestamp granularity."""
    store = new_store(spark, "profile_corpus")
    tags = clean_tags(spark, data_dir, store).select("article_id", "category")
    arts = with_parsed_dates(distinct_articles(read_table(spark, data_dir, "news_articles")))
    arts = arts.join(tags, "article_id", "left")
    n = F.length("title")
    length = (F.when(F.col("title").isNull(), "null").when(n == 0, "0").when(n <= 40, "1-40")
              .when(n <= 80, "41-80").when(n <= 160, "81-160").otherwise("161+"))
    gran = (F.when(F.col("published_at").isNull(), "date")
            .when(F.unix_micros("published_at") % 60_000_000 == 0, "minute").otherwise("second"))
    dims = F.array(
        F.struct(F.lit("year").alias("dimension"),
                 F.coalesce(F.year("date").cast("string"), F.lit("invalid")).alias("value")),
        F.struct(F.lit("category").alias("dimension"), F.coalesce("category", F.lit("untagged")).alias("value")),
        F.struct(F.lit("length").alias("dimension"), length.alias("value")),
        F.struct(F.lit("granularity").alias("dimension"), gran.alias("value")))
    return (arts.select(F.inline(dims)).groupBy("dimension", "value").agg(F.count("*").alias("articles")))


def embedding_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tagged category: mean distance of its vectors to their own centroid
    and to the nearest other centroid, and their ratio.

    Centroids are one per category of a fixed six-value vocabulary, so they
    are computed once and inlined as constants into the per-row distances.
    """
    store = new_store(spark, "embedding_separation")
    tags = clean_tags(spark, data_dir, store).filter(F.col("category").isNotNull()).select("article_id", "category")
    vecs = store.write(article_vectors(spark, data_dir).join(tags, "article_id"), "tagged_vectors")
    sums = vecs.groupBy("category").agg(F.count("*").alias("n"),
                                        *[F.avg(F.col("vector")[i].cast("double")).alias(f"c{i}") for i in range(WIDTH)])
    centroids = {r["category"]: [r[f"c{i}"] for i in range(WIDTH)] for r in sums.collect()}
    if not centroids:
        return spark.createDataFrame([], "category string, n bigint, own double, other double, ratio double")
    cmap = F.create_map(*[x for k, v in sorted(centroids.items())
                          for x in (F.lit(k), F.array(*[F.lit(float(c)) for c in v]))])
    entries = F.map_entries(cmap)
    own = euclidean(F.col("vector"), cmap[F.col("category")])
    others = F.filter(entries, lambda e: e["key"] != F.col("category"))
    other = F.array_min(F.transform(others, lambda e: euclidean(F.col("vector"), e["value"])))
    per_row = vecs.select("category", own.alias("own"), other.alias("other"))
    return (per_row.groupBy("category").agg(F.count("*").alias("n"), F.avg("own").alias("own"),
                                            F.avg("other").alias("other"))
            .withColumn("ratio", F.when(F.col("other") != 0, F.col("own") / F.col("other"))))


def reduce_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article vectors projected on the eight leading principal components of
    the training split, after subtracting the training mean."""
    store = new_store(spark, "reduce_embeddings")
    arts = with_parsed_dates(distinct_articles(read_table(spark, data_dir, "news_articles"),
                                               ("article_id", "article_date")))
    split = lb.split_by_date(arts).select("article_id", "split")
    # Written once: the scaler, the PCA fit and the projection each read it.
    vecs = store.write(article_vectors(spark, data_dir).join(split, "article_id", "left"), "split_vectors")
    vecs = vecs.withColumn("features", array_to_vector(F.col("vector").cast("array<double>")))
    model = Pipeline(stages=[
        StandardScaler(inputCol="features", outputCol="centred", withMean=True, withStd=False),
        PCA(k=COMPONENTS, inputCol="centred", outputCol="pc")]).fit(vecs.filter(F.col("split") == "train"))
    return model.transform(vecs).select("article_id", vector_to_array("pc").alias("comps"))
