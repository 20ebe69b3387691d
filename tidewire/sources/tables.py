"""Declared schemas of the input tables and their readers.

Every reader passes a declared schema, so no job infers types from data. A column of
another type fails at the scan; one that a file lacks is read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NEWS_ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("article_date", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()),
])

ARTICLE_TAGS = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("escalation", T.BooleanType()),
    T.StructField("tagger", T.StringType()),
    T.StructField("tagged_at", T.TimestampType()),
])

REVIEW_LABELS = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
])

ARTICLE_VECTORS = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("encoder", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
    T.StructField("encoded_at", T.TimestampType()),
])

ARTICLE_SENTIMENT = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("scorer", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

CHAIN_OVERRIDES = T.StructType([
    T.StructField("scenario", T.StringType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("override", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

MARKET_BARS = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SERIES_INFO = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("is_indicator", T.BooleanType()),
])

SCENARIO_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "news_articles": NEWS_ARTICLES,
    "article_tags": ARTICLE_TAGS,
    "review_labels": REVIEW_LABELS,
    "article_vectors": ARTICLE_VECTORS,
    "article_sentiment": ARTICLE_SENTIMENT,
    "chain_overrides": CHAIN_OVERRIDES,
    "market_bars": MARKET_BARS,
    "series_info": SERIES_INFO,
    "scenario_queries": SCENARIO_QUERIES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_crawl_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read crawled article lines (Parquet, or JSON lines in a directory tree)."""
    reader = spark.read.schema(NEWS_ARTICLES)
    if fmt == "json":
        return (reader.option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.json*").json(path))
    return reader.parquet(path)
