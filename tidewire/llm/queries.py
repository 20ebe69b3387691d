"""The operators of this package applied to the whole tables of a data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import bpe, decontaminate, hash_forest, language_model, line_templates, near_duplicates, quality, resampling, sharding


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding, searched among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return hash_forest.nearest(vectors, F.col("vec_id") % 20 == 0)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    tables = bpe.BpeTables(spark, Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return tables.encode(documents, decoded_column="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 16 shards of equal row counts."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.col("text")
    sized = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = sharding.shard_rows(sized, shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps, with their probability of being good."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = quality.QualityModel.fit(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return documents.select("doc_id", model.score(spark, F.col("text")).alias("good")).where("good >= 0.5")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, freed of lines whose template recurs across documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return line_templates.drop_recurring_lines(documents.select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, one row per document and item."""
    question, answer = decontaminate.halves(F.col("text"))
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", question.alias("question"), answer.alias("answer"))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    leaks = documents.select("doc_id", decontaminate.find_leaks(F.col("text"), items).alias("leaks"))
    return leaks.select("doc_id", F.inline("leaks"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shingle count and the near-duplicate group of every document."""
    return near_duplicates.group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learnt from four fifths of them, and under word counts alone."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    model = language_model.BigramModel.fit(documents.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, the likest to the benchmark texts most often."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return resampling.resample(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
