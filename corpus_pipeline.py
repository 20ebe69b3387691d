"""Turn raw documents into token ids for training, in five stages.

``STAGES`` lists (name, function); each function takes (spark, docs, data_dir) and
returns the documents that go on. ``run`` applies them to ``documents``, writing
each stage's result before the next one reads it.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import bpe, decontaminate, line_templates, near_duplicates, quality
from tidewire.sources.store import TableStore


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects: junk and abuse."""
    model = quality.QualityModel.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(model.score(spark, F.col("text")) >= 0.5)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from texts; every document stays."""
    cleaned = line_templates.drop_recurring_lines(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.group_near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    question, answer = decontaminate.halves(F.col("text"))
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", question.alias("question"), answer.alias("answer"))
    return docs.where(F.size(decontaminate.find_leaks(F.col("text"), items)) == 0)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    tables = bpe.BpeTables(spark, Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    return tables.encode(docs).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good),
    ("recurring lines", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    store = TableStore.for_run(spark, f"corpus-{uuid.uuid4().hex[:8]}")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.write(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
