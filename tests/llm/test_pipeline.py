"""The whole pipeline on the smallest tables, with rows added that are made up for the test."""

import os
import shutil

import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_keeps_what_it_should(spark, sf0001, tmp_path):
    for table in ("labels", "benchmark"):
        shutil.copy(os.path.join(sf0001, f"{table}.parquet"), tmp_path)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where(F.length("text") > 100).first().text
    clean = [r.text for r in docs.where("lang = 'en' AND n_chars BETWEEN 900 AND 3000").orderBy("doc_id").limit(30).collect()]
    kind = docs.schema
    row = lambda i, text: tuple({"doc_id": i, "text": text, "lang": "en", "source": "made", "n_chars": len(text or "")}.get(f.name) for f in kind)
    added = [row(9_000_001, clean[0] + " and one more word"), row(9_000_002, f"{clean[1]} {item} {clean[2]}"), row(9_000_003, None), row(9_000_004, "")]
    docs.unionByName(spark.createDataFrame(added, kind)).write.parquet(str(tmp_path / "documents.parquet"))
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "recurring lines", "near duplicates", "benchmark leaks", "token ids"]
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert "text" not in kept.columns and kept.where("n_tokens <> size(ids)").count() == 0
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert ids.isdisjoint({9_000_001, 9_000_002}) and len(ids) > docs.count() / 3
