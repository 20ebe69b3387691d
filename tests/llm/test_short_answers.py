"""Benchmark items with short answers; questions and documents are made up for the test."""

from pyspark.sql import functions as F

from tidewire.llm import decontaminate


def test_items_with_one_or_two_word_answers_are_found(spark):
    question = "Which city on the old river became the seat of government after the long war between the northern towns and the coast"
    items = spark.createDataFrame([(1, question, "Paris"), (2, question, "New Harbour"), (3, question, "the green lantern festival committee")], "item_id long, question string, answer string")
    filler = " ".join(f"filler{i}" for i in range(60))
    texts = [f"{filler} {question} PARIS {filler}", f"{question} new harbour", f"{question} new old harbour", f"{filler} Paris", question, None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = docs.select("doc_id", decontaminate.find_leaks(F.col("text"), items).alias("leaks"))
    assert {r.doc_id: [leak.item_id for leak in r.leaks] for r in found.collect()} == {0: [1], 1: [2], 2: [], 3: [], 4: [], 5: []}
