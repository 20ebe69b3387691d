"""Search against hand-worked scores and brute force."""

import numpy as np
from pyspark.sql import functions as F

from tidewire.operators import search as sr
from tidewire.sources.store import TableStore


def small_table(spark):
    return spark.createDataFrame(
        [(0, "2024-01-01", "oil supply cut", [1.0, 0.0]), (1, "2024-01-02", "rates rise", [0.0, 1.0]),
         (2, "2024-01-03", "oil oil", [3.0, 4.0])],
        "id bigint, date string, headline string, vector array<float>")


def test_worked_search_case(spark):
    table = small_table(spark)
    q = spark.createDataFrame([(1, "oil", [0.0, 0.0], None)], "query_id bigint, query_text string, vector array<float>, as_of date")
    vec = sr.vector_topk(table, q, 3)
    assert [(r["id"], r["distance"]) for r in vec.orderBy("rank").collect()] == [(0, 1.0), (1, 1.0), (2, 25.0)]
    index, stats = sr.text_index(table)
    text = sr.bm25(table, index, stats.first(), q, 3).orderBy("rank").collect()
    assert [r["id"] for r in text] == [2, 0]
    assert abs(text[0]["score"] - 0.673308) < 1e-6 and abs(text[1]["score"] - 0.420817) < 1e-6
    fused = sr.reciprocal_rank_fusion(vec, sr.bm25(table, index, stats.first(), q, 3), k=3).orderBy("rank").collect()
    assert [r["id"] for r in fused] == [0, 2, 1]
    assert abs(fused[0]["fused"] - 0.032522) < 1e-6 and abs(fused[2]["fused"] - 0.016129) < 1e-6


def random_table(spark, n=3000, dim=8, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dim)).astype(np.float32)
    x[10] = x[11]  # an exact tie, broken by the smaller id
    rows = [(i, f"2024-01-{1 + i % 28:02d}", f"h{i}", x[i].tolist()) for i in range(n)]
    return x, spark.createDataFrame(rows, "id bigint, date string, headline string, vector array<float>").repartition(6)


def brute_force(x, qs, k, limits=None):
    out = {}
    for qi, q in enumerate(qs):
        d = ((x.astype(np.float64) - q.astype(np.float64)) ** 2).sum(axis=1)
        ids = np.arange(len(x))
        if limits is not None and limits[qi] is not None:
            keep = np.array([1 + i % 28 < limits[qi] for i in ids])
            d, ids = d[keep], ids[keep]
        order = np.lexsort((ids, d))[:k]
        out[qi] = ids[order].tolist()
    return out


def test_exact_topk_matches_brute_force(spark):
    x, table = random_table(spark)
    rng = np.random.default_rng(9)
    qs = rng.normal(size=(7, 8)).astype(np.float32)
    qs[0] = x[10]
    qdf = spark.createDataFrame([(i, qs[i].tolist()) for i in range(7)], "query_id bigint, vector array<float>")
    got = sr.vector_topk(table, qdf, 5).collect()
    by_q = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        by_q.setdefault(r["query_id"], []).append(r["id"])
    assert by_q == brute_force(x, qs, 5)
    assert by_q[0][:2] == [10, 11]


def test_topk_merges_many_batches_per_task(spark):
    x, table = random_table(spark)
    qs = np.random.default_rng(8).normal(size=(4, 8)).astype(np.float32)
    qdf = spark.createDataFrame([(i, qs[i].tolist()) for i in range(4)], "query_id bigint, vector array<float>")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "64")
    try:
        got = sr.vector_topk(table, qdf, 5).collect()
    finally:
        spark.conf.set(key, before)
    by_q = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        by_q.setdefault(r["query_id"], []).append(r["id"])
    assert by_q == brute_force(x, qs, 5)


def test_date_limited_topk(spark):
    import datetime as dt
    x, table = random_table(spark)
    qs = np.random.default_rng(2).normal(size=(3, 8)).astype(np.float32)
    limits = [5, None, 20]
    qdf = spark.createDataFrame([(i, qs[i].tolist(), dt.date(2024, 1, limits[i]) if limits[i] else None)
                                 for i in range(3)], "query_id bigint, vector array<float>, as_of date")
    got = sr.vector_topk(table, qdf, 5, before_col="as_of").collect()
    by_q = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        by_q.setdefault(r["query_id"], []).append(r["id"])
    assert by_q == brute_force(x, qs, 5, limits)


def test_query_passes_do_not_change_results(spark):
    x, table = random_table(spark)
    qs = np.random.default_rng(3).normal(size=(11, 8)).astype(np.float32)
    qdf = spark.createDataFrame([(i, qs[i].tolist()) for i in range(11)], "query_id bigint, vector array<float>")
    one_pass = sorted(tuple(r) for r in sr.vector_topk(table, qdf, 5).collect())
    four_passes = sorted(tuple(r) for r in sr.vector_topk(table, qdf, 5, query_batch=3).collect())
    assert one_pass == four_passes and len(one_pass) == 55
    empty = qdf.filter("query_id < 0")
    assert sr.vector_topk(table, empty, 5).count() == 0


def test_ivf_recall_and_exact_distances(spark):
    x, table = random_table(spark, n=4000)
    qs = np.random.default_rng(4).normal(size=(20, 8)).astype(np.float32)
    qdf = spark.createDataFrame([(i, qs[i].tolist()) for i in range(20)], "query_id bigint, vector array<float>")
    index = sr.IvfIndex.build(table, TableStore.for_run(spark, "ivf_test"))
    got = index.search(qdf, 5).collect()
    assert sorted(tuple(r) for r in index.search(qdf, 5, query_batch=6).collect()) == sorted(tuple(r) for r in got)
    exact = brute_force(x, qs, 5)
    hits = sum(1 for r in got if r["id"] in exact[r["query_id"]])
    assert hits / (20 * 5) >= 0.9
    for r in got:
        d = float(((x[r["id"]].astype(np.float64) - qs[r["query_id"]].astype(np.float64)) ** 2).sum())
        assert abs(d - r["distance"]) < 1e-9


def test_hashed_embedding_is_sql_identical_and_jvm_side(spark):
    df = spark.createDataFrame([("Oil supply cut",), ("OIL supply, cut!",), ("",), ("...",)], "title string")
    emb = df.select("title", sr.hashed_embedding("title").alias("v"))
    rows = {r["title"]: r["v"] for r in emb.collect()}
    assert rows["Oil supply cut"] == rows["OIL supply, cut!"]
    assert rows[""] == [0.0] * 32 and rows["..."] == [0.0] * 32
    sr.register_embed(spark)
    df.createOrReplaceTempView("titles_for_embed")
    via_sql = {r["title"]: r["v"] for r in spark.sql("SELECT title, embed(title) AS v FROM titles_for_embed").collect()}
    assert via_sql == rows
    assert spark.sql("SELECT embed(NULL) AS v").first()["v"] is None
    plan = emb._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_supplied_encoder_runs_in_batches_and_from_sql(spark):
    def make_predict_fn():
        # A stand-in for a real text encoder: length and vowel count of the text.
        def predict(texts):
            return np.array([[len(t), sum(c in "aeiou" for c in t)] for t in texts], dtype=np.float32)
        return predict

    encode = sr.supplied_encoder(make_predict_fn, batch_size=2)
    df = spark.createDataFrame([("oil",), (None,), ("rates rise",), ("",), ("gold",)], "title string")
    got = {r["title"]: r["v"] for r in df.select("title", encode(F.col("title")).alias("v")).collect()}
    assert got == {"oil": [3.0, 2.0], None: None, "rates rise": [10.0, 4.0], "": [0.0, 0.0], "gold": [4.0, 1.0]}
    sr.register_supplied_embed(spark, make_predict_fn, name="embed_supplied")
    assert spark.sql("SELECT embed_supplied('oil') AS v").first()["v"] == [3.0, 2.0]


def test_bm25_sends_k_rows_per_task_and_breaks_exact_ties_by_id(spark):
    words = ["oil", "rates", "storm", "bank", "vote"]
    rows = [(i, "2024-01-01", " ".join(words[j] for j in range(5) if i >> j & 1), [0.0]) for i in range(1, 32)] * 4
    rows = [(n, d, h, v) for n, (_, d, h, v) in enumerate(rows)]
    table = spark.createDataFrame(rows, "id bigint, date string, headline string, vector array<float>").repartition(5)
    index, stats = sr.text_index(table)
    queries = spark.createDataFrame([(1, "Vote bank storm rates oil"), (2, "oil oil"), (3, "nothing"), (4, None), (5, "storm vote")], "query_id bigint, query_text string")
    whole = sr.bm25(table, index, stats.first(), queries, 7).orderBy("query_id", "rank").collect()
    passes = sr.bm25(table.repartition(1), index, stats.first(), queries, 7, query_batch=1).orderBy("query_id", "rank").collect()
    assert whole == passes and {r.query_id for r in whole} == {1, 2, 5}
    n, mean = len(rows), sum(len(r[2].split()) for r in rows) / len(rows)
    for query, asked in ((1, words), (2, ["oil"]), (5, ["storm", "vote"])):
        df = {t: sum(t in r[2].split() for r in rows) for t in asked}
        score = lambda own: sum(np.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * len(own) / mean)) for t in asked if t in own)
        best = sorted((-round(score(r[2].split()), 9), r[0]) for r in rows)[:7]
        assert [(r.id, round(r.score, 9)) for r in whole if r.query_id == query] == [(i, -s) for s, i in best]
    plan = sr.bm25(table, index, stats.first(), queries, 7)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "MapInArrow" in plan
