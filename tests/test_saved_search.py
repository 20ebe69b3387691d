"""Search tables that outlive their job, and search from SQL."""

import datetime as dt

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.test_plans import plan_of
from tidewire.operators import search as sr
from tidewire.plans import search
from tidewire.sources.store import NamedTables, TableStore


def test_a_later_session_opens_the_newest_complete_version(spark, tmp_path):
    tables = NamedTables(spark, str(tmp_path / "saved"))
    with pytest.raises(LookupError):
        tables.open("t")
    tables.write(spark.range(3), "t", notes={"made": "first"})
    tables.write(spark.range(5).selectExpr("id", "id % 2 AS part"), "t", partition_by=["part"], notes={"made": "second"})
    spark.range(9).write.parquet(tables.new_folder("t"))  # a write that was never completed
    later = NamedTables(spark.newSession(), str(tmp_path / "saved"))
    assert later.latest("t").notes == {"made": "second"} and later.latest("t").version == 2
    assert sorted(map(tuple, later.open("t").collect())) == [(i, i % 2) for i in range(5)]


def test_search_jobs_replace_what_they_saved(spark, odd, tmp_path):
    for version in (1, 2):
        search.build_search_table(spark, odd, location=str(tmp_path))
        tables = NamedTables(spark.newSession(), str(tmp_path))
        assert tables.latest(search.SEARCH_TABLE).version == tables.latest(search.TEXT_INDEX).version == version
    assert int(tables.latest(search.TEXT_INDEX).notes["n_docs"]) == tables.open(search.SEARCH_TABLE).count()


def test_a_saved_headline_finds_itself_from_a_later_session(spark, sf0001, tmp_path):
    search.save_hashed_table(spark, sf0001, NamedTables(spark, str(tmp_path)), TableStore(str(tmp_path / "work")))
    session = spark.newSession()
    tables = NamedTables(session, str(tmp_path))
    known = tables.open(search.HASHED_TABLE).orderBy("id").limit(20).collect()
    asked = [(i, r.headline.upper(), None) for i, r in enumerate(known)] + [(50, known[0].headline, dt.date(1990, 1, 1)), (51, " ?! ", None), (52, None, None)]
    queries = session.createDataFrame(asked, "query_id bigint, query_text string, as_of date")
    found = search.search_by_text(tables, queries, TableStore(str(tmp_path / "later"))).collect()
    first = {r.query_id: r for r in found if r["rank"] == 1}
    assert set(first) == set(range(20)) and all(r.distance == 0 for r in first.values())
    assert all(first[i].headline.lower() == known[i].headline.lower() for i in first)


def test_embed_is_the_encoder_of_the_opened_table(spark, tmp_path):
    tables = NamedTables(spark, str(tmp_path))
    rows = spark.createDataFrame([(0, "2024-01-01", "oil", [1.0, 0.0])], "id bigint, date string, headline string, vector array<float>")
    sr.save_search_table(tables, "outside", rows, "enc-x")
    sr.save_search_table(tables, "hashed", rows, sr.HASHED_ENCODER)
    sr.open_search_table(tables, "hashed")
    assert len(spark.sql("SELECT embed('oil') AS v").first().v) == 32
    sr.open_search_table(tables, "outside")
    with pytest.raises(AnalysisException):
        spark.sql("SELECT embed('oil') AS v")

    def load():
        return lambda texts: np.array([[len(t), 1] for t in texts], np.float32)

    sr.open_search_table(tables, "outside", {"enc-x": load})
    assert spark.sql("SELECT embed(t) AS v FROM VALUES ('oil') AS x(t)").first().v == [3.0, 1.0]


def vectors(spark, n):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, 32)).astype("f4")
    x[7] = x[8]
    return x, spark.createDataFrame([(i, "2024-01-01", f"h{i}", v.tolist()) for i, v in enumerate(x)], "id bigint, date string, headline string, vector array<float>")


def test_lateral_search_answers_each_query_without_a_nested_loop(spark, tmp_path):
    x, table = vectors(spark, 500)
    bad = [(90, None), (91, [1.0]), (92, [float("nan")] * 32), (93, [None] * 32)]
    queries = spark.createDataFrame([(i, x[7 if i < 2 else i].tolist()) for i in range(20)] + bad, "query_id bigint, vector array<float>")
    queries.createOrReplaceTempView("scenario_queries")
    holes = spark.createDataFrame([(1000 + i, "2024-01-01", "hole", v) for i, v in bad], table.schema)
    search.register_query_search(spark, table.union(holes), queries, TableStore(str(tmp_path)), largest_k=5)
    answer = spark.sql(search.LATERAL_SEARCH_SQL)
    got = {}
    for r in sorted(answer.collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.id)
    want = {i: np.lexsort((np.arange(500), ((x - x[7 if i < 2 else i]).astype("f8") ** 2).sum(1)))[:5].tolist() for i in range(20)}
    assert got == want
    assert "NestedLoop" not in plan_of(answer) and "Cartesian" not in plan_of(answer)


def test_a_large_k_is_ranked_in_groups_first(spark):
    x, table = vectors(spark, 3000)
    search.register_search(spark, table)
    asked = ", ".join(f"CAST({v!r} AS FLOAT)" for v in x[3].tolist())
    answer = spark.sql(f"SELECT id FROM nearest_headlines(array({asked}), 2000)")
    plan = plan_of(answer)
    want = np.lexsort((np.arange(3000), ((x.astype("f8") - x[3].astype("f8")) ** 2).sum(1)))[:2000]
    assert {r.id for r in answer.collect()} == set(want.tolist())
    assert plan.index("SinglePartition") < plan.index("hashpartitioning") and plan.count("SinglePartition") == 1
