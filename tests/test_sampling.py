"""Exact samples by seeded hash."""

from pyspark.sql import functions as F

from tidewire.operators.sampling import sample_exact, sample_per_group


def headlines(spark, n):
    return spark.range(n).select(F.concat(F.lit("title "), F.col("id")).alias("title"),
                                 F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 300).cast("int")).alias("date"))


def test_sample_is_exact_and_partition_independent(spark):
    df = headlines(spark, 20000)
    a = sample_exact(df, 1234, 42, ["title"], order_cols=["date", "title"])
    b = sample_exact(df.repartition(13), 1234, 42, ["title"], order_cols=["date", "title"])
    rows = a.collect()
    assert len(rows) == 1234 and len({r["title"] for r in rows}) == 1234
    assert [tuple(r) for r in rows] == [tuple(r) for r in b.collect()]
    assert [(r["date"], r["title"]) for r in rows] == sorted((r["date"], r["title"]) for r in rows)


def test_sample_larger_than_table_returns_all(spark):
    assert sample_exact(headlines(spark, 50), 1000, 42, ["title"]).count() == 50


def test_sample_is_roughly_uniform(spark):
    df = headlines(spark, 20000).withColumn("half", (F.col("title").substr(7, 10).cast("int") < 10000))
    s = sample_exact(df, 4000, 7, ["title"])
    share = s.filter("half").count() / 4000
    assert 0.46 < share < 0.54


def test_per_group_sample_caps_each_group(spark):
    df = headlines(spark, 3000).withColumn("grp", F.when(F.col("date") < "2020-02-01", "a").otherwise("b"))
    s = sample_per_group(df, "grp", 200, 42, ["title"])
    counts = {r["grp"]: r["count"] for r in s.groupBy("grp").count().collect()}
    assert counts == {"a": 200, "b": 200}
    tiny = sample_per_group(df.filter("title = 'title 1'"), "grp", 200, 42, ["title"])
    assert tiny.count() == 1
