"""Physical plans: filters and column pruning reach the Parquet scan, and the
corpus-sized steps use the aggregation and limits meant for them."""

import datetime as dt

from pyspark.sql import functions as F

from tidewire.operators import headlines as hl
from tidewire.operators import targets as tg
from tidewire.operators.sampling import sample_per_group
from tidewire.plans.corpus import crawled_in_year
from tidewire.sources.tables import read_table


def plan_of(df) -> str:
    """The executed plan, with scan filters printed in full."""
    spark = df.sparkSession
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)


def scan_lines(plan: str):
    return [line for line in plan.split("\n") if "FileScan parquet" in line]


def test_price_history_filters_reach_the_scan(spark, sf0001):
    bars = read_table(spark, sf0001, "market_bars")
    (scan,) = scan_lines(plan_of(tg.price_history(bars, "SPX", dt.date(2024, 6, 1), years=10)))
    assert "EqualTo(series,SPX)" in scan
    assert "GreaterThan(bar_date," in scan and "LessThanOrEqual(bar_date," in scan
    assert "ReadSchema: struct<series:string,bar_date:date,close:double,volume:bigint>" in scan


def test_first_seen_reads_two_columns_and_aggregates_by_hash(spark, sf0001):
    lines = read_table(spark, sf0001, "news_articles")
    plan = plan_of(hl.first_seen(lines.filter(crawled_in_year(2020))))
    (scan,) = scan_lines(plan)
    assert "GreaterThanOrEqual(crawled_at," in scan and "LessThan(crawled_at," in scan
    assert "ReadSchema: struct<title:string,article_date:string,crawled_at:timestamp>" in scan
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_article_dedup_is_a_hash_aggregate(spark, sf0001):
    lines = read_table(spark, sf0001, "news_articles")
    plan = plan_of(hl.distinct_articles(lines, ("article_id", "article_date")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    (scan,) = scan_lines(plan)
    assert "ReadSchema: struct<article_id:bigint,article_date:string>" in scan


def test_per_group_sample_limits_each_task_before_the_shuffle(spark):
    df = spark.range(0, 5000).select(F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("grp"),
                                     F.col("id").cast("string").alias("title"))
    plan = plan_of(sample_per_group(df, "grp", 20, 42, ["title"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_batch_changes_do_not_shuffle_the_merged_rows(spark):
    import datetime as dt
    known = spark.createDataFrame([(f"t{i}", dt.date(2024, 1, 1 + i % 20)) for i in range(2000)],
                                  "title string, date date").repartition(4)
    batch = spark.createDataFrame([("t3", dt.date(2023, 12, 1)), ("t4", dt.date(2024, 2, 1)), ("new", dt.date(2024, 1, 9))],
                                  "title string, date date")
    changes = hl.changes_of_batch(batch, known)
    assert sorted(map(tuple, changes.collect())) == [("new", dt.date(2024, 1, 9)), ("t3", dt.date(2023, 12, 1))]
    plan = plan_of(changes)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
