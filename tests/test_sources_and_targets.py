"""Reading crawl lines from a folder tree of JSON files, trailing price
history, and labels from wide one-hot targets."""

import datetime as dt

from pyspark.sql import functions as F

from tidewire.operators import targets as tg
from tidewire.sources.store import TableStore
from tidewire.sources.tables import read_crawl_lines, read_table

D = dt.date


def test_json_line_tree_reads_like_the_table(spark, odd):
    lines = read_table(spark, odd, "news_articles")
    root = TableStore.for_run(spark, "json_lines").root
    # Two nested folders of JSON-lines files, split by crawl year parity, plus a
    # stray non-JSON file that the glob filter must skip.
    odd_year = (F.year("crawled_at") % 2) == 1
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    lines.filter(odd_year).write.option("timestampFormat", micros).json(f"{root}/crawl/a/b")
    lines.filter(~odd_year).write.option("timestampFormat", micros).json(f"{root}/crawl/c")
    spark.createDataFrame([("not a line",)], "value string").write.text(f"{root}/crawl/notes")
    got = read_crawl_lines(spark, f"{root}/crawl", fmt="json")
    assert got.schema == lines.schema
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, lines.collect()), key=repr)


def test_price_history_trails_as_of(spark):
    bars = spark.createDataFrame([
        ("SPX", D(2014, 6, 1), 1.0, 10), ("SPX", D(2014, 6, 2), 2.0, 11), ("SPX", D(2024, 6, 1), 3.0, 12),
        ("SPX", D(2024, 6, 2), 4.0, 13), ("VIX", D(2024, 6, 1), 5.0, None)],
        "series string, bar_date date, close double, volume bigint")
    got = tg.price_history(bars, "SPX", D(2024, 6, 1), years=10).orderBy("date").collect()
    assert [(r["date"], r["volume"], r["price"]) for r in got] == [(D(2014, 6, 2), 11, 2.0), (D(2024, 6, 1), 12, 3.0)]


def test_one_hot_to_label_takes_first_largest(spark):
    names = ["price_(-0.01, 0.01]", "price_(0.01, 0.03]"]
    wide = spark.createDataFrame([
        (D(2024, 1, 2), {"price_(-0.01, 0.01]": 0, "price_(0.01, 0.03]": 1, "price_null": 0}),
        (D(2024, 1, 3), {"price_(-0.01, 0.01]": 1, "price_(0.01, 0.03]": 0, "price_null": 0}),
        (D(2024, 1, 4), {"price_(-0.01, 0.01]": 0, "price_(0.01, 0.03]": 0, "price_null": 1})],
        "date date, flags map<string, tinyint>")
    got = {r["date"]: r["label"] for r in tg.one_hot_to_label(wide, names).collect()}
    assert got == {D(2024, 1, 2): 1, D(2024, 1, 3): 0, D(2024, 1, 4): None}


def test_one_hot_round_trip_gives_catalog_labels(spark, odd):
    from tidewire.plans import common
    store = TableStore.for_run(spark, "one_hot_round_trip")
    targets = common.spx_targets(spark, odd, store)
    catalog = tg.class_catalog(targets)
    names = [r["class_name"] for r in catalog.orderBy("label").collect()]
    wide = tg.one_hot_targets(targets.filter(F.col("bin").isNotNull()), names)
    back = tg.one_hot_to_label(wide, names).select("date", "label")
    want = targets.join(catalog, "bin").select("date", "label")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))


def test_max_samples_draws_exactly_and_orders_by_date(spark, odd):
    from tidewire.plans import common
    store = TableStore.for_run(spark, "max_samples")
    headlines = common.ingest(spark, odd, store)
    targets = common.spx_targets(spark, odd, store)
    catalog = tg.class_catalog(targets)
    full = tg.training_pairs(headlines, targets, catalog)
    n = full.count()
    few = tg.training_pairs(headlines, targets, catalog, max_samples=25).collect()
    assert len(few) == min(25, n)
    assert [(r["date"], r["title"]) for r in few] == sorted((r["date"], r["title"]) for r in few)
    everything = tg.training_pairs(headlines, targets, catalog, max_samples=n + 10)
    assert everything.count() == n


def test_whole_day_split_moves_the_boundary_day(spark):
    from tidewire.operators.sampling import chronological_split
    rows = [(i, D(2024, 1, 1 + i // 3), f"t{i}") for i in range(10)]  # three per day, ids 0..9
    df = spark.createDataFrame(rows, "id bigint, date date, title string")
    plain = {r["id"]: r["split"] for r in chronological_split(df, 0.2).collect()}
    assert [i for i, s in plain.items() if s == "validate"] == [8, 9]
    whole = {r["id"]: r["split"] for r in chronological_split(df, 0.2, whole_days=True).collect()}
    assert sorted(i for i, s in whole.items() if s == "validate") == [6, 7, 8, 9]
