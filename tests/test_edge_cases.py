"""Hand-worked cases for dates, bins, filters, labelling, splits and noise."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewire.functions.bins import return_bin
from tidewire.functions.dates import parse_yyyymmdd
from tidewire.operators import headlines as hl
from tidewire.operators import labels as lb
from tidewire.operators import targets as tg
from tidewire.operators.sampling import chronological_split
from tidewire.operators.ids import assign_row_ids
from tidewire.sources.store import TableStore, shared_root

D = dt.date


def store(spark, name):
    return TableStore.for_run(spark, name)


def test_dates_valid_only_when_real_eight_digit(spark):
    df = spark.createDataFrame([("20241301",), ("2024-03-01",), ("",), (None,), ("20240229",),
                                ("20230229",), ("2024011",), ("202401011",)], "s string")
    got = [r[0] for r in df.select(parse_yyyymmdd(F.col("s"))).collect()]
    assert got == [None, None, None, None, D(2024, 2, 29), None, None, None]


def test_strict_parse_raises(spark):
    from tidewire.functions.dates import strict_yyyymmdd
    df = spark.createDataFrame([("20241301",)], "s string")
    with pytest.raises(Exception):
        df.select(strict_yyyymmdd(F.col("s"))).collect()


def test_return_bins_are_right_closed(spark):
    vals = [-1.0, -0.01, 0.0, 0.01, 1.0, 1.5, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], "r double")
    assert [r[0] for r in df.select(return_bin(F.col("r"))).collect()] == [0, 4, 5, 5, 9, 10, None, None]


def test_return_from_exact_prices_lands_in_inner_bin(spark):
    bars = spark.createDataFrame([("SPX", D(2024, 1, 2), 100.0), ("SPX", D(2024, 1, 3), 101.0)],
                                 "series string, bar_date date, close double")
    rows = tg.daily_returns(bars).orderBy("bar_date").collect()
    assert rows[1]["ret"] == 0.01


def labelling_inputs(spark):
    bars = spark.createDataFrame(
        [("SPX", D(2024, 1, 2), None, 100.0, 1, None), ("SPX", D(2024, 1, 3), None, 101.0, 1, None),
         ("SPX", D(2024, 1, 4), None, 97.0, 1, None), ("SPX", D(2024, 1, 5), None, 99.0, 1, None),
         ("SPX", D(2024, 1, 8), None, 110.0, 1, None)],
        "series string, bar_date date, open double, close double, volume bigint, loaded_at timestamp")
    lines = spark.createDataFrame(
        [(1, "Rates rise", "20240104"), (2, "Rates rise", "20240103"), (3, "rates rise", "20240104"),
         (4, "Oil supply cut", "20240105"), (5, "Weekend summit", "20240106"),
         (6, "Tariff award upheld", "20240108"), (7, None, "20240104"), (7, None, "20240104")],
        "article_id bigint, title string, article_date string")
    return bars, lines


def test_labelling_worked_example(spark):
    bars, lines = labelling_inputs(spark)
    targets = tg.price_targets(bars)
    catalog = tg.class_catalog(targets)
    assert {r["class_name"]: r["label"] for r in catalog.collect()} == {
        "price_(-0.01, 0.01]": 0, "price_(-0.05, -0.03]": 1, "price_(0.01, 0.03]": 2, "price_(0.1, 1]": 3}
    heads = hl.first_seen(lines)
    nxt = {r["title"]: r["label"] for r in tg.training_pairs(heads, targets, catalog, 1, "next").collect()}
    prev = {r["title"]: r["label"] for r in tg.training_pairs(heads, targets, catalog, 1, "previous").collect()}
    same = {r["title"]: r["label"] for r in tg.training_pairs(heads, targets, catalog, 0, "next").collect()}
    assert same == {"Rates rise": 0, "rates rise": 1, "Oil supply cut": 2, "Tariff award upheld": 3}
    assert prev == {"rates rise": 0, "Oil supply cut": 1, "Tariff award upheld": 2}
    assert nxt == {"Rates rise": 1, "rates rise": 2, "Oil supply cut": 3}


def test_keyword_filter_matches_whole_words(spark):
    df = spark.createDataFrame([("War ends",), ("Tariff award upheld",), ("FLOOD warning",), ("floods recede",),
                                ("Trade war, again",), ("",)], "title string")
    kept = sorted(r[0] for r in hl.exclude_keywords(df).collect())
    assert kept == ["", "Tariff award upheld", "floods recede"]


def test_commentary_filter_splits_the_table(spark):
    # Made-up headlines for the test.
    df = spark.createDataFrame([("Acme upgrades outlook",), ("Price Target raised",), ("price target cut",),
                                ("Storm hits port",)], "title string")
    kept, removed = hl.split_commentary(df)
    assert sorted(r[0] for r in kept.collect()) == ["Storm hits port", "price target cut"]
    assert kept.count() + removed.count() == df.count()


def test_chronological_split_seven_rows(spark):
    df = spark.createDataFrame([(f"t{i}", D(2024, 1, 1 + i)) for i in range(7)], "title string, date date")
    numbered = assign_row_ids(df, ["date", "title"], store(spark, "split7"), num_partitions=3)
    split = chronological_split(numbered, 0.2)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 5, "validate": 2}


def test_row_ids_dense_under_a_hot_date(spark):
    rows = [(f"t{i:05d}", D(2024, 1, 1)) for i in range(3000)] + [(f"u{i}", D(2024, 1, 2 + i % 9)) for i in range(900)]
    df = spark.createDataFrame(rows, "title string, date date")
    got = assign_row_ids(df, ["date", "title"], store(spark, "hot"), num_partitions=7)
    ordered = sorted(((r["date"], r["title"]) for r in got.collect()))
    ids = {(r["date"], r["title"]): r["id"] for r in got.collect()}
    assert [ids[k] for k in ordered] == list(range(len(rows)))


def test_volatility_classes_left_closed(spark):
    df = spark.createDataFrame([(m, 1.0) for m in (-2.5, -2.0, -1.0, 0.0, 1.0, 2.0)], "m double, s double")
    got = [r[0] for r in df.select(lb.volatility_class(F.col("m"), F.col("s"))).collect()]
    assert got == [-2, -1, 0, 0, 1, 2]


def test_noise_shares_and_reproducibility(spark):
    n = 200_000
    base = spark.range(n).select(F.col("id").alias("article_id"), F.lit("SPX").alias("indicator"),
                                 F.lit(1).alias("horizon"), (F.col("id") % 3 - 1).cast("int").alias("label"))
    noisy = lb.perturb_labels(base, seed=3)
    d = noisy.select(F.abs(F.col("noisy") - F.col("label")).alias("d"))
    shares = {r["k"]: r["count"] / n for r in d.select(F.least("d", F.lit(2)).alias("k")).groupBy("k").count().collect()}
    assert abs(shares[0] - 0.70) < 0.01 and abs(shares[1] - 0.21) < 0.01 and abs(shares[2] - 0.09) < 0.01
    assert noisy.filter((F.col("noisy") < -2) | (F.col("noisy") > 2)).count() == 0
    again = lb.perturb_labels(base.repartition(5), seed=3)
    assert noisy.exceptAll(again).count() == 0


def test_workspace_prefers_checkpoint_dir(spark):
    assert shared_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_mean_pool_ignores_masked_tokens(spark):
    from tidewire.functions.vectors import mean_pool
    df = spark.createDataFrame([([[1.0, 2.0], [3.0, 4.0], [9.0, 9.0]], [1, 1, 0]),
                                ([[1.0, 2.0], [3.0, 4.0]], [0, 0])], "v array<array<double>>, m array<int>")
    got = [r[0] for r in df.select(mean_pool(F.col("v"), F.col("m"))).collect()]
    assert got == [[2.0, 3.0], [0.0, 0.0]]


def test_token_ids_are_padded_with_a_mask(spark):
    from tidewire.functions.hashing import hash60
    from tidewire.functions.text import token_ids
    df = spark.createDataFrame([("Oil supply, CUT!",), ("",), (" ".join(["w"] * 40),)], "t string")
    rows = df.select(token_ids(F.col("t"), 4).alias("x")).collect()
    ids, mask = rows[0]["x"]["ids"], rows[0]["x"]["mask"]
    want = [r[0] for r in spark.createDataFrame([("oil",), ("supply",), ("cut",)], "w string")
            .select(hash60(F.col("w"))).collect()]
    assert ids == want + [0] and mask == [1, 1, 1, 0]
    assert rows[1]["x"]["ids"] == [0, 0, 0, 0] and rows[1]["x"]["mask"] == [0, 0, 0, 0]
    assert rows[2]["x"]["mask"] == [1, 1, 1, 1] and len(set(rows[2]["x"]["ids"])) == 1


def test_batch_merges_in_any_order_and_twice_equal_one_ingest(spark, odd):
    from tidewire.sources.tables import read_table
    lines = read_table(spark, odd, "news_articles")
    want = sorted(map(tuple, hl.first_seen(lines).collect()))
    crawled = F.col("crawled_at")
    cuts = [F.lit("2019-01-01").cast("timestamp"), F.lit("2022-01-01").cast("timestamp")]
    parts = [lines.filter(crawled < cuts[0]),
             lines.filter((crawled >= cuts[0]) & (crawled < cuts[1])),
             lines.filter(crawled >= cuts[1])]
    for order in ([0, 1, 2, 2], [2, 0, 1, 0]):
        merged = spark.createDataFrame([], "title string, date date")
        for step, k in enumerate(order):
            changes = hl.changes_of_batch(hl.first_seen(parts[k]), merged)
            if k in order[:step]:
                assert changes.count() == 0  # a batch merged again changes nothing
            merged = merged.unionByName(changes)
        assert sorted(map(tuple, hl.compact_headlines(merged).collect())) == want


def test_missing_labels_stay_missing_and_chances_follow_the_draws(spark):
    from tidewire.functions.hashing import chance, uniform

    rows = spark.range(2000).select(F.col("id").alias("article_id"), F.lit("SPX").alias("indicator"), F.lit(5).alias("horizon"),
                                    F.when(F.col("id") % 2 == 0, 1).alias("label"))
    noisy = lb.perturb_labels(rows, seed=3)
    assert noisy.filter("label IS NULL AND noisy IS NOT NULL").count() == 0
    assert noisy.filter("label IS NOT NULL AND noisy IS NULL").count() == 0
    for p in (0.0, 0.3, 0.7, 1.0):
        assert rows.filter(chance(p, 3, F.col("article_id"), salt="s") != (uniform(3, F.col("article_id"), salt="s") < p)).count() == 0


def test_an_article_crawled_with_two_dates_is_one_event_for_each(spark):
    from tidewire.operators.calendar import Calendar
    from tidewire.operators.dataset import EMBED_WIDTH, assemble
    from tidewire.operators.market import STATE_FEATURES

    day = lambda d: dt.date(2021, 12, d)
    cal = Calendar.from_sessions(spark.createDataFrame([(day(d),) for d in (1, 2, 3, 6)], "session date"))
    articles = spark.createDataFrame([(1, "made up", day(1), None), (1, "made up", day(2), dt.datetime(2021, 12, 3, 2)), (None, "no id", day(2), None)],
                                     "article_id bigint, title string, date date, published_at timestamp")
    moves = spark.createDataFrame([("SPX", day(d), 1, d - 3) for d in (2, 3)], "indicator string, reaction date, horizon int, label int")
    vectors = spark.createDataFrame([(1, [0.5] * EMBED_WIDTH)], "article_id bigint, vector array<float>")
    tags = spark.createDataFrame([], "article_id bigint, bits array<double>")
    state = spark.createDataFrame([(day(2), *[2.0] * len(STATE_FEATURES))], ", ".join(["date date", *(f"{f} double" for f in STATE_FEATURES)]))
    got = {(r.date.day, r.split, r.SPX_1, r.state[0], r.embedding[0]) for r in assemble(articles, cal, moves, vectors, tags, state).collect()}
    assert got == {(1, "train", -1, 0.0, 0.5), (2, "train", 0, 2.0, 0.5)}
    assert assemble(articles, cal, moves, vectors, tags, state).count() == 2
