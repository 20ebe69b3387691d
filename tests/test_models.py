"""Fitted models on planted signals: they must beat the majority class."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tidewire.operators import models as md
from tidewire.operators.dataset import long_labels
from tidewire.plans.review import classify_with_reviews
from tidewire.sources.store import NamedTables

D = dt.date
WORDS = ["alpha", "bravo", "charlie", "delta", "echo", "foxtrot", "golf", "hotel", "india", "juliet"]
SIGNALS = ["surge", "slump", "calm"]


def planted_pairs(spark, n=600, seed=1):
    """Made-up titles: one signal word fixes the label, the rest is noise."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = rnd.choice([0, 0, 1, 2])
        words = rnd.sample(WORDS, 4) + [SIGNALS[label]]
        rnd.shuffle(words)
        rows.append((" ".join(words) + f" {i}", D(2020, 1, 1) + dt.timedelta(days=i // 3), label))
    return spark.createDataFrame(rows, "title string, date date, label bigint")


def test_headline_classifier_beats_majority_and_reloads(spark, tmp_path):
    pairs = planted_pairs(spark)
    train, val = pairs.filter(F.col("date") < D(2020, 5, 10)), pairs.filter(F.col("date") >= D(2020, 5, 10))
    model = md.fit_headline_classifier(train, 4)
    acc = model.transform(val).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    majority = val.groupBy("label").count().agg(F.max("count")).first()[0] / val.count()
    assert acc > majority
    catalog = spark.createDataFrame([(f"c{i}", i, i) for i in range(4)], "class_name string, label bigint, bin int")
    md.save_classifier(NamedTables(spark, str(tmp_path)), "clf", model, catalog)
    first = md.score_headlines(model, catalog, pairs).orderBy("title").collect()
    again_model, again_catalog = md.load_classifier(NamedTables(spark.newSession(), str(tmp_path)), "clf")
    second = md.score_headlines(again_model, again_catalog, pairs).orderBy("title").collect()
    assert first == second
    assert all(len(r["probs"]) == 4 and abs(sum(r["probs"]) - 1) < 1e-6 for r in first)
    assert len(md.loss_history(model, spark).collect()) > 1


def test_encoder_places_same_reaction_closer(spark):
    pairs = planted_pairs(spark, 900)
    tokens = md.fit_encoder(pairs, 3)
    vec = {r["token"]: r["vector"] for r in tokens.collect()}
    words = pairs.selectExpr("explode(split(lower(title), '[^a-z0-9]+')) AS w").where("w <> ''").distinct()
    assert words.count() <= len(vec) and set(SIGNALS) <= set(vec)
    emb = md.encode_with_tokens(pairs, tokens, dim=3).join(pairs, "title")
    import numpy as np
    by_label = {}
    for r in emb.collect():
        by_label.setdefault(r["label"], []).append(np.array(r["vector"]))
    cents = {k: np.mean(v, axis=0) for k, v in by_label.items()}
    own = np.mean([np.linalg.norm(v - cents[k]) for k, vs in by_label.items() for v in vs])
    other = np.mean([min(np.linalg.norm(v - cents[j]) for j in cents if j != k) for k, vs in by_label.items() for v in vs])
    assert own < other


def test_words_of_long_titles_do_not_carry_them(spark):
    long = " ".join(f"w{i}" for i in range(60_000))  # made up; its copies for each word would fill the memory
    titles = spark.createDataFrame([(long,), ("W1 w2 w2",), ("w1 unknown",), ("...",), (None,), ("w1 unknown",)], "title string")
    vectors = spark.createDataFrame([("w1", [1.0, 0.0]), ("w2", [4.0, -2.0])], "token string, vector array<float>")
    got = md.encode_with_tokens(titles, vectors, 2).collect()
    assert len(got) == 5
    assert {r.title: r.vector for r in got} == {
        None: [0, 0], "...": [0, 0], "W1 w2 w2": [3, pytest.approx(-4 / 3)], "w1 unknown": [1, 0], long: [2.5, -1]}


def test_event_classifier_beats_majority(spark):
    rnd = random.Random(3)
    arts, reviews = [], []
    for i in range(500):
        is_event = rnd.random() < 0.6
        word = "explosion" if is_event else "upgrade"
        arts.append((i, f"{word} {' '.join(rnd.sample(WORDS, 3))}"))
        reviews.append((i, "event" if is_event else "commentary", "r1", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)))
    articles = spark.createDataFrame(arts, "article_id bigint, title string")
    rv = spark.createDataFrame(reviews, "article_id bigint, label string, reviewer string, reviewed_at timestamp")
    scored, metrics = classify_with_reviews(articles, rv)
    m = metrics.first()
    assert m["accuracy"] > m["majority"]
    assert scored.filter((F.col("p_event") < 0) | (F.col("p_event") > 1)).count() == 0
    assert scored.filter(F.col("is_event") != (F.col("p_event") >= 0.5)).count() == 0


def planted_chain(spark, n=400, seed=4):
    """Made-up events: the 1-day label is hidden noise; 5- and 15-day labels copy it."""
    rnd = random.Random(seed)
    rows = []
    heads = {}
    for i in range(n):
        l1 = rnd.choice([-2, -1, 0, 1, 2])
        row = {"article_id": i, "date": D(2020, 1, 1), "split": "train", "title": f"t{i}",
               "embedding": [rnd.random() for _ in range(4)], "tags": [0.0, 0.0], "state": [rnd.random()]}
        for ind in ("SPX", "VIX", "DXY", "WTI", "US10Y"):
            for h in (1, 5, 15):
                row[f"{ind}_{h}"] = l1
        rows.append(row)
    return spark.createDataFrame(rows)


def test_scenarios_stand_on_the_session_before_their_date(spark):
    from tidewire.operators.calendar import Calendar
    from tidewire.operators.dataset import scenario_events
    from tidewire.operators.market import STATE_FEATURES

    cal = Calendar.from_sessions(spark.createDataFrame([(D(2024, 1, d),) for d in (2, 3, 5)], "session date"))
    state = spark.createDataFrame([(D(2024, 1, d), *[float(d)] * len(STATE_FEATURES)) for d in (3, 5)], ", ".join(["date date", *(f"{f} double" for f in STATE_FEATURES)]))
    good = [0.5] * 32
    rows = [(1, D(2024, 1, 5), good), (2, None, good), (3, D(2024, 1, 2), good), (4, None, good[1:]), (5, None, [float("inf"), *good[1:]]), (6, D(2030, 1, 1), good), (7, D(2024, 1, 3), good)]
    got = {r.query_id: (r.state_date.day, r.state[0]) for r in scenario_events(spark.createDataFrame(rows, "query_id bigint, as_of date, vector array<float>"), cal, state).collect()}
    assert got == {1: (3, 3.0), 2: (5, 5.0), 6: (5, 5.0), 7: (2, 0.0)}
