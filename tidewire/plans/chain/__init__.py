"""Chained prediction jobs: the event dataset, chain fitting, scoring with
overrides, evaluation against baselines, tuning and the metric reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tidewire.operators import dataset as ds
from tidewire.operators import labels as lb
from tidewire.operators import market as mk
from tidewire.operators import metrics as mt
from tidewire.operators import reports as rp
from tidewire.operators import search as sr
from tidewire.operators import sentiment as st
from tidewire.operators import tags as tg
from tidewire.operators.calendar import Calendar
from tidewire.plans import common
from tidewire.plans.common import new_store
from tidewire.plans.overrides import cleaned as cleaned_overrides
from tidewire.plans.labels import session_moves
from tidewire.plans.search import VECTOR_K, search_queries, search_table, stored_vectors
from tidewire.sources.tables import read_table

HEAD = ["indicator", "horizon"]
NO_OVERRIDES = "(model)"
CHAIN = "chain_heads"
LOW_CONFIDENCE = 0.4
BASELINES = {
}


def market_tables(spark: SparkSession, data_dir: str, store) -> tuple[Calendar, DataFrame, DataFrame]:
    """(calendar, session moves, market state), from the bars of the series that they are made from."""
    info = read_table(spark, data_dir, "series_info")
    indicators = {r.series for r in info.filter("is_indicator").select("series").collect()}  # the five predicted series
    cal, bars = common.calendar(spark, data_dir, store, mk.STATE_SERIES | indicators)
    moves = store.write(lb.session_moves(bars, info, cal), "session_moves")
    levels = store.write(mk.fill_market_gaps(bars, cal), "levels")
    return cal, moves, store.write(mk.market_state(levels), "market_state")


def event_dataset(spark: SparkSession, data_dir: str, store, market=None, touched: DataFrame | None = None) -> DataFrame:
    """The event dataset without titles, of the ``touched`` articles only if given. ``market`` are the ``market_tables``, if made before.

    Only what an article has of its own is written. Labels and market state, which all
    articles of a session share, are added whenever the events are read.
    """
    cal, moves, state = market or market_tables(spark, data_dir, store)
    articles, vectors, tags = event_sources(spark, data_dir)
    if touched is not None:
        articles, vectors, tags = (df.join(touched, "article_id", "left_semi") for df in (articles, vectors, tags))
    events = store.write(ds.dated_events(articles, cal, vectors, tg.encode_tags(tg.clean_tags(tags))), "events", partition_by=["split"])
    return ds.with_market(events, moves, state)


def event_sources(spark: SparkSession, data_dir: str, with_title: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(articles, vectors, tags) that events are made from."""
    return common.article_dates(spark, data_dir, with_title), stored_vectors(spark, data_dir), read_table(spark, data_dir, "article_tags")


def head_metrics(counts: DataFrame) -> DataFrame:
    """All metrics of each head, from the class counts of its predictions."""
    by = HEAD
    _, ece = mt.counted_calibration(counts, by)
    return (counts.groupBy(*by).agg(F.sum("n").alias("rows"))
            .join(mt.accuracy(counts, by, "n"), by).join(mt.macro_f1(counts, by, "n"), by)
            .join(mt.directional_accuracy(counts, by, "n"), by).join(ece, by))


def assemble_event_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training row per labelled event: title, stored embedding, market
    state known at publication, tag bits, fifteen labels and split; written
    partitioned by split."""
    store = new_store(spark, "assemble_event_dataset")
    cal, moves, state = market_tables(spark, data_dir, store)
    articles, vectors, tags = event_sources(spark, data_dir, with_title=True)
    data = ds.assemble(articles, cal, moves, vectors, tg.encode_tags(tg.clean_tags(tags)), state)
    return store.write(data, "event_dataset", partition_by=["split"])


def three_classes(scored: DataFrame) -> DataFrame:
    """Labels and predictions by direction alone: down, neutral, up."""
    return scored.withColumns({c: F.signum(c).cast("int") for c in ("label", "predicted")})


def always_neutral(data: DataFrame) -> DataFrame:
    """The test split with every label predicted as neutral."""
    test = ds.long_labels(data.filter(F.col("split") == "test"))
    return test.withColumn("predicted", F.lit(0)).withColumn("probs", F.array(*[F.lit(x) for x in (0.0, 0.0, 1.0, 0.0, 0.0)]))


def sentiment_scored(spark: SparkSession, data_dir: str, data: DataFrame, store) -> DataFrame:
    """The test split's directions as predicted from headline sentiment alone, fitted on the training split."""
    steps = st.latest_scores(read_table(spark, data_dir, "article_sentiment"))
    labels = three_classes(ds.long_labels(data).withColumn("predicted", F.lit(0))).drop("predicted")
    rows = (labels.join(data.select("article_id", "split"), "article_id").join(steps, "article_id", "left")
            .withColumn("step", F.coalesce("step", F.lit(st.UNKNOWN))))
    rows = store.write(rows.filter(F.col("split").isin("train", "test")), "sentiment_events")
    model = st.fit(rows.filter("split = 'train'").groupBy(*HEAD, "step", "label").agg(F.count("*").alias("n")))
    return st.predict(rows.filter("split = 'test'"), model)
