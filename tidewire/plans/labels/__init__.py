"""Label jobs: five-class forward moves per event, date splits, balance checks and noise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import headlines as hl
from tidewire.operators import labels as lb
from tidewire.operators import sentiment as st
from tidewire.operators import targets as tg
from tidewire.plans import common
from tidewire.plans.common import new_store
from tidewire.sources.tables import read_table

NOISE_SEED = 7


def event_labels(spark: SparkSession, data_dir: str, store) -> DataFrame:
    cal, bars = common.calendar(spark, data_dir, store)
    articles = common.stored_articles(spark, data_dir, store)
    labels = lb.event_labels(articles, bars, read_table(spark, data_dir, "series_info"), cal)
    return store.write(labels, "event_labels")


def session_moves(spark: SparkSession, data_dir: str, store):
    """(calendar, moves): each indicator's moves and classes after every session."""
    cal, bars = common.calendar(spark, data_dir, store)
    return cal, store.write(lb.session_moves(bars, read_table(spark, data_dir, "series_info"), cal), "session_moves")


def distribution(spark: SparkSession, data_dir: str, store) -> DataFrame:
    cal, moves = session_moves(spark, data_dir, store)
    counts = lb.reaction_counts(common.article_dates(spark, data_dir), cal)
    return store.write(lb.class_distribution(moves, counts), "class_distribution")


def splits(spark: SparkSession, data_dir: str, store) -> DataFrame:
    return store.write(lb.split_by_date(common.stored_articles(spark, data_dir, store)), "splits")


def build_event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated article labelled -2..+2 per indicator and horizon (1, 5, 15
    sessions) by its forward move in units of trailing 60-session volatility."""
    return event_labels(spark, data_dir, new_store(spark, "build_event_labels"))


def split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles assigned to train (before 2022), validate (2022-23) or test (2024-25)."""
    return splits(spark, data_dir, new_store(spark, "split_by_date"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and shares per split, indicator, horizon and class.

    Heads whose neutral share lies outside 55-65% are written as flags.
    """
    store = new_store(spark, "class_distribution")
    dist = distribution(spark, data_dir, store)
    store.write(lb.neutral_share_flags(dist), "neutral_share_flags")
    return dist


def oversample_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme-labelled training rows repeated three times; others once."""
    store = new_store(spark, "oversample_extremes")
    return lb.oversample_extremes(event_labels(spark, data_dir, store), splits(spark, data_dir, store))


def perturb_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event labels with seeded noise: kept 70%, moved one class 21%, further 9%."""
    store = new_store(spark, "perturb_labels")
    labels = event_labels(spark, data_dir, store).select("article_id", "indicator", "horizon", "label")
    return lb.perturb_labels(labels, NOISE_SEED)


def neutral_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The always-neutral predictor on the test split: accuracy, macro F1, directional accuracy."""
    return lb.always_neutral(distribution(spark, data_dir, new_store(spark, "neutral_baseline")).filter(F.col("split") == "test"))


def category_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tagged event category and escalation: how each indicator moved at
    1, 5 and 15 sessions, in units of its trailing volatility."""
    from tidewire.plans.tags import clean_tags
    store = new_store(spark, "category_reactions")
    cal, moves = session_moves(spark, data_dir, store)
    tags = clean_tags(spark, data_dir, store).filter(F.col("category").isNotNull()).select("article_id", "category", "escalation")
    tagged = common.article_dates(spark, data_dir).join(tags, "article_id")
    return lb.category_reactions(moves, lb.reaction_counts(tagged, cal, "category", "escalation"))


def shock_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often an indicator's class at one horizon is followed by each indicator's class at the next."""
    cal, moves = session_moves(spark, data_dir, new_store(spark, "shock_transitions"))
    return lb.shock_transitions(moves, lb.reaction_counts(common.article_dates(spark, data_dir), cal))


def labels_changed_by_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event labels from the first deliveries of all bars beside those from the latest, where they differ."""
    store = new_store(spark, "labels_changed_by_revisions")
    cal, after = session_moves(spark, data_dir, store)
    first = store.write(tg.earliest_bars(read_table(spark, data_dir, "market_bars")), "first_bars")
    before = lb.session_moves(first, read_table(spark, data_dir, "series_info"), cal)
    return lb.changed_labels(common.article_dates(spark, data_dir), before, after, cal)


def sentiment_signal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether headline sentiment alone predicts each head's direction better than always expecting no move."""
    store = new_store(spark, "sentiment_signal_check")
    cal, moves = session_moves(spark, data_dir, store)
    steps = common.article_dates(spark, data_dir).join(st.latest_scores(read_table(spark, data_dir, "article_sentiment")), "article_id")
    events = lb.reaction_counts(steps, cal, "step").join(F.broadcast(moves), "reaction")
    counts = events.groupBy(lb.split_of(F.col("date")).alias("split"), "indicator", "horizon", "step", F.signum("label").cast("int").alias("label")).agg(F.sum("articles").alias("n"))
    return st.signal_check(store.write(counts, "counts"))


def purge_split_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose label window or headline reaches into another split, and a clean split for all others."""
    store = new_store(spark, "purge_split_leaks")
    cal, _ = common.calendar(spark, data_dir, store)
    return lb.purge_split_leaks(common.stored_articles(spark, data_dir, store, with_title=True), cal)


def headlines_behind_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each extreme move of an indicator, the new event headlines that most outlets carried just before it."""
    cal, moves = session_moves(spark, data_dir, new_store(spark, "headlines_behind_shocks"))
    lines = hl.with_parsed_dates(read_table(spark, data_dir, "news_articles").select("title", "source", "article_date"))
    return lb.headlines_behind_shocks(hl.split_commentary(lines)[0], moves, cal)
