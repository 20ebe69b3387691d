"""Stages that several jobs share, each reading the input tables afresh."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import headlines as hl
from tidewire.operators import targets as tg
from tidewire.operators.calendar import Calendar, sessions
from tidewire.sources.store import NamedTables, TableStore, shared_root
from tidewire.sources.tables import read_table


def ingest(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Writes the quarantine of malformed lines and the headline table; returns headlines."""
    lines = read_table(spark, data_dir, "news_articles")
    store.write(hl.malformed_lines(lines).drop("date", "valid"), "quarantine")
    return store.write(hl.first_seen(lines), "headlines")


def merged_bars(spark: SparkSession, data_dir: str, store: TableStore, series: set[str] | None = None) -> DataFrame:
    """Writes the clean bars, of the named ``series`` only if given."""
    deliveries = read_table(spark, data_dir, "market_bars")
    if series is not None:
        deliveries = deliveries.filter(F.col("series").isin(*sorted(series)))
    return store.write(tg.merge_bars(None, deliveries), "bars")


def spx_targets(spark: SparkSession, data_dir: str, store: TableStore, series: str = "SPX") -> DataFrame:
    bars = merged_bars(spark, data_dir, store)
    return store.write(tg.price_targets(bars, series), "targets")


def training_pairs(spark: SparkSession, data_dir: str, store: TableStore,
                   direction: str = "next") -> DataFrame:
    headlines = ingest(spark, data_dir, store)
    targets = spx_targets(spark, data_dir, store)
    catalog = store.write(tg.class_catalog(targets), "class_catalog")
    pairs = tg.training_pairs(headlines, targets, catalog, lag=1, direction=direction)
    return store.write(pairs, "pairs")


def calendar(spark: SparkSession, data_dir: str, store: TableStore, series: set[str] | None = None) -> tuple[Calendar, DataFrame]:
    bars = merged_bars(spark, data_dir, store, series)
    cal = Calendar.from_sessions(sessions(bars))
    cal.days = store.write(cal.days, "calendar")
    return cal, bars


def article_dates(spark: SparkSession, data_dir: str, with_title: bool = False) -> DataFrame:
    """Distinct articles with publication time and parsed date (null where
    malformed); titles, the widest column, only when asked for."""
    lines = read_table(spark, data_dir, "news_articles")
    cols = ("article_id", "article_date", "published_at") + (("title",) if with_title else ())
    return hl.with_parsed_dates(hl.distinct_articles(lines, cols))


def new_store(spark: SparkSession, job: str) -> TableStore:
    return TableStore.for_run(spark, job)


def saved(spark: SparkSession, data_dir: str, location: str | None = None) -> NamedTables:
    """The tables and models that jobs keep for each other: at ``location``, or in the
    shared folder under a name derived from that of the data folder."""
    own = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return NamedTables(spark, location or f"{shared_root(spark)}/tidewire/saved/{own}")


def cols(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*[F.col(n) for n in names])


def stored_articles(spark: SparkSession, data_dir: str, store: TableStore, with_title: bool = False) -> DataFrame:
    """``article_dates`` written once per run and read back by every step that
    needs it, so the crawl is deduplicated once per job."""
    name = "articles_titled" if with_title else "articles"
    if store.has(name):
        return store.read(spark, name)
    return store.write(article_dates(spark, data_dir, with_title), name)
