"""Aligning articles to trading sessions in exchange-local time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.time import exchange_local
from tidewire.operators.calendar import Calendar

OPEN_MINUTE = 9 * 60 + 30
CLOSE_MINUTE = 16 * 60


def with_local_time(articles: DataFrame) -> DataFrame:
    """Adds ``local_date`` and ``local_minute`` of ``published_at`` in New York time."""
    local = exchange_local(F.col("published_at"), articles.sparkSession)
    return (articles.withColumn("local_date", F.to_date(local))
            .withColumn("local_minute", F.hour(local) * 60 + F.minute(local)))


def align_next_session(articles: DataFrame, calendar: Calendar) -> DataFrame:
    """Reaction = first session strictly after the New York publication date."""
    timed = with_local_time(articles)
    pub = timed.withColumn("pub_date", F.coalesce("local_date", "date")).filter(F.col("pub_date").isNotNull())
    looked = calendar.lookup(pub.select("article_id", "pub_date"), "pub_date", "p_")
    return looked.select("article_id", "pub_date", F.col("p_next_session").alias("reaction"))


def align_by_market_hours(articles: DataFrame, calendar: Calendar) -> DataFrame:
    """Same session when published before the 09:30 open on a session day, else the next."""
    timed = with_local_time(articles).filter(F.col("published_at").isNotNull() | F.col("date").isNotNull())
    base = timed.withColumn("_d", F.coalesce("local_date", "date"))
    looked = calendar.lookup(base.select("article_id", "_d", "local_minute", "published_at"), "_d", "c_")
    same = (F.col("published_at").isNotNull() & F.col("c_is_session")
            & (F.col("local_minute") < OPEN_MINUTE))
    return looked.select("article_id", F.when(same, F.col("_d")).otherwise(F.col("c_next_session")).alias("reaction"))


def with_close_date(articles: DataFrame, calendar: Calendar) -> DataFrame:
    """Adds ``close_date``, the latest session whose close is known at publication, or null.

    With a timestamp: the local date itself if it is a session and the time is
    16:00 or later, otherwise the latest session before the local date. With a
    date only: the latest session before that date.
    """
    timed = with_local_time(articles).withColumn("_d", F.coalesce("local_date", "date"))
    looked = calendar.lookup(timed, "_d", "c_")
    same = (F.col("published_at").isNotNull() & F.col("c_is_session")
            & (F.col("local_minute") >= CLOSE_MINUTE))
    return looked.select(*articles.columns, F.when(same, F.col("_d")).otherwise(F.col("c_prev_session")).alias("close_date"))


def known_close_date(articles: DataFrame, calendar: Calendar) -> DataFrame:
    """The articles with a known close, see ``with_close_date``."""
    dated = with_close_date(articles.select("article_id", "date", "published_at"), calendar)
    return dated.select("article_id", "close_date").filter(F.col("close_date").isNotNull())
