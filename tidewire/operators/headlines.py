"""Headline corpus: date validation, first-seen deduplication and text filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.dates import parse_yyyymmdd
from tidewire.functions.text import COMMENTARY_PHRASES, SENSITIVE_WORDS, has_whole_word, is_commentary


def with_parsed_dates(lines: DataFrame) -> DataFrame:
    """Adds ``date`` (null where malformed) and ``valid`` to article lines."""
    parsed = parse_yyyymmdd(F.col("article_date"))
    return lines.withColumn("date", parsed).withColumn("valid", parsed.isNotNull())


def valid_lines(lines: DataFrame) -> DataFrame:
    return with_parsed_dates(lines).filter("valid")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines whose article date is not a real eight-digit ``yyyyMMdd`` date."""
    return with_parsed_dates(lines).filter(~F.col("valid"))


def first_seen(lines: DataFrame) -> DataFrame:
    """One row per distinct non-null title among valid lines, with its earliest date.

    Titles are compared exactly as stored. The aggregation combines map-side,
    so a boilerplate title that fills a large share of the crawl costs one
    partial row per task, not one hot reducer.
    """
    return (valid_lines(lines)
            .filter(F.col("title").isNotNull())
            .groupBy("title").agg(F.min("date").alias("date")))


def merge_first_seen(existing: DataFrame, batch_headlines: DataFrame) -> DataFrame:
    """Upsert: new titles are inserted, known titles keep the earlier date.

    ``min`` is idempotent and commutative, so batches merge in any order and
    re-merging a batch changes nothing.
    """
    return (existing.select("title", "date").unionByName(batch_headlines.select("title", "date"))
            .groupBy("title").agg(F.min("date").alias("date")))


# The columns of an article that the per-article jobs read.
ARTICLE_COLUMNS = ("article_id", "title", "article_date", "published_at")


def changes_of_batch(batch_headlines: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of a batch's headline table that change the merged table:
    titles not known yet, and known titles arriving with an earlier date.

    ``known`` holds the rows merged so far (a title may appear more than once).
    Only its rows whose title is in the batch go on. Spark broadcasts the batch's
    titles if they are few bytes, and the known rows are then filtered where
    they lie. A batch merged again yields no rows.
    """
    titles = batch_headlines.select("title")
    stored = (known.join(titles, "title", "left_semi")
              .groupBy("title").agg(F.min("date").alias("_known")))
    return (batch_headlines.join(stored, "title", "left")
            .filter(F.col("_known").isNull() | (F.col("date") < F.col("_known")))
            .select("title", "date"))


def compact_headlines(rows: DataFrame) -> DataFrame:
    """One row per title with its earliest date, from merged change rows."""
    return rows.groupBy("title").agg(F.min("date").alias("date"))


def distinct_articles(lines: DataFrame, columns=ARTICLE_COLUMNS) -> DataFrame:
    """One row per article_id, with ``columns``.

    A re-crawled line repeats its article whole, so distinct lines are
    distinct articles. ``distinct`` plans as a hash aggregate that drops
    copies map-side, where keeping one row per key with ``dropDuplicates``
    would sort the whole crawl by article_id.
    """
    return lines.select(*columns).distinct()


def split_commentary(headlines: DataFrame, phrases=COMMENTARY_PHRASES):
    """(kept, removed) headlines of the commentary filter; together they are the input."""
    flagged = headlines.withColumn("_commentary", is_commentary(F.col("title"), phrases))
    kept = flagged.filter(~F.col("_commentary")).drop("_commentary")
    removed = flagged.filter(F.col("_commentary")).drop("_commentary")
    return kept, removed


def exclude_keywords(headlines: DataFrame, words=SENSITIVE_WORDS) -> DataFrame:
    """Drops titles holding a sensitive word as a whole word, ignoring case."""
    return headlines.filter(~has_whole_word(F.col("title"), words))


def first_publishers(lines: DataFrame) -> DataFrame:
    """Per outlet, how many of its titles it published first and how many it copied.

    An article without a publication time appeared at some moment of its date. A title
    is copied at an outlet if another one surely had it before any of this outlet's
    articles with it can have appeared, so outlets that tie, or whose order can't be
    known, are all first. Titles without any visible character and articles without
    any date don't count.

    Lines are reduced to one row per title and outlet first, so a title that fills a
    large share of the crawl adds one row per outlet to the comparison.
    """
    day = parse_yyyymmdd(F.col("article_date")).cast("timestamp")
    earliest = F.unix_micros(F.coalesce("published_at", day))
    latest = F.coalesce(F.unix_micros("published_at"), F.unix_micros(day + F.expr("INTERVAL 1 DAY")) - 1)
    seen = (lines.filter(F.col("title").rlike(r"[^\s\p{Z}]")).select("title", "source", earliest.alias("earliest"), latest.alias("latest"))
            .filter(F.col("earliest").isNotNull())
            .groupBy("title", "source").agg(F.min("earliest").alias("earliest"), F.min("latest").alias("latest")))
    # the outlet that holds the minimum can't have appeared later than it
    surely_out = F.min("latest").over(Window.partitionBy("title"))
    marked = seen.select("source", (surely_out < F.col("earliest")).alias("copied"))
    counted = marked.groupBy("source").agg(F.count("*").alias("titles"), F.count_if(~F.col("copied")).alias("first_titles"), F.count_if("copied").alias("copied_titles"))
    return counted.withColumn("first_share", F.col("first_titles") / F.col("titles"))
