"""Corpus jobs: ingest, date parsing, batch merges, text filters and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import headlines as hl
from tidewire.operators.sampling import sample_exact, sample_per_group
from tidewire.plans.common import ingest, new_store
from tidewire.sources.store import NamedTables, TableStore
from tidewire.sources.tables import read_table

SAMPLE_SIZE = 1_000_000
SAMPLE_SEED = 42
REVIEW_SIZE = 200


def ingest_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct title (exactly as stored) with its earliest valid date.

    Lines whose ``article_date`` is not a real ``yyyyMMdd`` date are written to
    a quarantine table and count nowhere.
    """
    return ingest(spark, data_dir, new_store(spark, "ingest_headlines"))


def parse_article_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawl line with its parsed date (null where malformed) and a validity flag."""
    lines = read_table(spark, data_dir, "news_articles")
    return hl.with_parsed_dates(lines).select("article_id", "article_date", "date", "valid")


def parse_article_dates_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict form: fails when any line has a malformed date."""
    parsed = parse_article_dates(spark, data_dir)
    bad = parsed.filter(~F.col("valid")).count()
    if bad:
        raise ValueError(f"{bad} lines have a malformed article_date")
    return parsed


def merge_headline_batch(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Merges the crawl into the headline table kept at ``location`` and returns the table.

    Without a location the table starts empty in a folder of this run. Merging
    the same lines again, also in a later job, changes nothing.
    """
    store = new_store(spark, "merge_headline_batch")
    tables = NamedTables(spark, location or f"{store.root}/merged")
    return merge_crawl(tables, read_table(spark, data_dir, "news_articles"), store)


def merge_crawl(tables: NamedTables, lines: DataFrame, store: TableStore) -> DataFrame:
    """Merges crawled lines into the saved table ``headlines``: one row per title with its earliest date.

    Lines are merged in catch-up runs of one crawl year each, oldest first, and
    the newest run a second time, as a re-delivery would be; lines without a
    crawl time are a run of their own. Each run adds only the rows that change
    the table (new titles, or known titles with an earlier date), found without
    shuffling the rows merged before. Malformed lines go to the saved table
    ``quarantine``.
    """
    spark = lines.sparkSession
    quarantine_lines(tables, lines)
    years = sorted((r[0] for r in lines.select(F.year("crawled_at")).distinct().collect()), key=lambda y: (y is not None, y))
    segments = [tables.folder("headlines")] if tables.latest("headlines") else []

    def known() -> DataFrame:
        return spark.read.schema(HEADLINE_SCHEMA).parquet(*segments) if segments else spark.createDataFrame([], HEADLINE_SCHEMA)

    for i, year in enumerate(years + years[-1:]):
        batch = lines.filter(F.col("crawled_at").isNull() if year is None else crawled_in_year(year))
        batch_headlines = store.write(hl.first_seen(batch), f"batch_headlines_{i}")
        store.write(hl.changes_of_batch(batch_headlines, known()), f"changes_{i}")
        segments.append(store.path(f"changes_{i}"))
    return tables.write(hl.compact_headlines(known()), "headlines")


def quarantine_lines(tables: NamedTables, lines: DataFrame) -> DataFrame:
    """Saves malformed lines with their crawl day; a day delivered again replaces what was kept of it."""
    day = F.to_date("crawled_at")
    malformed = hl.malformed_lines(lines).drop("date", "valid").withColumn("crawl_day", day)
    if tables.latest("quarantine"):
        delivered = lines.select(day.alias("delivered")).distinct()
        kept = tables.open("quarantine").join(delivered, F.col("crawl_day").eqNullSafe(F.col("delivered")), "left_anti")
        malformed = malformed.unionByName(kept)
    return tables.write(malformed, "quarantine")


HEADLINE_SCHEMA = "title string, date date"


def crawled_in_year(year: int):
    """``crawled_at`` within the calendar year, as a range the Parquet scan can
    use to skip row groups (a ``year()`` call would hide the column)."""
    start = F.lit(f"{year}-01-01 00:00:00").cast("timestamp")
    end = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp")
    return (F.col("crawled_at") >= start) & (F.col("crawled_at") < end)


def filter_event_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines that are not analyst, price-target, earnings or trading commentary.

    The removed headlines are written separately for review.
    """
    store = new_store(spark, "filter_event_headlines")
    kept, removed = hl.split_commentary(ingest(spark, data_dir, store))
    store.write(removed, "removed")
    return store.write(kept, "kept")


def exclude_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines without a sensitive word (war, flood, pandemic, ...) as a whole word."""
    store = new_store(spark, "exclude_keywords")
    return hl.exclude_keywords(ingest(spark, data_dir, store))


def sample_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ``min(1,000,000, count)`` headlines chosen by seeded hash, in (date, title) order."""
    store = new_store(spark, "sample_headlines")
    return sample_exact(ingest(spark, data_dir, store), SAMPLE_SIZE, SAMPLE_SEED, ["title"],
                        order_cols=["date", "title"])


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 200 kept and 200 removed headlines of the commentary filter, by seeded hash."""
    store = new_store(spark, "review_sample")
    kept, removed = hl.split_commentary(ingest(spark, data_dir, store))
    both = (kept.withColumn("grp", F.lit("kept"))
            .unionByName(removed.withColumn("grp", F.lit("removed"))))
    return sample_per_group(both, "grp", REVIEW_SIZE, SAMPLE_SEED, ["title"]).select("grp", "title", "date")


def source_first_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet, the titles it published first and those another outlet had published before."""
    return hl.first_publishers(read_table(spark, data_dir, "news_articles"))
