"""Market-target jobs: merged bars, return bins, classes and weakly labelled pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import targets as tg
from tidewire.operators.lift import token_move_lift
from tidewire.operators.ids import assign_row_ids as number_rows
from tidewire.operators.sampling import chronological_split as split_by_position
from tidewire.plans import common
from tidewire.plans.common import new_store
from tidewire.sources.store import NamedTables
from tidewire.sources.tables import read_table


def merge_market_bars(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Merges the vendor deliveries into the bars table kept at ``location`` and returns the table.

    Without a location the table starts empty in a folder of this run.
    """
    tables = NamedTables(spark, location or new_store(spark, "merge_market_bars").root)
    return merge_deliveries(tables, read_table(spark, data_dir, "market_bars"))


def merge_deliveries(tables: NamedTables, deliveries: DataFrame) -> DataFrame:
    """Merges deliveries into the saved table ``bars``: one row per series and session, the latest delivery wins.

    Deliveries may come again, in any order and in any batches.
    """
    existing = tables.open("bars") if tables.latest("bars") else None
    return tables.write(tg.merge_bars(existing, deliveries), "bars")


def build_price_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SPX session: volume, price, daily return, its return bin and label; written out."""
    return common.spx_targets(spark, data_dir, new_store(spark, "build_price_targets"))


def class_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed return classes in string order; position is the training label."""
    targets = common.spx_targets(spark, data_dir, new_store(spark, "class_catalog"))
    return tg.class_catalog(targets)


def one_hot_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets in wide form: a 0/1 flag per observed class plus ``price_null``."""
    targets = common.spx_targets(spark, data_dir, new_store(spark, "one_hot_targets"))
    names = sorted(r["class_name"] for r in tg.class_catalog(targets).collect())
    return tg.one_hot_targets(targets, names)


def build_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each headline on a session labelled with the next session's return class.

    The class catalog is written beside the pairs.
    """
    return common.training_pairs(spark, data_dir, new_store(spark, "build_training_pairs"), "next")


def pairs_previous_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``build_training_pairs`` but with the previous session's class."""
    return common.training_pairs(spark, data_dir, new_store(spark, "pairs_previous_direction"), "previous")


def headlines_by_next_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct headlines counted by the return bin of the next session's index move."""
    pairs = common.training_pairs(spark, data_dir, new_store(spark, "headlines_by_next_move"), "next")
    return pairs.groupBy("bin").agg(F.count("*").alias("headlines"))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines numbered 0..n-1 in (date, title) order, for dense search ids."""
    store = new_store(spark, "assign_row_ids")
    headlines = common.ingest(spark, data_dir, store)
    return number_rows(headlines, ["date", "title"], store).select("id", "title", "date")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training pairs split by time: the latest fifth validates."""
    store = new_store(spark, "chronological_split")
    pairs = common.training_pairs(spark, data_dir, store, "next")
    numbered = number_rows(pairs, ["date", "title"], store)
    return split_by_position(numbered, 0.2).select("title", "date", "label", "split")


def headline_move_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word of the headlines: how much more often headlines containing it
    precede a next-session index move beyond 1% than all headlines do."""
    pairs = common.training_pairs(spark, data_dir, new_store(spark, "headline_move_lift"), "next")
    return token_move_lift(pairs)
