"""Market jobs: the trading calendar, session alignment and market-state features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import events as ev
from tidewire.operators import market as mk
from tidewire.operators import targets as tg
from tidewire.plans import common
from tidewire.plans.common import new_store
from tidewire.sources.tables import read_table


def _levels(spark: SparkSession, data_dir: str, job: str):
    store = new_store(spark, job)
    cal, bars = common.calendar(spark, data_dir, store)
    levels = store.write(mk.fill_market_gaps(bars, cal), "levels")
    return store, cal, bars, levels


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day from the first to the last session with its neighbouring sessions."""
    cal, _ = common.calendar(spark, data_dir, new_store(spark, "trading_calendar"))
    return cal.days


def align_next_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's reaction session: the first session after its New York publication date."""
    cal, _ = common.calendar(spark, data_dir, new_store(spark, "align_next_session"))
    return ev.align_next_session(common.article_dates(spark, data_dir), cal)


def align_by_market_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reaction on the same session when published before the New York open, else the next."""
    cal, _ = common.calendar(spark, data_dir, new_store(spark, "align_by_market_hours"))
    return ev.align_by_market_hours(common.article_dates(spark, data_dir), cal)


def asof_market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article with the latest index close already known when it was published."""
    store, cal, _, levels = _levels(spark, data_dir, "asof_market_state")
    known = ev.known_close_date(common.article_dates(spark, data_dir), cal)
    spx = levels.filter(F.col("series") == "SPX").select(F.col("date").alias("close_date"),
                                                          F.col("level").alias("spx"))
    return known.join(F.broadcast(spx), "close_date", "left").select("article_id", "close_date", "spx")


def fill_market_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series' level on every session, carried forward from the latest usable close."""
    return _levels(spark, data_dir, "fill_market_gaps")[3]


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series' relative change from its previous delivered bar."""
    bars = common.merged_bars(spark, data_dir, new_store(spark, "daily_returns"))
    return tg.daily_returns(bars).select("series", "bar_date", "ret")


def rolling_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' level placed within its trailing year of levels."""
    return mk.rolling_percentile(_levels(spark, data_dir, "rolling_percentile")[3])


def curve_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-year minus two-year yield on every session where both have a level."""
    return mk.curve_spread(_levels(spark, data_dir, "curve_spread")[3])


def trailing_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' return over its last twenty sessions."""
    return mk.trailing_return(_levels(spark, data_dir, "trailing_return")[3])


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' twenty-session sample deviation of daily returns."""
    return mk.realized_volatility(_levels(spark, data_dir, "realized_volatility")[3])


def cross_asset_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean one-month return correlation among equities, bonds, gold and oil."""
    return mk.cross_asset_correlation(_levels(spark, data_dir, "cross_asset_correlation")[3])


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' level standardised on its trailing year."""
    return mk.rolling_zscore(_levels(spark, data_dir, "rolling_zscore")[3])


def forward_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each indicator's move over the next 1, 5 and 15 sessions in its own unit."""
    levels = _levels(spark, data_dir, "forward_moves")[3]
    return mk.forward_moves(levels, read_table(spark, data_dir, "series_info"))


def build_market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily market-state vector, every feature standardised on its trailing year."""
    store, _, _, levels = _levels(spark, data_dir, "build_market_state")
    return store.write(mk.market_state(levels), "market_state")
