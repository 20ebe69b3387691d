"""Market levels on every session and the rolling features built on them.

Every window is partitioned by series and ordered by date, so work spreads
over series and each window holds one series' sessions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.bins import relative_change
from tidewire.operators.calendar import Calendar

YEAR = 252
MONTH = 21

# The eight market levels of the daily state vector.
STATE_LEVELS = ("VIX", "US10Y", "IG_OAS", "HY_OAS", "DXY", "WTI", "GOLD", "PUT_CALL")
# Assets whose pairwise return correlation measures cross-asset coupling.
CORRELATION_ASSETS = ("SPX", "BOND", "GOLD", "WTI")
# All series that the market state is made from.
STATE_SERIES = frozenset({*STATE_LEVELS, *CORRELATION_ASSETS, "US2Y"})


def _by_series(lo: int | None = None, hi: int | None = 0) -> Window:
    w = Window.partitionBy("series").orderBy("date")
    if lo is None:
        return w
    return w.rowsBetween(lo, hi)


def usable_closes(bars: DataFrame) -> DataFrame:
    return (bars.filter(F.col("close").isNotNull() & ~F.isnan("close"))
            .select("series", F.col("bar_date").alias("date"), "close"))


def fill_market_gaps(bars: DataFrame, calendar: Calendar) -> DataFrame:
    """Every series' level on every session from its first usable close on.

    The level is the latest usable close on or before the session (bars on
    non-session days count too), carried forward and never backward. The
    series-by-session grid comes from exploding each series' own date span and
    an equi-join to the broadcast calendar, so no cross join is needed.
    """
    usable = usable_closes(bars)
    if calendar.last is None:
        return usable.sparkSession.createDataFrame([], "series string, date date, level double, filled boolean")
    starts = usable.groupBy("series").agg(F.min("date").alias("start"))
    grid = (starts.filter(F.col("start") <= F.lit(calendar.last))
            .select("series", F.explode(F.sequence("start", F.lit(calendar.last))).alias("date"))
            .join(F.broadcast(calendar.session_list().withColumnRenamed("session", "date")), "date"))
    rows = (usable.withColumn("_kind", F.lit(0))
            .unionByName(grid.withColumn("close", F.lit(None).cast("double")).withColumn("_kind", F.lit(1))))
    w = Window.partitionBy("series").orderBy("date", "_kind")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    same_day_bar = (F.lag("date").over(w) == F.col("date")) & (F.lag("_kind").over(w) == 0)
    return (rows.select("series", "date", "_kind",
                        F.last("close", ignorenulls=True).over(upto).alias("level"),
                        F.coalesce(same_day_bar, F.lit(False)).alias("_own"))
            .filter(F.col("_kind") == 1)
            .select("series", "date", "level", (~F.col("_own")).alias("filled")))


def level_returns(levels: DataFrame) -> DataFrame:
    """Relative change from the previous row of each series' filled levels."""
    return levels.withColumn("ret", relative_change(F.col("level"), F.lag("level").over(_by_series())))


def realized_volatility(levels: DataFrame, n: int = 20) -> DataFrame:
    w = _by_series(-(n - 1), 0)
    r = level_returns(levels)
    vol = F.when(F.count("ret").over(w) == n, F.stddev_samp("ret").over(w))
    return r.select("series", "date", vol.alias(f"vol{n}"))


def trailing_return(levels: DataFrame, n: int = 20) -> DataFrame:
    earlier = F.lag("level", n).over(_by_series())
    return levels.select("series", "date", relative_change(F.col("level"), earlier).alias(f"ret{n}"))


def rolling_percentile(levels: DataFrame, n: int = YEAR) -> DataFrame:
    """Share of the trailing ``n`` levels at or below today's; null until ``n`` rows."""
    w = _by_series(-(n - 1), 0)
    window_levels = F.collect_list("level").over(w)
    below = F.size(F.filter(window_levels, lambda x: x <= F.col("level")))
    pct = F.when(F.count("level").over(w) == n, below / F.lit(float(n)))
    return levels.select("series", "date", pct.alias("pct"))


def rolling_zscore(levels: DataFrame, n: int = YEAR, value: str = "level") -> DataFrame:
    w = _by_series(-(n - 1), 0)
    sd = F.stddev_samp(value).over(w)
    z = F.when((F.count(value).over(w) == n) & (sd != 0), (F.col(value) - F.avg(value).over(w)) / sd)
    return levels.select("series", "date", z.alias("z"))


def curve_spread(levels: DataFrame, long: str = "US10Y", short: str = "US2Y") -> DataFrame:
    pair = levels.filter(F.col("series").isin(long, short))
    wide = pair.groupBy("date").agg(
        F.max(F.when(F.col("series") == long, F.col("level"))).alias("_l"),
        F.max(F.when(F.col("series") == short, F.col("level"))).alias("_s"))
    return (wide.filter(F.col("_l").isNotNull() & F.col("_s").isNotNull())
            .select("date", (F.col("_l") - F.col("_s")).alias("spread")))


def cross_asset_correlation(levels: DataFrame, assets=CORRELATION_ASSETS, n: int = MONTH) -> DataFrame:
    """Mean pairwise return correlation over the trailing ``n`` sessions.

    Each date's returns of the few assets are pivoted into one row, and the
    fixed list of asset pairs (six for four assets) is exploded from it: a
    pair has a row on a date when both assets have one. Each pair's window
    then runs in its own partition.
    """
    names = sorted(assets)
    r = level_returns(levels.filter(F.col("series").isin(*names)))
    present = F.struct(F.lit(True).alias("has"), F.col("ret").alias("ret"))
    wide = r.groupBy("date").pivot("series", names).agg(F.first(present))
    pair_rows = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                   F.col(f"`{a}`").alias("ra"), F.col(f"`{b}`").alias("rb"))
                          for i, a in enumerate(names) for b in names[i + 1:]])
    pairs = (wide.select("date", F.inline(pair_rows))
             .filter(F.col("ra").isNotNull() & F.col("rb").isNotNull()))
    both = F.col("ra.ret").isNotNull() & F.col("rb.ret").isNotNull()
    pairs = pairs.select("a", "b", "date", F.when(both, F.col("ra.ret")).alias("x"),
                         F.when(both, F.col("rb.ret")).alias("y"))
    w = Window.partitionBy("a", "b").orderBy("date").rowsBetween(-(n - 1), 0)
    sx, sy = F.stddev_samp("x").over(w), F.stddev_samp("y").over(w)
    corr = F.when((F.count("x").over(w) == n) & (sx != 0) & (sy != 0),
                  F.covar_samp("x", "y").over(w) / (sx * sy))
    per_pair = pairs.select("date", corr.alias("c"))
    return (per_pair.groupBy("date").agg(F.avg("c").alias("corr"), F.count("c").cast("int").alias("pairs"))
            .filter(F.col("pairs") > 0))


def move_in_unit(unit, start, end):
    """A move from ``start`` to ``end`` measured in the series' unit."""
    return (F.when(unit == "return", F.when(start != 0, (end - start) / start))
            .when(unit == "bp", (end - start) * 100)
            .otherwise(end - start))


def forward_moves(levels: DataFrame, info: DataFrame, horizons=(1, 5, 15)) -> DataFrame:
    """Each indicator's move from session t to h sessions later, in its own unit."""
    ind = F.broadcast(info.filter("is_indicator").select("series", "unit"))
    lv = levels.join(ind, "series")
    w = _by_series()
    # One ordered pass per series yields every horizon's end level.
    with_ends = lv.select("series", "date", F.col("level").alias("a"), "unit",
                          *[F.lead("level", h).over(w).alias(f"_end{h}") for h in horizons])
    ends = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"_end{h}").alias("b")) for h in horizons])
    return (with_ends.select("series", "date", "a", "unit", F.inline(ends))
            .filter(F.col("b").isNotNull() & (F.col("a") != 0))
            .select("series", "date", "horizon",
                    move_in_unit(F.col("unit"), F.col("a"), F.col("b")).alias("move")))


def market_state(levels: DataFrame, standardise: bool = True) -> DataFrame:
    """The daily state vector: eight levels, VIX percentile, curve spread, SPX
    trailing return and volatility, and cross-asset correlation; each feature
    standardised on its trailing year. One row per session, one column per feature.
    """
    def long(df, feature, value):
        return df.select(F.lit(feature).alias("series"), "date", F.col(value).alias("level"))

    parts = [levels.filter(F.col("series") == s).select(F.lit(s.lower()).alias("series"), "date", "level")
             for s in STATE_LEVELS]
    parts.append(long(rolling_percentile(levels.filter(F.col("series") == "VIX")), "vix_pct", "pct"))
    parts.append(long(curve_spread(levels), "curve_spread", "spread"))
    spx = levels.filter(F.col("series") == "SPX")
    parts.append(long(trailing_return(spx), "spx_ret20", "ret20"))
    parts.append(long(realized_volatility(spx), "spx_vol20", "vol20"))
    parts.append(long(cross_asset_correlation(levels), "cross_corr", "corr"))
    features = parts[0]
    for p in parts[1:]:
        features = features.unionByName(p)
    names = [s.lower() for s in STATE_LEVELS] + ["vix_pct", "curve_spread", "spx_ret20", "spx_vol20", "cross_corr"]
    if standardise:
        features = rolling_zscore(features.filter(F.col("level").isNotNull())).withColumnRenamed("z", "level")
    return features.groupBy("date").pivot("series", names).agg(F.first("level"))


STATE_FEATURES = tuple([s.lower() for s in STATE_LEVELS]
                       + ["vix_pct", "curve_spread", "spx_ret20", "spx_vol20", "cross_corr"])
