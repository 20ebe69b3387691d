"""Vendor bars, daily returns, return-bin targets, class catalogs and training pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.bins import CLASS_PREFIX, bin_label, relative_change, return_bin

BAR_VALUES = ("open", "close", "volume", "loaded_at")


def latest_bars(deliveries: DataFrame) -> DataFrame:
    """One row per (series, bar_date): the delivery with the latest ``loaded_at``.

    Deliveries equal in series, date and load time are copies, so the winner is
    well defined; a winner with a missing close is kept as delivered.
    """
    return _one_delivery(deliveries, F.max_by)


def earliest_bars(deliveries: DataFrame) -> DataFrame:
    """One row per (series, bar_date) as first delivered, before any revision."""
    return _one_delivery(deliveries, F.min_by)


def _one_delivery(deliveries: DataFrame, pick) -> DataFrame:
    win = pick(F.struct(*BAR_VALUES), F.col("loaded_at"))
    return (deliveries.groupBy("series", "bar_date").agg(win.alias("_w"))
            .select("series", "bar_date", *[F.col("_w")[c].alias(c) for c in BAR_VALUES]))


def merge_bars(existing: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into a bars table; re-applying deliveries changes nothing."""
    cols = ["series", "bar_date", *BAR_VALUES]
    combined = deliveries.select(*cols)
    if existing is not None:
        combined = existing.select(*cols).unionByName(combined)
    return latest_bars(combined)


def daily_returns(bars: DataFrame) -> DataFrame:
    """Relative change from each series' previous delivered bar (gaps not filled)."""
    w = Window.partitionBy("series").orderBy("bar_date")
    prev = F.lag("close").over(w)
    return bars.withColumn("ret", relative_change(F.col("close"), prev))


def price_targets(bars: DataFrame, series: str = "SPX") -> DataFrame:
    """Per session of ``series``: volume, price, daily return, its bin and label."""
    one = daily_returns(bars.filter(F.col("series") == series))
    return (one.select(F.col("bar_date").alias("date"), "volume", F.col("close").alias("price"), "ret")
            .withColumn("bin", return_bin(F.col("ret")))
            .withColumn("bin_label", bin_label(F.col("bin"))))


def class_catalog(targets: DataFrame) -> DataFrame:
    """Observed classes sorted by name (code point order); position is the label.

    At most eleven rows survive the distinct, so the numbering window is tiny.
    """
    names = (targets.filter(F.col("bin").isNotNull()).select("bin", "bin_label").distinct()
             .select(F.concat(F.lit(CLASS_PREFIX), "bin_label").alias("class_name"), "bin"))
    w = Window.orderBy("class_name")
    return names.select("class_name", (F.row_number().over(w) - 1).cast("bigint").alias("label"), "bin")


def one_hot_targets(targets: DataFrame, class_names: list[str]) -> DataFrame:
    """Wide targets as a map from class column name to a 0/1 flag, plus ``price_null``."""
    entries = []
    label = F.concat(F.lit(CLASS_PREFIX), F.col("bin_label"))
    for name in class_names:
        entries += [F.lit(name), F.coalesce((label == F.lit(name)), F.lit(False)).cast("tinyint")]
    entries += [F.lit(CLASS_PREFIX + "null"), F.col("bin").isNull().cast("tinyint")]
    return targets.select("date", "volume", F.create_map(*entries).alias("flags"))


def one_hot_to_label(wide: DataFrame, class_names: list[str], flags: str = "flags") -> DataFrame:
    """Adds ``label``: the zero-based position, among ``class_names`` (catalog
    order), of the class whose flag is largest; the first wins on a tie.

    Rows without any class flag set (the null bin) get a null label.
    """
    values = F.array(*[F.coalesce(F.col(flags)[n].cast("int"), F.lit(0)) for n in class_names])
    top = F.array_max(values)
    label = F.when(top > 0, (F.array_position(values, top) - 1).cast("bigint"))
    return wide.withColumn("label", label)


def price_history(bars: DataFrame, series: str, as_of, years: int = 10) -> DataFrame:
    """One series' daily bars in the ``years`` before ``as_of``: date, volume and
    close price, for dates after ``as_of`` minus ``years`` up to ``as_of``.

    Both conditions are plain column comparisons, so they reach the Parquet scan.
    """
    end = F.lit(as_of).cast("date")
    start = F.add_months(end, -12 * years)
    return (bars.filter((F.col("series") == series) & (F.col("bar_date") > start) & (F.col("bar_date") <= end))
            .select(F.col("bar_date").alias("date"), "volume", F.col("close").alias("price")))


def drop_unlabelled(targets: DataFrame) -> DataFrame:
    return targets.filter(F.col("bin").isNotNull())


def shift_targets(targets: DataFrame, lag: int, direction: str) -> DataFrame:
    """Gives each headline date the bin of a neighbouring session row.

    ``'next'``: a session d carries the bin of the row ``lag`` sessions after d.
    ``'previous'``: d carries the bin of the row ``lag`` sessions before d.
    Rows left without a bin are dropped; ``lag <= 0`` keeps each row's own bin.
    """
    if lag <= 0:
        return drop_unlabelled(targets).select("date", "bin")
    # One ordered pass over one series' sessions (about 252 a year): its size is
    # set by the date span, not by the headline corpus.
    w = Window.orderBy("date")
    if direction == "next":
        moved = F.lead("bin", lag).over(w)
    elif direction == "previous":
        moved = F.lag("bin", lag).over(w)
    else:
        raise ValueError("direction must be 'next' or 'previous'")
    return (targets.select("date", moved.alias("bin")).filter(F.col("bin").isNotNull()))


def training_pairs(headlines: DataFrame, targets: DataFrame, catalog: DataFrame,
                   lag: int = 1, direction: str = "next", max_samples: int | None = None,
                   seed=42) -> DataFrame:
    """Weakly labelled pairs: each headline takes the bin of a neighbouring session.

    Targets hold one row per session, so the shifted targets and the catalog
    are broadcast after a size check and the headline side is never shuffled.
    With ``max_samples``, exactly ``min(max_samples, count)`` pairs are drawn
    by seeded hash of the title and ordered by (date, title).
    """
    from tidewire.operators.sampling import sample_exact
    shifted = shift_targets(targets, lag, direction)
    labelled = shifted.join(F.broadcast(catalog.select("bin", "label")), "bin")
    pairs = (headlines.join(F.broadcast(labelled), "date")
             .select("title", "date", "bin", "label"))
    if max_samples is not None:
        pairs = sample_exact(pairs, max_samples, seed, ["title"], order_cols=["date", "title"])
    return pairs
