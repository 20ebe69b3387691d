"""Trading sessions and the calendar that maps any day to its neighbouring sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(bars: DataFrame, series: str = "SPX") -> DataFrame:
    """Session dates: the dates that carry a bar of the reference series."""
    return bars.filter(F.col("series") == series).select(F.col("bar_date").alias("session")).distinct()


class Calendar:
    """Every calendar day from the first to the last session, with neighbours.

    The table has one row per day of the span, so it is small and bounded by
    the span rather than by the data; it is broadcast to event-sized joins.
    """

    def __init__(self, days: DataFrame, first: dt.date | None, last: dt.date | None):
        self.days = days
        self.first = first
        self.last = last

    @classmethod
    def from_sessions(cls, session_dates: DataFrame) -> "Calendar":
        bounds = session_dates.agg(F.min("session").alias("a"), F.max("session").alias("b")).first()
        first, last = bounds["a"], bounds["b"]
        spark = session_dates.sparkSession
        if first is None:
            empty = spark.createDataFrame([], "day date, is_session boolean, prev_session date, next_session date")
            return cls(empty, None, None)
        span = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
        marked = span.join(F.broadcast(session_dates.withColumnRenamed("session", "day")
                                       .withColumn("is_session", F.lit(True))), "day", "left")
        marked = marked.withColumn("is_session", F.coalesce("is_session", F.lit(False)))
        sess = F.when(F.col("is_session"), F.col("day"))
        # One ordered pass over a few thousand days: the span, not the data, sets its size.
        before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        after = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
        days = marked.select("day", "is_session",
                             F.max(sess).over(before).alias("prev_session"),
                             F.min(sess).over(after).alias("next_session"))
        return cls(days, first, last)

    def session_list(self) -> DataFrame:
        return self.days.filter("is_session").select(F.col("day").alias("session"))

    def lookup(self, events: DataFrame, date_col: str, prefix: str = "") -> DataFrame:
        """Adds ``{prefix}is_session``, ``{prefix}prev_session`` and ``{prefix}next_session``
        of ``date_col``, also for days outside the calendar's span."""
        d = F.col(date_col)
        cal = F.broadcast(self.days.select(F.col("day").alias("_day"), F.col("is_session").alias("_is"),
                                           F.col("prev_session").alias("_prev"),
                                           F.col("next_session").alias("_next")))
        joined = events.join(cal, d == F.col("_day"), "left")
        if self.first is None:
            none = F.lit(None).cast("date")
            return joined.select(*events.columns, F.lit(False).alias(prefix + "is_session"),
                                 none.alias(prefix + "prev_session"), none.alias(prefix + "next_session"))
        first, last = F.lit(self.first), F.lit(self.last)
        prev = F.when(d > last, last).otherwise(F.col("_prev"))
        nxt = F.when(d < first, first).otherwise(F.col("_next"))
        return joined.select(*events.columns,
                             F.coalesce(F.col("_is"), F.lit(False)).alias(prefix + "is_session"),
                             prev.alias(prefix + "prev_session"), nxt.alias(prefix + "next_session"))


def session_index(calendar: Calendar) -> DataFrame:
    """Sessions numbered 0..n-1 in date order (a few thousand rows)."""
    w = Window.orderBy("session")
    return calendar.session_list().withColumn("idx", F.row_number().over(w) - 1)


def local_date_and_minute(local: Column):
    return F.to_date(local), F.hour(local) * 60 + F.minute(local)
