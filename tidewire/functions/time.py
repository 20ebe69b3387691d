"""Exchange-local wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

EXCHANGE_ZONE = "America/New_York"


def exchange_local(ts: Column, spark: SparkSession, zone: str = EXCHANGE_ZONE) -> Column:
    """A timestamp whose date and clock fields, read in the session time zone,
    are the wall-clock time of ``ts`` in ``zone`` (daylight saving observed).

    Works whatever the session time zone is: the first step renders the
    instant as ``zone`` wall time in UTC terms, the second re-anchors that wall
    time in the session zone.
    """
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    return F.to_utc_timestamp(F.from_utc_timestamp(ts, zone), session_zone)


def minutes_of_day(local: Column) -> Column:
    return F.hour(local) * 60 + F.minute(local)
