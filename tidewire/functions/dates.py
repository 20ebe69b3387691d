"""Parsing of eight-digit article dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EIGHT_DIGITS = r"^[0-9]{8}$"


def parse_yyyymmdd(text: Column) -> Column:
    """The date of ``yyyyMMdd`` text, or null unless it is exactly eight ASCII
    digits forming a real calendar date (month 13 or 30 February give null)."""
    return F.when(text.rlike(EIGHT_DIGITS), F.try_to_date(text, "yyyyMMdd"))


def strict_yyyymmdd(text: Column) -> Column:
    """Like :func:`parse_yyyymmdd` but raises on malformed non-null text."""
    return F.to_date(text, "yyyyMMdd")
