"""Event tags: latest tagging per article, fixed vocabularies and 0/1 encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Allowed values of each tag, in encoding order.
CATEGORIES = ("geopolitical", "monetary_policy", "trade", "regulatory", "natural_disaster", "supply_disruption")
ASSET_CLASSES = ("equity", "fx", "commodity", "rates", "credit")
REGIONS = ("us_domestic", "developed_markets", "emerging_markets", "global")
VOCABULARIES = {"category": CATEGORIES, "asset_class": ASSET_CLASSES, "region": REGIONS}


def normalise(c):
    """Trim spaces, lower-case and turn spaces into underscores."""
    return F.regexp_replace(F.lower(F.trim(c)), " ", "_")


def latest_tags(tags: DataFrame) -> DataFrame:
    """The latest tagging of each article (ties broken by tagger name)."""
    latest = F.max(F.struct("tagged_at", "tagger", "category", "asset_class", "region", "escalation"))
    return (tags.groupBy("article_id").agg(latest.alias("t"))
            .select("article_id", "t.category", "t.asset_class", "t.region", "t.escalation"))


def clean_tags(tags: DataFrame) -> DataFrame:
    """Latest tags with category, asset class and region normalised; off-list values null."""
    out = latest_tags(tags)
    for col, allowed in VOCABULARIES.items():
        norm = normalise(F.col(col))
        out = out.withColumn(col, F.when(norm.isin(*allowed), norm))
    return out.select("article_id", "category", "asset_class", "region", "escalation")


def off_list_counts(tags: DataFrame) -> DataFrame:
    """Rows of the latest tagging whose value is present but outside its vocabulary."""
    latest = latest_tags(tags)
    exprs = []
    for col, allowed in VOCABULARIES.items():
        bad = F.col(col).isNotNull() & ~normalise(F.col(col)).isin(*allowed)
        exprs.append(F.count_if(bad).alias(f"{col}_off_list"))
    anybad = None
    for col, allowed in VOCABULARIES.items():
        b = F.col(col).isNotNull() & ~normalise(F.col(col)).isin(*allowed)
        anybad = b if anybad is None else (anybad | b)
    return latest.agg(F.count_if(anybad).alias("rows_off_list"), *exprs)


def encode_tags(clean: DataFrame) -> DataFrame:
    """Sixteen 0/1 doubles: category (6), asset class (5), region (4), escalation (1)."""
    bits = []
    for col, allowed in VOCABULARIES.items():
        bits += [F.coalesce((F.col(col) == F.lit(v)).cast("double"), F.lit(0.0)) for v in allowed]
    bits.append(F.when(F.col("escalation") == F.lit(True), 1.0).otherwise(0.0))
    return clean.select("article_id", F.array(*bits).alias("bits"))


TAG_WIDTH = len(CATEGORIES) + len(ASSET_CLASSES) + len(REGIONS) + 1
