"""User overrides of chained predictions per saved scenario."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDICATORS = ("SPX", "VIX", "DXY", "WTI", "US10Y")
HORIZONS = (1, 5, 15)
BASE_SCENARIO = "base case"


def normalised(overrides: DataFrame) -> DataFrame:
    return (overrides.withColumn("scenario", F.lower(F.trim("scenario")))
            .withColumn("indicator", F.upper("indicator"))
            .withColumn("valid", F.col("indicator").isin(*INDICATORS) & F.col("horizon").isin(*HORIZONS)
                        & F.col("override").isNotNull() & F.col("override").between(-2, 2)))


def clean_overrides(overrides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): the latest valid override per scenario, article,
    indicator and horizon, and the invalid rows."""
    norm = normalised(overrides)
    key = ["scenario", "article_id", "indicator", "horizon"]
    latest = (norm.filter("valid").groupBy(*key)
              .agg(F.max(F.struct("created_at", "override")).alias("w"))
              .select(*key, F.col("w.override").alias("override"), F.col("w.created_at").alias("created_at")))
    quarantined = norm.filter(~F.col("valid")).drop("valid")
    return latest, quarantined


def compare_with_base(clean: DataFrame, base: str = BASE_SCENARIO) -> DataFrame:
    key = ["article_id", "indicator", "horizon"]
    b = clean.filter(F.col("scenario") == base).select(*key, F.col("override").alias("base"))
    others = clean.filter(F.col("scenario") != base)
    return (others.join(b, key, "left")
            .select("scenario", *key, "override", "base", (F.col("override") - F.col("base")).alias("diff")))


def propagation(clean: DataFrame) -> DataFrame:
    """What each scenario's overrides do to the fifteen predictions of an article they touch.

    A prediction is ``overridden``, ``rescored`` because any indicator has an
    override at an earlier horizon, or ``kept``.
    """
    heads = F.array(*[F.struct(F.lit(i).alias("indicator"), F.lit(h).alias("horizon")) for i in INDICATORS for h in HORIZONS])
    touched = clean.groupBy("scenario", "article_id").agg(
        F.collect_set(F.concat_ws("_", "indicator", "horizon")).alias("own"), F.min("horizon").alias("first"))
    state = (F.when(F.array_contains("own", F.concat_ws("_", "indicator", "horizon")), "overridden")
             .when(F.col("horizon") > F.col("first"), "rescored").otherwise("kept"))
    return (touched.select("*", F.inline(heads))
            .select("scenario", "article_id", "indicator", "horizon", state.alias("state")))
