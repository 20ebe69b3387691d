"""Exact, reproducible samples by a portable hash.

Every row gets a 60-bit hash of ``seed:key``; a sample of n rows is the n
smallest hashes. The result does not depend on partitioning, and each row is
equally likely to be chosen because the hash behaves as a uniform draw.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.hashing import hash60

_BUCKET_BITS = 16


def _keyed(df: DataFrame, seed, key_cols) -> DataFrame:
    key = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols])
    return df.withColumn("_h", hash60(key))


def sample_exact(df: DataFrame, n: int, seed, key_cols: list[str],
                 order_cols: list[str] | None = None) -> DataFrame:
    """Exactly ``min(n, count)`` distinct rows without replacement.

    A histogram of the top 16 hash bits (at most 65,536 counts) finds the
    bucket where the n-th smallest hash falls. Buckets below it are taken
    whole; only that boundary bucket is ranked. No task ever holds more than
    one bucket, whatever n is.
    """
    keyed = _keyed(df, seed, key_cols).withColumn("_b", F.shiftright("_h", 60 - _BUCKET_BITS))
    counts = sorted((r["_b"], r["count"]) for r in keyed.groupBy("_b").count().collect())
    total = sum(c for _, c in counts)
    if total <= n:
        picked = keyed
    else:
        taken, cut = 0, None
        for bucket, c in counts:
            if taken + c >= n:
                cut = bucket
                break
            taken += c
        whole = keyed.filter(F.col("_b") < cut)
        rest = n - taken
        edge = (keyed.filter(F.col("_b") == cut)
                .withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy("_h", *key_cols)))
                .filter(F.col("_r") <= rest).drop("_r"))
        picked = whole.unionByName(edge)
    out = picked.drop("_h", "_b")
    if order_cols:
        out = out.orderBy(*order_cols)
    return out


def sample_per_group(df: DataFrame, group_col: str, n: int, seed, key_cols: list[str]) -> DataFrame:
    """Up to ``n`` rows per group, the smallest hashes of each group.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so each task sends at most n rows per group.
    """
    keyed = _keyed(df, seed, key_cols)
    w = Window.partitionBy(group_col).orderBy("_h", *key_cols)
    return keyed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r", "_h")


def chronological_split(with_ids: DataFrame, val_ratio: float = 0.2, id_col: str = "id",
                        whole_days: bool = False, date_col: str = "date") -> DataFrame:
    """The first ``floor((1 - val_ratio) * n)`` ids train; the rest validate.

    With ``whole_days``, the day on which the cut falls goes wholly to
    validation, so no day's headlines (which share one label) sit on both sides.
    """
    n = with_ids.count()
    cut = int((1 - Fraction(str(val_ratio))) * n)
    in_train = F.col(id_col) < cut
    if whole_days:
        boundary = with_ids.filter(F.col(id_col) == cut).select(date_col).first()
        if boundary is not None:
            in_train = F.col(date_col) < F.lit(boundary[0])
    return with_ids.withColumn("split", F.when(in_train, "train").otherwise("validate"))
