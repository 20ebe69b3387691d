"""Reproducible shuffling of a corpus into shards of equal row counts.

Every row gets a global number from its own key, a Feistel network permutes
the numbers, and the permuted position gives the shard and the slot by
division. Anyone who knows the row count and the seed can compute where a row
lies, or which row lies in a slot, without reading the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.words import mix

#: Rows are numbered inside this many hash buckets; only the bucket sizes are summed up in order.
BUCKETS = 4096
ROUNDS = 6
#: Copies of one row are numbered in runs of this many, so no array grows with their count.
COPIES = 65_536


def number_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with ``row_number`` (0 to n-1) and ``row_count`` (n).

    The number depends on the values alone, not on files or partitions, so a
    task that runs again gives the same numbers. Equal rows are counted before
    they are shuffled and then take consecutive numbers.
    """
    columns = rows.columns
    bucket = F.pmod(F.xxhash64(*columns), F.lit(BUCKETS))
    distinct = rows.groupBy(*columns).agg(F.count("*").alias("_copies")).withColumn("_bucket", bucket)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = distinct.groupBy("_bucket").agg(F.sum("_copies").alias("_rows"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("row_count"),
    )
    inside = Window.partitionBy("_bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_offset") + F.coalesce(F.sum("_copies").over(inside), F.lit(0))
    placed = distinct.join(F.broadcast(offsets), "_bucket").withColumn("_first", first)
    end = F.col("_first") + F.col("_copies") - 1
    runs = placed.withColumn("_end", end).withColumn("_run", F.explode(F.sequence("_first", "_end", F.lit(COPIES).cast("long"))))
    number = F.explode(F.sequence("_run", F.least(F.col("_run") + COPIES - 1, F.col("_end"))))
    return runs.select(*columns, "row_count", number.alias("row_number"))


def permute(numbers: np.ndarray, count: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Map 0..count-1 onto itself; ``inverse`` undoes it.

    The network permutes the smallest even-width power of two that holds
    ``count``. A value that lands outside is sent through again until it lands
    inside, which ends because the network is a permutation.
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(seed * ROUNDS))
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most, whatever the values: nulls count as
    values and equal rows are spread like all others. An empty table stays empty.
    """

    @F.pandas_udf("long")
    def position(number: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), int(count.iloc[0]), seed) if len(number) else number)

    placed = number_rows(rows).withColumn("_position", position("row_number", "row_count"))
    return placed.select(
        *rows.columns,
        (F.col("_position") % shards).cast("int").alias("shard"),
        F.floor(F.col("_position") / shards).cast("long").alias("slot"),
    )


def row_at(shard: int, slot: int, count: int, shards: int, seed: int = 0) -> int:
    """The global row number that lies in a slot."""
    return int(permute(np.array([slot * shards + shard]), count, seed, inverse=True)[0])
