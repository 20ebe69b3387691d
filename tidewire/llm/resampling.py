"""Draw the documents whose wording is most like that of a target collection.

A document's features are its runs of one to three words, hashed into
``BUCKETS`` buckets. Each bucket gains or loses weight by how much more often the
target texts use it than the documents do, and a document's weight is the sum over
its features. Adding Gumbel noise to the weights and taking the highest sums draws
documents without replacement in proportion to ``exp(weight / 1000)``.

The draw never sorts all documents. Counting jobs over the stored scores narrow down
the score of the last document drawn, then its id among ties, and only the drawn
documents are sorted for their ranks.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.operators.ids import assign_row_ids
from tidewire.sources.store import TableStore

BUCKETS = 10_000
LONGEST_FEATURE = 3
SCALE = 1000
# Bytes of a text that are split into words at once.
STRETCH = 1 << 20
# Score limits that one counting job tests, so a job settles four halvings.
LIMITS = 15

# Lower-cases A-Z and blanks every ASCII byte that is neither letter nor digit.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def feature_buckets(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """For each stretch of a text: its number of words, and the buckets of the features that end in it."""
    data = (text or b"").translate(_WORD_BYTES)
    start, before = 0, []
    while start < len(data):
        stop = data.find(b" ", start + STRETCH)
        stop = len(data) if stop < 0 else stop
        words = before + data[start:stop].split()
        known = len(before)
        if len(words) > known:
            after_space = b"\n ".join(words).split(b"\n")
            ending = list(map(crc32, words))
            found = [np.fromiter(ending[known:], np.uint32)]
            for length in range(2, LONGEST_FEATURE + 1):
                ending = list(map(crc32, after_space[length - 1 :], ending))
                found.append(np.fromiter(ending[max(known - length + 1, 0) :], np.uint32))
            yield len(words) - known, np.concatenate(found) % np.uint32(BUCKETS)
        start, before = stop, words[1 - LONGEST_FEATURE :]


def bucket_counts(texts: DataFrame, column: str = "text") -> np.ndarray:
    """How often the texts use each bucket. Each task adds up its own texts, so few rows are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in feature_buckets(text.as_py()):
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(column).cast("binary")).mapInArrow(count, "bucket int, n long")
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket at most
        total[row.bucket] = row.n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, with one use added to every bucket."""
    sources, targets = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log((t + 1) * sources / ((s + 1) * targets))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, number of words and of features, and weight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column(1)):
                for words, buckets in feature_buckets(text.as_py()):
                    rows[:, i] += words, len(buckets), gains[buckets].sum()
            yield pa.record_batch([batch.column(0), *map(pa.array, rows)], ["id", "n_words", "n_features", "weight"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, n_words long, n_features long, weight long")


def gumbel_noise(key: F.Column, seed: int) -> F.Column:
    """Gumbel noise in thousandths, fixed by the seed and the key."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((draw + 0.5) / 4294967296.0))).cast("long")


def smallest_covering(rows: DataFrame, column: str, wanted: int) -> int:
    """The smallest value that at least ``wanted`` rows do not exceed, found by counting alone."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        limits = sorted({low + (high - low) * i // (LIMITS + 1) for i in range(1, LIMITS + 1)} | {low})
        counts = rows.agg(*(F.count_if(F.col(column) <= limit) for limit in limits)).first()
        enough = [limit for limit, count in zip(limits, counts) if count >= wanted]
        short = [limit for limit, count in zip(limits, counts) if count < wanted]
        low, high = max(short, default=low - 1) + 1, min(enough, default=high)
    return low


def resample(documents: DataFrame, targets: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with enough words, the likest to the texts of ``targets`` most often.

    Returns ``id_column``, ``n_features``, ``weight``, ``score`` and ``rank`` for every
    document, and no other columns. The rank counts the drawn documents from the highest
    score, ties from the smallest id; it is null for the others. Null and empty texts
    have no features and weight 0. A document without an id has no score and is never
    drawn. Of repeated rows each counts as a document. Ids are whole numbers.
    """
    store = TableStore.for_run(documents.sparkSession, f"resampling-{uuid.uuid4().hex[:8]}")
    gains = bucket_gains(bucket_counts(documents, text_column), bucket_counts(targets, text_column))
    weighed = weigh(documents, gains, id_column, text_column)
    scored = store.write(weighed.withColumn("loss", -(F.col("weight") + gumbel_noise(F.col("id"), seed))), "scored")

    able = scored.where((F.col("n_words") >= least_words) & F.col("id").isNotNull())
    wanted = able.count() * percent // 100
    drawn = F.lit(False)
    if wanted:
        loss = smallest_covering(able, "loss", wanted)
        tied = able.where(F.col("loss") == loss)
        last = smallest_covering(tied, "id", wanted - able.where(F.col("loss") < loss).count())
        drawn = (F.col("n_words") >= least_words) & F.col("id").isNotNull() & ((F.col("loss") < loss) | (F.col("loss") == loss) & (F.col("id") <= last))
    drawn = F.coalesce(drawn, F.lit(False))
    place = F.col("place") + 1
    ranked = assign_row_ids(scored.where(drawn), ["loss", "id"], store, id_col="place").withColumn("rank", F.when(place <= wanted, place)).drop("place")
    rest = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("id").alias(id_column), "n_features", "weight", (-F.col("loss")).alias("score"), "rank")
