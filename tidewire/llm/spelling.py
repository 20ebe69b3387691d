"""Group words that differ by one character with their most frequent spelling.

Comparing all words with each other is out of the question, and so is listing all
strings one edit away from a word over a full alphabet. So characters are hashed to
``SYMBOLS`` symbols first. Words one edit apart have shapes (words in symbols) that are
equal or one edit apart too, and a shape has few neighbours. Words meet where one
word's shape is a neighbour of the other's. Most chance meetings end there, as one edit
changes two of the letters in use at most; for the rest the spellings decide.

Each pair of neighbouring shapes is looked up from one side only: the longer shape lists
its deletions, and of two equally long shapes the one with the smaller hash lists the
other among its replacements.
"""

from __future__ import annotations

import math
import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.words import mix
from tidewire.operators.ids import assign_row_ids
from tidewire.sources.store import TableStore

SYMBOLS = 8
LETTERS = "[A-Za-zÀ-ÿ]+"
# Neighbouring shapes listed at once, which bounds the memory of a task.
LISTED = 1 << 20

_FACTOR = int(mix(np.array([7], np.uint64))[0]) | 1


def letter_runs(text: Column) -> Column:
    """All maximal runs of Latin letters of a text, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))
    plain = lambda run: F.octet_length(run) == F.length(run)  # lower() would change accented letters as well
    return F.transform(runs, lambda run: F.when(plain(run), F.lower(run)).otherwise(F.translate(run, string.ascii_uppercase, string.ascii_lowercase)))


def _neighbours(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shape of each word (one row of hashed letters), the neighbours that it lists, and the word each belongs to."""
    length = letters.shape[1]
    symbols = letters % np.uint64(SYMBOLS) + np.uint64(1)
    powers = np.full(length, _FACTOR, np.uint64)
    powers[-1] = 1
    powers = np.cumprod(powers[::-1])[::-1]  # of the last place first: 1, factor, factor squared...
    values = symbols * powers
    shape = values.sum(axis=1, dtype=np.uint64)
    # without place i, the symbols before it move up by one
    moved = np.zeros_like(values)
    moved[:, 1:] = np.cumsum(symbols[:, :-1] * powers[1:], axis=1, dtype=np.uint64)
    shorter = moved + shape[:, None] - np.cumsum(values, axis=1, dtype=np.uint64)
    new = np.ones(symbols.shape, bool)
    new[:, 1:] = symbols[:, 1:] != symbols[:, :-1]  # deleting either of two equal neighbours gives the same shape
    word, place = np.nonzero(new)
    listed, owners = [shape, shorter[word, place]], [np.arange(len(letters)), word]
    for symbol in range(1, SYMBOLS + 1):
        replaced = shape[:, None] + (np.uint64(symbol) - symbols) * powers
        word, place = np.nonzero((symbols != symbol) & (replaced > shape[:, None]))
        listed.append(replaced[word, place])
        owners.append(word)
    return shape, np.concatenate(listed), np.concatenate(owners)


def _shapes(vocabulary: DataFrame, neighbours: bool) -> DataFrame:
    """One row for each word, or for each neighbour that it lists, its ``own`` shape included; ``letters`` has a bit for each letter in use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist(), object)
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(lengths):
                same = np.flatnonzero(lengths == length)
                step = max(1, LISTED // (int(length) * SYMBOLS))
                for part in (same[k : k + step] for k in range(0, len(same), step)):
                    letters = mix(np.frombuffer("".join(words[part]).encode("utf-32-le"), "<u4")).reshape(-1, length)
                    used = np.bitwise_or.reduce(np.uint64(1) << (letters >> np.uint64(58)), axis=1)
                    shape, listed, owners = _neighbours(letters)
                    if not neighbours:
                        listed, owners = shape, np.arange(len(part))
                    own = np.arange(len(listed)) < len(part)
                    columns = [listed.view(np.int64), ids[part[owners]], used[owners].view(np.int64), own]
                    yield pa.record_batch(list(map(pa.array, columns)), ["shape", "id", "letters", "own"])

    return vocabulary.select("id", "word").mapInArrow(run, "shape long, id long, letters long, own boolean")


def _follow(forms: DataFrame, most: int, ratio: int, store: TableStore) -> DataFrame:
    """``id`` and ``root``: where each word ends up by following forms.

    Every step multiplies the count by ``ratio`` at least, which bounds the number of
    steps, and each round doubles the steps already taken.
    """
    roots = forms.select("id", F.col("form").alias("root"))
    longest = math.ceil(math.log(max(most, 1), ratio)) + 1
    for k in range(math.ceil(math.log2(longest))):
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = store.write(roots.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root")), f"roots_{k}")
    return roots


def group_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Find each frequent word's spelling variants and the form it most likely stands for.

    ``words`` has a column ``word`` with one row for each occurrence, or with a column ``n``
    of counts as well; nulls and other columns are ignored. Words of ``min_length``
    characters and ``min_count`` occurrences at least take part. Two are near if one
    inserted, deleted or replaced character tells them apart. Returns for each word:

    - ``n``, its count, and ``n_near``, its number of near words
    - ``form``, its most frequent near word (of several, the first in code-point order),
      if that is at least ``ratio`` times (2 or more) as frequent as the word; and ``form_n``, its count
    - ``root``, the last word reached by following forms, which is the word itself if it has none
    """
    store = TableStore.for_run(words.sparkSession, f"spelling-{uuid.uuid4().hex[:8]}")
    count = F.sum("n") if "n" in words.columns else F.count("*")
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(count.cast("long").alias("n")).where(F.col("n") >= min_count)
    # ids count from the most frequent word, so the smallest id is the best form
    counted = store.write(counted.withColumn("rarity", -F.col("n")), "counted")
    vocabulary = store.write(assign_row_ids(counted, ["rarity", "word"], store).select("id", "word", "n"), "vocabulary")

    other = _shapes(vocabulary, neighbours=False).select("shape", F.col("id").alias("other"), F.col("letters").alias("other_letters"))
    once = (F.col("id") != F.col("other")) & (~F.col("own") | (F.col("id") < F.col("other")))
    met = _shapes(vocabulary, neighbours=True).join(other, "shape").where(once & (F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2))
    spelled = met.select("id", "other").join(vocabulary.select("id", "word"), "id").join(vocabulary.select(F.col("id").alias("other"), F.col("word").alias("other_word")), "other")
    pairs = spelled.where(F.levenshtein("word", "other_word", 1) == 1)
    both = pairs.select(F.inline(F.array(F.struct("id", F.col("other").alias("near")), F.struct(F.col("other").alias("id"), F.col("id").alias("near")))))
    near = both.groupBy("id").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))

    best = vocabulary.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    often = F.col("form_n") >= ratio * F.col("n")
    known = vocabulary.join(near, "id", "left").join(best, "best", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *(F.when(often, F.col(c)).alias(c) for c in ("best", "form", "form_n"))
    )
    known = store.write(known, "known")
    most = vocabulary.agg(F.max("n")).first()[0] or 0
    roots = _follow(known.where("best is not null").select("id", F.col("best").alias("form")), most, ratio, store)
    named = roots.join(vocabulary.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", F.col("root_word").alias("root"))
    return known.join(named, "id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
