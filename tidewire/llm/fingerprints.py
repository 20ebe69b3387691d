"""128-bit SimHash fingerprints of texts, and the search for fingerprints that differ in few bits.

The terms of a text are its pairs of neighbouring words and the last word alone; words
of over ``PIECE`` characters count as several. The bits of a term's hash vote for or against
the same bits of the fingerprint with the term's length as their weight, as longer
terms are rarer. So texts that share most of their terms agree in most bits.

Everything runs as Spark expressions. Each long sums the votes on two bits, in its upper
and lower half, which is exact for texts of up to 50 million words.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
PIECE = 16
# A fingerprint is cut into so many blocks for the search; with r of them left aside,
# two fingerprints that differ in r bits at most agree in all others for some choice of r.
BLOCKS = 8

_HALF = 32
_LOW = (1 << _HALF) - 1


def _terms(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(rf"\S{{1,{PIECE}}}"), F.lit(0))
    return F.arrays_zip(words.alias("word"), F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))).alias("next"))


def fingerprint(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """``keys`` and the ``fingerprint`` of each row's text, as 32 hexadecimal digits.

    The keys together must tell all rows apart; equal keys would share one fingerprint.
    Other columns are left out. Null, empty and blank texts have the fingerprint of
    zeros. The terms of a text are added up where it is read, so a text of any length
    sends one row of sums to the shuffle.
    """
    named = texts.select(F.struct(*keys).alias("key"), F.explode_outer(_terms(F.col(text_column))).alias("term"))
    word, after = F.col("term.word"), F.col("term.next")
    weight = F.coalesce(F.length(word), F.lit(0)) + F.coalesce(F.length(after), F.lit(0))
    hashed = named.select("key", weight.cast("long").alias("weight"), F.xxhash64(word, after).alias("h0"), F.xxhash64(F.lit(1), after, word).alias("h1"))
    pair = F.lit((1 << _HALF) + 1)
    votes = [F.sum(F.shiftrightunsigned(f"h{h}", j).bitwiseAND(pair) * F.col("weight")).alias(f"v{h}_{j}") for h in range(2) for j in range(_HALF)]
    summed = hashed.groupBy("key").agg(F.sum("weight").alias("all"), *votes)

    def bit(votes: Column, place: int) -> Column:
        return F.when(2 * votes > F.col("all"), F.lit((1 << place) - (1 << 64 if place == 63 else 0)).cast("long")).otherwise(F.lit(0).cast("long"))

    def half(h: int) -> Column:
        bits = [bit(F.col(f"v{h}_{j}").bitwiseAND(F.lit(_LOW)), j) for j in range(_HALF)]
        bits += [bit(F.shiftrightunsigned(f"v{h}_{j}", _HALF), j + _HALF) for j in range(_HALF)]
        while len(bits) > 1:
            bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2])]
        return F.lpad(F.hex(bits[0]), 16, "0")

    return summed.select("key.*", F.lower(F.concat(half(0), half(1))).alias("fingerprint"))


def _halves(digits: Column) -> list[Column]:
    """The fingerprint as four numbers of 32 bits."""
    return [F.conv(F.substring(digits, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]


def differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    counts = [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_halves(a), _halves(b))]
    return counts[0] + counts[1] + counts[2] + counts[3]


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their fingerprints: 1 for equal ones, about 0 for texts without common terms.

    The share of differing bits estimates the angle between the texts' term weights;
    this is its cosine, or 0 where that is negative.
    """
    return F.greatest(F.cos(differing_bits(a, b) * F.lit(math.pi / BITS)), F.lit(0.0))


def _in_tables(fingerprints: DataFrame, radius: int) -> DataFrame:
    """One row for each fingerprint and table, with the blocks that the table compares."""
    digits = BITS // 4 // BLOCKS
    blocks = [F.substring("fingerprint", 1 + digits * b, digits) for b in range(BLOCKS)]
    tables = list(combinations(range(BLOCKS), BLOCKS - radius))
    keys = [F.struct(F.lit(t).alias("table"), F.concat(*(blocks[b] for b in chosen)).alias("blocks")) for t, chosen in enumerate(tables)]
    return fingerprints.select("*", F.inline(F.array(*keys)))


def _first_table(a: Column, b: Column, radius: int) -> Column:
    """The first table in which two fingerprints meet."""
    digits = BITS // 4 // BLOCKS
    same = [F.substring(a, 1 + digits * k, digits) == F.substring(b, 1 + digits * k, digits) for k in range(BLOCKS)]
    first = F.lit(None).cast("int")
    for t, chosen in reversed(list(enumerate(combinations(range(BLOCKS), BLOCKS - radius)))):
        every = same[chosen[0]]
        for k in chosen[1:]:
            every = every & same[k]
        first = F.when(every, t).otherwise(first)
    return first


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 6) -> DataFrame:
    """All pairs of a ``query`` and a ``found`` fingerprint that differ in ``radius`` bits at most, and their ``distance``.

    Both tables need a column ``fingerprint``; nulls are ignored, and repeated
    fingerprints count once. A fingerprint finds itself where both tables hold it. Each
    of the tables of blocks compares ``BLOCKS - radius`` blocks, so no pair is missed and
    only pairs that agree in all those blocks are compared.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"the radius must be from 0 to {BLOCKS - 1}")
    left, right = (_in_tables(t.select("fingerprint").where("fingerprint is not null").distinct(), radius) for t in (queries, fingerprints))
    left, right = left.withColumnRenamed("fingerprint", "query"), right.withColumnRenamed("fingerprint", "found")
    distance = differing_bits(F.col("query"), F.col("found"))
    met = left.join(right, ["table", "blocks"]).where((distance <= radius) & (F.col("table") == _first_table(F.col("query"), F.col("found"), radius)))
    return met.select("query", "found", distance.alias("distance"))
