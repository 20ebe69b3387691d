"""A portable 60-bit hash: the first 15 hex digits of MD5, read as an integer.

The same value is computed by other SQL engines from ``md5``, which makes
samples and hashed embeddings reproducible outside Spark and independent of
partitioning.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_60 = float(2 ** 60)

# MD5's start, and for each of its steps the added constant, the rotation and the word of the text that it reads.
MD5_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
MD5_STEPS = [(int(abs(math.sin(i + 1)) * 2 ** 32), turns[i % 4], (a * i + b) % 16)
             for i in range(64)
             for turns, a, b in [(((7, 12, 17, 22), 1, 0), ((5, 9, 14, 20), 5, 1), ((4, 11, 16, 23), 3, 5), ((6, 10, 15, 21), 7, 0))[i // 16]]]
MD5_MIXES = (lambda b, c, d: d ^ (b & (c ^ d)), lambda b, c, d: c ^ (d & (b ^ c)), lambda b, c, d: b ^ c ^ d, lambda b, c, d: c ^ (b | ~d))


def hash60(text: Column) -> Column:
    """Integer value of the first 15 hex digits of ``md5(text)``."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def _key(seed, parts, salt: str) -> Column:
    return F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *[p.cast("string") for p in parts])


def uniform(seed, *parts: Column, salt: str = "") -> Column:
    """A draw in [0, 1) from the hash of ``seed:salt:part1:part2...``."""
    return hash60(_key(seed, parts, salt)) / F.lit(TWO_POW_60)


def chance(p: float, seed, *parts: Column, salt: str = "") -> Column:
    """Whether ``uniform`` of the same seed, parts and salt is below ``p``.

    Hex digits sort like the number they write, so the hash is compared as text and
    never turned into a number, which takes longer than the hash itself.
    """
    if p <= 0 or p >= 1:
        return F.lit(p >= 1)
    return F.md5(_key(seed, parts, salt)) < F.lit(f"{math.ceil(p * TWO_POW_60):015x}")


def texts_hash60(before: str, texts: np.ndarray, after: str) -> np.ndarray:
    """``hash60`` of ``{before}{text}{after}``, 55 bytes at most, for each of an array of byte strings.

    NumPy takes each step of MD5 for all texts at once. That is several times faster than
    hashing one text after the other, in Spark or in Python.
    """
    letters = np.ascontiguousarray(texts).view(np.uint8).reshape(-1, texts.dtype.itemsize)
    lengths = np.count_nonzero(letters, axis=1)
    found = np.empty(len(texts), np.int64)
    head, tail = (np.frombuffer(part, np.uint8) for part in (before.encode(), after.encode() + b"\x80"))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        end = len(head) + length + len(tail)
        if end > 56:
            raise ValueError("texts may have 55 bytes at most")
        block = np.zeros((len(rows), 64), np.uint8)
        block[:, :len(head)] = head
        block[:, len(head):len(head) + length] = letters[rows, :length]
        block[:, end - len(tail):end] = tail
        block.view("<u8")[:, 7] = (end - 1) * 8
        words = np.ascontiguousarray(block.view("<u4").T)
        a, b, c, d = (np.full(len(rows), x, np.uint32) for x in MD5_START)
        for i, (constant, turn, word) in enumerate(MD5_STEPS):
            mixed = MD5_MIXES[i // 16](b, c, d) + a + np.uint32(constant) + words[word]
            a, b, c, d = d, b + (mixed << turn | mixed >> (32 - turn)), b, c
        start = np.stack([a + np.uint32(MD5_START[0]), b + np.uint32(MD5_START[1])], axis=1).astype("<u4")
        found[rows] = start.view(">u8")[:, 0] >> 4
    return found
