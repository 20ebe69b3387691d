"""64-bit fingerprints of the words and shingles of a batch of texts.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z are lower-cased and every other character stands for itself. All functions
work on one Arrow batch at a time with numpy, so the cost is a few passes over
the bytes and no Python work for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection that spreads every bit."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one entry more than texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive parts of about ``size`` bytes, or single longer texts, which keep working memory small."""
    texts = texts.cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)) if len(texts) else np.empty(0, np.int64)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words in order, and the first word of each text (one entry more than texts).

    Null texts have no words.
    """
    parts = [_hash_words(part) for part in slices(texts)]
    hashes = np.concatenate([np.empty(0, np.uint64), *(p[0] for p in parts)])
    counts = np.concatenate([np.empty(0, np.int64), *(np.diff(p[1]) for p in parts)])
    return hashes, np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = ends - starts
    weights = mix(np.arange(int(lengths.max()), dtype=np.uint64)) | np.uint64(1)
    # each byte counts by its place in its word; white space adds nothing
    place = np.arange(len(data), dtype=np.int64)
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    inside = ~_SPACE[data]
    values = np.zeros(len(data), np.uint64)
    values[inside] = weights[place[inside]] * (_LOWER[data[inside]].astype(np.uint64) + np.uint64(1))
    hashes = mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word; a word never crosses from one text into the next."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``width`` words, and the first run of each text.

    A text with fewer words is one shorter run; a text without words has none.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_firsts = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(out_firsts[-1]) - out_firsts[text] + firsts[text]
    left = firsts[text + 1] - at
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        factor = mix(np.array([k + 1000], np.uint64))[0] | np.uint64(1)
        if k == 0:
            total += words[at] * factor
        else:
            there = left > k
            total += np.where(there, words[np.minimum(at + k, len(words) - 1)] * factor, np.uint64(0))
    return mix(total), out_firsts
