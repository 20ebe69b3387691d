"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

An Aho-Corasick automaton lists all tokens that end at each place of a word.
For every prefix exactly one of them can be the last token of its encoding: the
one that stays apart from the last token of what precedes it. Following the last
tokens back from the end gives the same ids as applying all merges in order, in
time linear in the word's length.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.llm.words import slices

#: How the byte-level tokenizers split text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: The same for ASCII texts, which the plain expression module splits in half the time.
ASCII_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"

#: Encoded words and compared token pairs that a worker remembers at most before it starts afresh.
REMEMBERED = 200_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(other)}


class _Remembering(dict):
    """A dictionary that works out missing values. When full, it keeps only what is used again."""

    def __init__(self, work_out):
        super().__init__()
        self.work_out = work_out
        self.older: dict = {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.work_out(key)
        self[key] = value
        return value


@functools.lru_cache(maxsize=1)
def token_bytes(text: str) -> dict[int, bytes]:
    """The bytes that each id stands for, which is all that decoding needs."""
    parsed = json.loads(text)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    bytes_of = {c: b for b, c in byte_letters().items()}
    plain = {i: bytes(bytes_of[c] for c in token) for token, i in parsed["model"]["vocab"].items() if token not in special}
    return plain | {i: token.encode() for token, i in special.items()}


class BytePairs:
    """A byte-level BPE vocabulary, read from the text of a tokenizer's JSON file."""

    def __init__(self, text: str):
        self.text = text
        self.ready = False

    def __getstate__(self) -> dict:
        return {"text": self.text, "ready": False}

    def prepare(self) -> BytePairs:
        """Build the automaton and tables."""
        if self.ready:
            return self
        parsed = json.loads(self.text)
        ids = parsed["model"]["vocab"]
        letters = byte_letters()
        self.letters = letters
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if token not in self.special:
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.rank: dict[tuple[int, int], int] = {}
        made: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.rank[ids[left], ids[right]] = rank
            made.setdefault(ids[left + right], (rank, ids[left], ids[right]))
        self.made = made
        self.left_edges, self.right_edges = _Remembering(lambda t: self._edge(t, 1)), _Remembering(lambda t: self._edge(t, 2))
        self.apart = _Remembering(self._stay_apart)
        self.words = _Remembering(self._encode_word)
        self.split_any, self.split_ascii = regex.compile(WORDS).findall, re.compile(ASCII_WORDS, re.ASCII).findall
        self.around = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")").split if self.special else None
        self.ready = True
        return self

    def _edge(self, token: int, side: int) -> list[tuple[int, int, float]]:
        """The tokens at one edge of a token while it is merged: (token, rank that made it, rank that uses it up)."""
        out, until = [], float("inf")
        while token in self.made:
            out.append((token, self.made[token][0], until))
            until, token = self.made[token][0], self.made[token][side]
        return [*out, (token, -1, until)]

    def _stay_apart(self, pair: int) -> bool:
        """Whether no merge ever reaches across two neighbouring tokens.

        A merge of the tokens at the border would happen if its turn comes while
        both are there. Of equal merges the leftmost goes first.
        """
        for left, left_from, left_until in self.right_edges[pair >> 32]:
            for right, right_from, right_until in self.left_edges[pair & 0xFFFFFFFF]:
                rank = self.rank.get((left, right))
                if rank is not None and left_from < rank < left_until and right_from < rank <= right_until:
                    return False
        return True

    def _encode_word(self, word: str) -> tuple[int, ...]:
        letters = word.encode().decode("latin-1").translate(self.letters)
        last, begin = [-1] * len(letters), [0] * len(letters)
        apart, known = self.apart, -1
        for end, (token, length) in self.automaton.iter(letters):
            if end != known:
                before = end - length
                if before < 0 or (last[before] >= 0 and apart[last[before] << 32 | token]):
                    last[end], begin[end], known = token, before, end
        out, end = [], len(letters) - 1
        while end >= 0:
            out.append(last[end])
            end = begin[end]
        out.reverse()
        return tuple(out)

    def split(self, text: str) -> list[str]:
        """The words of a text, white space included."""
        return self.split_ascii(text) if text.isascii() else self.split_any(text)

    def encode(self, text: str) -> list[int]:
        """The ids of a text; the strings of special tokens become those tokens."""
        words = self.words
        if self.around is None or not any(s in text for s in self.special):
            return list(chain.from_iterable(map(words.__getitem__, self.split(text))))
        out: list[int] = []
        for part in self.around(text):
            out += [self.special[part]] if part in self.special else chain.from_iterable(map(words.__getitem__, self.split(part)))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(token_bytes(self.text).__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def prepared(text: str) -> BytePairs:
    """The encoder of a vocabulary; a worker keeps one for all jobs, not one for each broadcast."""
    return BytePairs(text).prepare()


class BpeTables:
    """Encodes and decodes columns of tables with one vocabulary.

    ``path`` names the tokenizer's JSON file as the driver sees it; workers get
    its text (about 2 MB) by broadcast.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        self.shared = spark.sparkContext.broadcast(BytePairs(Path(path).read_text(encoding="utf-8")))

    def encode(self, rows: DataFrame, text_column: str = "text", ids_column: str = "ids", decoded_column: str | None = None) -> DataFrame:
        """``rows`` with the token ids (array<int>) in place of the text, empty for null and empty texts.

        With ``decoded_column``, the ids are decoded again into a column of that name.
        Both new columns come last and replace columns of the same name. Texts are
        encoded about a megabyte at a time, so a task's memory doesn't grow with its rows.
        """
        shared, text = self.shared, rows.columns.index(text_column)
        new = [T.StructField(ids_column, T.ArrayType(T.IntegerType()))] + ([T.StructField(decoded_column, T.StringType())] if decoded_column else [])
        kept = [i for i, name in enumerate(rows.columns) if i != text and name not in (ids_column, decoded_column)]
        schema = T.StructType([rows.schema[i] for i in kept] + new)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs = prepared(shared.value.text)
            for batch in batches:
                done = 0
                for part in slices(batch.column(text)):
                    encoded = [np.array(pairs.encode(t.as_py() or ""), np.int32) for t in part]
                    offsets = np.cumsum([0, *map(len, encoded)])
                    columns = [batch.column(i).slice(done, len(part)) for i in kept]
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(encoded))))
                    if decoded_column:
                        columns.append(pa.array([pairs.decode(e.tolist()) for e in encoded], pa.string()))
                    done += len(part)
                    yield pa.record_batch(columns, schema.names)
                    pa.default_memory_pool().release_unused()

        return rows.mapInArrow(run, schema)

    def decode(self, ids: Column) -> Column:
        """The text of an array of ids; null for null."""
        shared = self.shared

        @F.arrow_udf("string")
        def text(ids: pa.Array) -> pa.Array:
            pairs = shared.value
            return pa.array([None if x is None else pairs.decode(x) for part in (ids.slice(k, 100) for k in range(0, len(ids), 100)) for x in part.to_pylist()], pa.string())

        return text(ids)
