"""An interpolated modified Kneser-Ney bigram model of a whole corpus.

Word pairs are counted inside each task, sent to the shard of their first word
and summed there. Every shard writes its counts as sorted hash arrays to the
shared folder, and the workers that score texts map these files into memory and
look words up by binary search, so no process ever holds the model.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.words import mix, slices, word_hashes
from tidewire.sources.store import TableStore, shared_root

_U64 = np.uint64
#: What precedes the first word of a text, and what follows its last one.
START, END = mix(np.array([1, 2], _U64))

#: Text bytes for each shard of the model.
SHARD_BYTES = 16 << 20
#: Pairs that a task gathers before it sums them and sends them off.
FLUSH = 4_000_000

#: Columns of the files: word pairs; words as the first of a pair; words as the second.
PAIRS = (("pair", "u8"), ("count", "f4"))
FIRSTS = (("word", "u8"), ("total", "i8"), ("once", "u4"), ("twice", "u4"), ("more", "u4"))
SECONDS = (("word", "u8"), ("before", "u4"))


def _filesystem(root: str) -> tuple[fs.FileSystem, str]:
    if "://" in root and not root.startswith("file:"):
        return fs.FileSystem.from_uri(root)
    return fs.LocalFileSystem(), "/" + root.removeprefix("file:").lstrip("/")


def _write(root: str, name: str, columns: list[np.ndarray]) -> None:
    """Write arrays one after the other; the file appears whole or not at all, also if tasks run twice."""
    system, path = _filesystem(root)
    system.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        for column in columns:
            out.write(np.ascontiguousarray(column).tobytes())
    system.move(part, f"{path}/{name}")


_mapped: dict[str, list[np.ndarray]] = {}


def _read(root: str, name: str, columns: tuple[tuple[str, str], ...]) -> list[np.ndarray]:
    """The arrays of a file, mapped into memory. One in a remote store is copied to an unnamed file first."""
    key = f"{root}/{name}"
    if key not in _mapped:
        system, path = _filesystem(root)
        width = sum(np.dtype(kind).itemsize for _, kind in columns)
        info = system.get_file_info(f"{path}/{name}")
        if info.type == fs.FileType.NotFound or not info.size:
            _mapped[key] = [np.empty(0, kind) for _, kind in columns]
        else:
            if isinstance(system, fs.LocalFileSystem):
                raw = np.memmap(f"{path}/{name}", np.uint8, "r")
            else:
                with tempfile.TemporaryFile() as copy, system.open_input_stream(f"{path}/{name}") as source:
                    shutil.copyfileobj(source, copy)
                    copy.flush()
                    raw = np.memmap(copy, np.uint8, "r")
            at, arrays = 0, []
            for _, kind in columns:
                end = at + info.size // width * np.dtype(kind).itemsize
                arrays.append(raw[at:end].view(kind))
                at = end
            _mapped[key] = arrays
    return _mapped[key]


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key in the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, place, -1)


def _sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all tokens of the texts, each text's end included: text, token before, token."""
    words, firsts = word_hashes(texts)
    counts = np.diff(firsts) + 1
    text = np.repeat(np.arange(len(counts)), counts)
    tokens = np.full(len(words) + len(counts), END)
    ends = np.cumsum(counts) - 1
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = words
    before = np.concatenate([[START], tokens[:-1]]) if len(tokens) else tokens
    before[(ends + 1)[:-1]] = START
    return text, before, tokens


def _shard(words: np.ndarray, bits: int) -> np.ndarray:
    return (words >> _U64(64 - bits)).astype(np.int64) if bits else np.zeros(len(words), np.int64)


def _pair(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before + _U64(7)) + tokens


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place for each distinct key, in order, and the sum of its counts."""
    order = np.argsort(keys)
    ordered = keys[order]
    cuts = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), ordered[1:] != ordered[:-1]]))
    return order[cuts], np.add.reduceat(counts[order], cuts) if len(cuts) else counts[:0]


def _count_pairs(bits: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            before, tokens = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            rows, counts = _summed(_pair(before, tokens), np.ones(len(tokens), np.int64))
            order = np.argsort(before[rows], kind="stable")
            rows, counts = rows[order], counts[order]
            shard = _shard(before[rows], bits)
            cuts = np.searchsorted(shard, np.arange((1 << bits) + 1))
            for s in np.flatnonzero(np.diff(cuts)):
                part = slice(cuts[s], cuts[s + 1])
                yield pa.record_batch(
                    {"shard": pa.array([s], pa.int64()), "before": [before[rows[part]].tobytes()], "token": [tokens[rows[part]].tobytes()], "count": [counts[part].tobytes()]}
                )

        for batch in batches:
            for part in slices(batch["text"]):
                held.append(_sequence(part)[1:])
                if sum(len(h[1]) for h in held) >= FLUSH:
                    yield from flush()
        if held:
            yield from flush()

    return counted


def _joined(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in table[name])])


def _how_often(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, how many there are, and their sum."""
    return [*(int((counts == k).sum()) for k in range(1, 5)), len(counts), int(counts.sum())]


def _write_firsts(root: str, bits: int):
    """Write the pairs of one shard and what follows its words; pass on what precedes each second word."""

    def written(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        before, tokens, counts = _joined(table, "before", "u8"), _joined(table, "token", "u8"), _joined(table, "count", "i8")
        pairs = _pair(before, tokens)
        rows, counts = _summed(pairs, counts)
        _write(root, f"pairs-{shard}", [pairs[rows], counts.astype("f4")])
        before, tokens = before[rows], tokens[rows]
        order = np.argsort(before, kind="stable")
        words, cuts = np.unique(before[order], return_index=True)
        sums = [np.add.reduceat(x[order], cuts) for x in (counts, counts == 1, counts == 2, counts > 2)]
        _write(root, f"firsts-{shard}", [words, *(x.astype(kind) for x, (_, kind) in zip(sums, FIRSTS[1:], strict=True))])
        seconds, often = np.unique(tokens, return_counts=True)
        to = _shard(seconds, bits)
        cuts = np.searchsorted(to, np.arange((1 << bits) + 1))
        parts = [(s, seconds[cuts[s] : cuts[s + 1]].tobytes(), often[cuts[s] : cuts[s + 1]].tobytes()) for s in np.flatnonzero(np.diff(cuts))]
        stats = [_how_often(counts)] + [None] * (len(parts) - 1)
        return pa.table({"shard": pa.array([p[0] for p in parts], pa.int64()), "token": [p[1] for p in parts], "count": [p[2] for p in parts], "stats": pa.array(stats, pa.list_(pa.int64()))})

    return written


def _write_seconds(root: str):
    def written(table: pa.Table) -> pa.Table:
        words = _joined(table, "token", "u8")
        rows, before = _summed(words, _joined(table, "count", "i8"))
        _write(root, f"seconds-{table['shard'][0].as_py()}", [words[rows], before.astype("u4")])
        return pa.table({"stats": pa.array([_how_often(before)], pa.list_(pa.int64()))})

    return written


def discounts(stats: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n = [max(x, 1) for x in stats[:4]]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)])


@dataclass
class BigramModel:
    """Where the counts lie, and the few numbers that turn them into probabilities."""

    root: str
    bits: int
    #: How many pairs and how many second words were seen 1, 2, 3 and 4 times, how many there are, and their sum.
    pair_stats: list[int]
    word_stats: list[int]
    ends: int = field(default=0)

    @property
    def tokens(self) -> int:
        """Training tokens, with one end for each text."""
        return self.pair_stats[5]

    @property
    def types(self) -> int:
        return self.word_stats[4]

    @classmethod
    def fit(cls, texts: DataFrame) -> BigramModel:
        """Count all pairs in the column ``text``; a null text counts as an empty one."""
        spark = texts.sparkSession
        texts = texts.select(F.col("text").cast("string").alias("text"))
        root = f"{shared_root(spark)}/tidewire/bigrams-{uuid.uuid4().hex[:12]}"
        size = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
        bits = int((size[0] or 0) / SHARD_BYTES).bit_length()
        store = TableStore.for_run(spark, f"bigrams-{uuid.uuid4().hex[:8]}")
        counted = texts.mapInArrow(_count_pairs(bits), "shard long, before binary, token binary, count binary")
        firsts = counted.groupBy("shard").applyInArrow(_write_firsts(root, bits), "shard long, token binary, count binary, stats array<long>")
        firsts = store.write(firsts, "seconds")
        seconds = store.write(firsts.groupBy("shard").applyInArrow(_write_seconds(root), "stats array<long>"), "stats")
        sums = [F.coalesce(F.sum(F.get("stats", F.lit(k))), F.lit(0)) for k in range(6)]
        return cls(root, bits, *([int(x) for x in table.agg(*sums).first()] for table in (firsts, seconds)), ends=size[1])

    def _look_up(self, words: np.ndarray, name: str, columns: tuple) -> list[np.ndarray]:
        """The columns of sorted words in the files of their shards; 0 where they don't occur."""
        out = [np.zeros(len(words), kind) for _, kind in columns[1:]]
        cuts = np.searchsorted(_shard(words, self.bits), np.arange((1 << self.bits) + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            keys, *values = _read(self.root, f"{name}-{s}", columns)
            place = _find(keys, words[cuts[s] : cuts[s + 1]])
            for target, value in zip(out, values, strict=True):
                target[cuts[s] : cuts[s + 1]][place >= 0] = value[place[place >= 0]]
        return out

    def score_batch(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """For each text: tokens, tokens seen in training, log10 by word counts alone, log10 by the model."""
        text, before, tokens = _sequence(texts)
        words, at = np.unique(np.concatenate([tokens, [START]]), return_inverse=True)
        total, once, twice, more = self._look_up(words, "firsts", FIRSTS)
        (preceding,) = self._look_up(words, "seconds", SECONDS)
        seen = np.where(words == END, self.ends, np.where(words == START, 0, total))

        cut = discounts(self.word_stats)
        kinds = self.word_stats
        spare = cut[1] * kinds[0] + cut[2] * kinds[1] + cut[3] * (kinds[4] - kinds[0] - kinds[1])
        alone = (preceding - cut[np.minimum(preceding, 3)] + spare / (self.types + 1)) / kinds[5] if kinds[5] else np.ones(len(words))

        cut = discounts(self.pair_stats)
        back_off = np.where(total > 0, (cut[1] * once + cut[2] * twice + cut[3] * more) / np.maximum(total, 1), 1.0)
        now = at[:-1]
        first = np.where(before == START, at[-1], np.concatenate([[0], now[:-1]])) if len(now) else now
        pairs = _pair(before, tokens)
        count = np.zeros(len(pairs))
        shard = _shard(before, self.bits).astype(np.uint32)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange((1 << self.bits) + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            rows = order[cuts[s] : cuts[s + 1]]
            keys, counts = _read(self.root, f"pairs-{s}", PAIRS)
            place = _find(keys, pairs[rows])
            count[rows[place >= 0]] = counts[place[place >= 0]]
        chance = (count - cut[np.minimum(count, 3).astype(np.int64)]) / np.maximum(total[first], 1) + back_off[first] * alone[now]
        plain = np.log10((seen + 0.5) / (self.tokens + 0.5 * (self.types + 1)))
        n = len(texts)
        return np.bincount(text, minlength=n), np.bincount(text, seen[now] > 0, n).astype(np.int64), np.bincount(text, plain[now], n), np.bincount(text, np.log10(chance), n)

    def score(self, text: Column) -> Column:
        """A struct of n_tokens, n_known, base_score and score (log10 of the text's probability).

        A text's perplexity is 10 to the power of -score / n_tokens. Null counts as an empty text.
        """
        kinds = (("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()))

        @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>")
        def scored(texts: pa.Array) -> pa.Array:
            parts = [self.score_batch(part) for part in slices(texts)]
            columns = [np.concatenate([p[k] for p in parts]) if parts else np.empty(0) for k in range(4)]
            return pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds, strict=True)], [name for name, _ in kinds])

        return scored(text)
