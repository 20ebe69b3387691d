"""Group documents whose word shingles have a Jaccard similarity of 0.75 or more.

The universe of shingles is cut into segments, more of them for larger sets. Two
similar sets differ in few shingles, so by the pigeonhole principle many of their
segments hold the same subset. That is used twice:

1. Every set counts the segment subsets that it shares with any other set. One
   that shares too few has no partner; this leaves few documents.
2. What is left is indexed by segment subset. Each set looks up only as many
   segments as differences could spoil, the least frequent first, so that
   passages common to many documents are not looked up. A set with too few
   filled segments for that adds its one-deletion neighbourhoods instead.

Candidates are verified on the whole sets. At first every set is compared with
one neighbour at a time, which joins most groups of copies; then all candidates
that still lie in different groups are compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.url_rules import BlockedBloom
from tidewire.llm.words import mix, shingle_hashes, slices, word_hashes
from tidewire.sources.store import TableStore

WORDS_PER_SHINGLE = 5
#: Text bytes for each bucket of the index, so that a task holds about two million subsets.
BUCKET_BYTES = 16 << 20
#: Subsets that a task gathers before it sends them off.
FLUSH = 1_500_000
#: Cells of the table that estimates how frequent a subset is. It only decides what is looked up first.
CELLS = 1 << 20
#: Parts for each bucket in which the counts of all sets are added up.
COUNT_PARTS = 16
#: Least number of bits in which a set keeps the parity of its shingles; large sets take two to four for each shingle.
#: Each bit in which two sets differ proves one different shingle.
SKETCH_BITS = 2048

#: Subsets shared by up to so many sets are compared together, to save time.
SHORT_RUN = 12

_U64 = np.uint64
_PACKED = "bucket long, subsets binary, owners binary, wanted binary, sets binary, sizes binary, groups binary, sketches binary"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order of their hashes, and where each text's begin."""
    shingles, firsts = shingle_hashes(*word_hashes(texts), WORDS_PER_SHINGLE)
    for a, b in zip(firsts[:-1], firsts[1:], strict=True):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[firsts[:-1][firsts[:-1] < len(new)]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[firsts]


def set_ids(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One even number for each distinct set."""
    sums = np.concatenate([np.zeros(1, _U64), np.cumsum(mix(shingles), dtype=_U64)])
    return mix(sums[firsts[1:]] - sums[firsts[:-1]] + mix(np.diff(firsts).astype(_U64))) & ~_U64(1)


def bands(sizes: np.ndarray) -> np.ndarray:
    """The power of two above each size."""
    return 1 << np.ceil(np.log2(np.maximum(sizes, 1) + 1)).astype(np.int64)


def segment_subsets(shingles: np.ndarray, firsts: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner and hash of the subset in each filled segment, and the place of its first shingle.

    ``tops`` has the size band by which each set is cut.
    """
    owner = np.repeat(np.arange(len(tops)), np.diff(firsts))
    segments = np.ceil(0.4 * tops + 2.5 * np.sqrt(tops)).astype(_U64)
    segment = (shingles >> _U64(32)) * segments[owner] >> _U64(32)
    new = np.ones(len(shingles), bool)
    new[1:] = (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    if not len(at):
        return at, np.empty(0, _U64), at
    sums = np.add.reduceat(mix(shingles), at)
    return owner[at], mix(sums + mix(segment[at] + (tops[owner[at]].astype(_U64) << _U64(32)))), at


def _both_bands(shingles: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Subsets by the own size band, then by the next smaller one for sets that can have partners there."""
    sizes = np.diff(firsts)
    tops = bands(sizes)
    yield 0, *segment_subsets(shingles, firsts, tops)[:2]
    below = np.flatnonzero((3 * sizes + 3) // 4 < tops // 2)
    counts = sizes[below]
    part_firsts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    places = np.arange(part_firsts[-1]) + np.repeat(firsts[below] - part_firsts[:-1], counts)
    owner, subset, _ = segment_subsets(shingles[places], part_firsts, tops[below] // 2)
    yield 1, below[owner], subset


def _pack(subsets, owners, wanted, sets, sizes, groups, sketches, bits: int) -> Iterator[pa.RecordBatch]:
    """Rows for each bucket. A subset keeps 40 bits besides its bucket, as a few false meetings do no harm."""
    bucket = (subsets >> _U64(64 - bits)).astype(np.int64) if bits else np.zeros(len(subsets), np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange((1 << bits) + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        rows = order[cuts[b] : cuts[b + 1]]
        there, local = np.unique(owners[rows], return_inverse=True)
        yield pa.record_batch(
            {
                "bucket": pa.array([b], pa.int64()),
                "subsets": [np.ascontiguousarray(subsets[rows]).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()],
                "owners": [local.astype(np.uint32).tobytes()],
                "wanted": [np.packbits(wanted[rows]).tobytes()],
                "sets": [sets[there].tobytes()],
                "sizes": [sizes[there].astype(np.uint32).tobytes()],
                "groups": [groups[there].tobytes()],
                "sketches": [b"".join(sketches[i] for i in there) if sketches else b""],
            },
        )


def _unpack(table: pa.Table) -> dict[str, np.ndarray]:
    """Subset, set, size, group and whether it is looked up, sorted by subset and set without repetition.

    ``sketch`` is where the set's sketch begins in ``sketches``.
    """
    out: dict[str, list[np.ndarray]] = {k: [] for k in ("subset", "set", "size", "group", "wanted", "sketch")}
    sketches, words_before = [np.empty(0, _U64)], 0
    for row in table.to_batches(max_chunksize=1):
        if not row.num_rows:
            continue
        raw = {name: row[name][0].as_buffer() for name in row.schema.names if name != "bucket"}
        subset, owner = _subsets(row)
        out["subset"].append(subset)
        for name, column, kind in (("set", "sets", _U64), ("size", "sizes", np.uint32), ("group", "groups", np.int64)):
            out[name].append(np.frombuffer(raw[column], kind)[owner])
        ends = np.cumsum(_sketch_words(np.frombuffer(raw["sizes"], np.uint32)))
        out["sketch"].append(np.concatenate([[0], ends[:-1]])[owner] + words_before)
        sketches.append(np.frombuffer(raw["sketches"], _U64))
        words_before += len(sketches[-1])
        out["wanted"].append(np.unpackbits(np.frombuffer(raw["wanted"], np.uint8), count=len(owner)).astype(bool))
    # one column at a time, so that no more than one of them is there twice
    columns = {k: np.concatenate(out.pop(k)) for k in list(out)}
    order = np.lexsort((~columns["wanted"], columns["set"], columns["subset"]))
    subset, owner = columns["subset"][order], columns["set"][order]
    new = np.ones(len(order), bool)
    new[1:] = (subset[1:] != subset[:-1]) | (owner[1:] != owner[:-1])
    del subset, owner
    order = order[new]
    return {k: columns.pop(k)[order] for k in list(columns)} | {"sketches": np.concatenate(sketches)}


def _runs(subset: np.ndarray) -> np.ndarray:
    """Where each run of equal subsets begins, and the end."""
    return np.concatenate([[0], np.flatnonzero(subset[1:] != subset[:-1]) + 1, [len(subset)]])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and id of each document's set, and how many segments it fills in both bands."""
    for batch in batches:
        start = 0
        for part in slices(batch["text"]):
            shingles, firsts = shingle_sets(part)
            filled = [np.bincount(owner, minlength=len(part)) for _, owner, _ in _both_bands(shingles, firsts)]
            sizes = np.diff(firsts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(start, len(part)),
                    "text_hash": batch["text_hash"].slice(start, len(part)),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_id": pa.array(set_ids(shingles, firsts).view(np.int64), mask=sizes == 0),
                    "filled": pa.array(filled[0], pa.int64()),
                    "filled_below": pa.array(filled[1], pa.int64()),
                }
            )
            start += len(part)


def _index_all(bits: int):
    """Pack the subsets of all documents; a set's odd number stands for it in the band below its own."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            subsets, sets = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            distinct, owners = np.unique(sets, return_inverse=True)
            nothing = np.zeros(len(distinct), np.int64)
            yield from _pack(subsets, owners, np.zeros(len(subsets), bool), distinct, nothing, nothing, [], bits)

        for batch in batches:
            for part in slices(batch["text"]):
                shingles, firsts = shingle_sets(part)
                ids = set_ids(shingles, firsts)
                held += [(subset, ids[owner] | _U64(below)) for below, owner, subset in _both_bands(shingles, firsts)]
                if sum(len(h[0]) for h in held) >= FLUSH:
                    yield from flush()
        if held:
            yield from flush()

    return packed


def _subsets(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The subsets of one packed row, and the place of each one's set among the row's sets."""
    owner = np.frombuffer(row["owners"][0].as_buffer(), np.uint32)
    subset = np.zeros((len(owner), 8), np.uint8)
    subset[:, :5] = np.frombuffer(row["subsets"][0].as_buffer(), np.uint8).reshape(-1, 5)
    return subset.view(_U64).ravel(), owner


def _count_company(parts: int):
    """How many subsets of each set of a bucket occur in another set, packed into one row for each of ``parts`` parts of the sets."""

    def counted(table: pa.Table) -> pa.Table:
        packed = [row for row in table.to_batches(max_chunksize=1) if row.num_rows]
        subset = np.concatenate([np.empty(0, _U64), *(_subsets(row)[0] for row in packed)])
        owner = np.concatenate([np.empty(0, _U64), *(np.frombuffer(row["sets"][0].as_buffer(), _U64)[_subsets(row)[1]] for row in packed)])
        order = np.lexsort((owner, subset))
        subset, owner = subset[order], owner[order]
        del order
        new = np.ones(len(subset), bool)
        new[1:] = (subset[1:] != subset[:-1]) | (owner[1:] != owner[:-1])
        subset, owner = subset[new], owner[new]
        cuts = _runs(subset)
        company = owner[cuts[:-1]] >> _U64(1) != owner[cuts[1:] - 1] >> _U64(1)
        sets, counts = np.unique(owner[np.repeat(company, np.diff(cuts))], return_counts=True)
        part = (sets >> _U64(1)) % _U64(parts)
        order = np.argsort(part, kind="stable")
        cuts = _runs(part[order]) if len(part) else np.zeros(1, np.int64)
        places = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        packed = [[sets[p].tobytes() for p in places], [counts[p].astype(np.int64).tobytes() for p in places]]
        return pa.table([pa.array([int(part[p[0]]) for p in places], pa.int64()), *(pa.array(x, pa.binary()) for x in packed)], ["part", "sets", "counts"])

    return counted


def _add_up(table: pa.Table) -> pa.Table:
    """The counts of all buckets together, one row for each set of a part."""
    sets, counts = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]]) for name, kind in (("sets", _U64), ("counts", np.int64)))
    order = np.argsort(sets, kind="stable")
    cuts = _runs(sets[order])[:-1]
    return pa.table({"set_id": sets[order][cuts].view(np.int64), "shared": np.add.reduceat(counts[order], cuts)})


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch["text"]):
            shingles, firsts = shingle_sets(part)
            ids = set_ids(shingles, firsts).view(np.int64)
            yield pa.record_batch({"set_id": ids, "shingles": pa.array([shingles[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)], pa.binary())})


def _stored(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(x.as_buffer(), _U64) for x in column]
    return np.concatenate([np.empty(0, _U64), *parts]), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a million shingles."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["shingles"]).to_numpy(zero_copy_only=False)) // (8 << 20)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(ends)) + 1, [batch.num_rows]])
        yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often subsets of the remaining sets fall in each cell."""
    counts = np.zeros(CELLS, np.int64)
    for batch in _small(batches):
        for _, _, subset in _both_bands(*_stored(batch["shingles"])):
            counts += np.bincount((subset & _U64(CELLS - 1)).astype(np.int64), minlength=CELLS)
    used = np.flatnonzero(counts)
    yield pa.record_batch({"cell": used, "n": counts[used]})


def _sketch_words(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(2 * bands(sizes), SKETCH_BITS) // 64


def _sketches(shingles: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    out = []
    for a, b, words in zip(firsts[:-1], firsts[1:], _sketch_words(np.diff(firsts)), strict=True):
        places = (shingles[a:b] & _U64(64 * words - 1)).astype(np.int64)
        out.append(np.packbits(np.bincount(places, minlength=64 * words) & 1 == 1).tobytes())
    return out


def _folded(sketches: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Sketches of sets in neighbouring size bands as rows of one length; longer ones are folded."""
    least = words.min()
    out = np.empty((len(starts), least), _U64)
    for width in np.unique(words):
        same = words == width
        rows = sketches[starts[same][:, None] + np.arange(width)]
        out[same] = np.bitwise_xor.reduce(rows.reshape(len(rows), width // least, least), axis=1)
    return out


def _one_deletion(shingles: np.ndarray, firsts: np.ndarray, tops: np.ndarray, few: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Subsets of the sets in ``few`` with any one shingle left out, and their empty segments."""
    for s in few:
        own = shingles[firsts[s] : firsts[s + 1]]
        segments = int(np.ceil(0.4 * tops[s] + 2.5 * np.sqrt(tops[s])))
        segment = ((own >> _U64(32)) * _U64(segments) >> _U64(32)).astype(np.int64)
        mixed = mix(own)
        sums = np.zeros(segments, _U64)
        np.add.at(sums, segment, mixed)
        empty = np.setdiff1d(np.arange(segments), segment)
        values = np.concatenate([sums[segment] - mixed, sums[empty]])
        place = np.concatenate([segment, empty]).astype(_U64)
        subset = mix(values + mix(place + (_U64(tops[s]) << _U64(32))))
        yield np.full(len(subset), s), subset


def _index_rest(frequency, bits: int, sketched: bool):
    """Pack the subsets of the remaining sets, with their sketches if asked, and mark those that each set looks up."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            shingles, firsts = _stored(batch["shingles"])
            sizes = np.diff(firsts)
            tops = bands(sizes)
            subsets, owners, wanted = [], [], []
            for below, owner, subset in _both_bands(shingles, firsts):
                # partners differ by a third of the set's own size at most
                needed = sizes // 3 + 1
                order = np.lexsort((subset, frequency.value[(subset & _U64(CELLS - 1)).astype(np.int64)], owner))
                filled = np.bincount(owner, minlength=len(sizes))
                rank = np.arange(len(owner)) - np.repeat(np.cumsum(filled) - filled, filled)
                subsets.append(subset[order])
                owners.append(owner[order])
                wanted.append(rank < needed[owner[order]])
                few = np.flatnonzero((filled < needed) & ((filled > 0) if below else (sizes > 0)))
                for o, s in _one_deletion(shingles, firsts, tops >> below, few):
                    subsets.append(s)
                    owners.append(o)
                    wanted.append(np.ones(len(s), bool))
            yield from _pack(*map(np.concatenate, (subsets, owners, wanted)), batch["set_id"].to_numpy().view(_U64), sizes, batch["group_id"].to_numpy(), _sketches(shingles, firsts) if sketched else [], bits)

    return packed


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of two sizes can reach the similarity."""
    return 4 * np.minimum(a, b) >= 3 * np.maximum(a, b)


def _one_neighbour(table: pa.Table) -> pa.Table:
    """Each set with the first one that shares a looked-up subset, and in how many subsets."""
    rows = _unpack(table)
    cuts = _runs(rows["subset"])
    lengths = np.diff(cuts)
    first = np.repeat(cuts[:-1], lengths)
    asked = np.repeat(np.logical_or.reduceat(rows["wanted"], cuts[:-1]), lengths)
    keep = asked & (first != np.arange(len(first))) & _alike(rows["size"].astype(np.int64), rows["size"][first].astype(np.int64))
    distinct, place = np.unique(rows["set"], return_inverse=True)
    pairs, counts = np.unique(place[keep] * len(distinct) + place[first[keep]], return_counts=True)
    a, b = distinct[pairs // max(len(distinct), 1)], distinct[pairs % max(len(distinct), 1)]
    return pa.table({"a": a.view(np.int64), "b": b.view(np.int64), "shared": counts})


def _in_short_runs(rows: dict[str, np.ndarray], place: np.ndarray, cuts: np.ndarray, chosen: np.ndarray) -> dict[int, int]:
    """All such pairs of the chosen runs of up to ``SHORT_RUN`` sets, each compared once, however many runs it is in."""
    lengths = np.diff(cuts)
    run = np.repeat(np.where(chosen & (lengths <= SHORT_RUN), np.arange(len(lengths)), -1), lengths)
    sizes, count = rows["size"].astype(np.int64), int(place.max(initial=-1)) + 1
    keys, ends = [np.empty(0, np.int64)], [np.empty((0, 2), np.int64)]
    for step in range(1, SHORT_RUN):
        a = np.flatnonzero((run[:-step] == run[step:]) & (run[:-step] >= 0))
        b = a + step
        keep = (rows["wanted"][a] | rows["wanted"][b]) & (rows["group"][a] != rows["group"][b]) & _alike(sizes[a], sizes[b])
        keys.append(place[a[keep]] * count + place[b[keep]])
        ends.append(np.column_stack([a[keep], b[keep]]))
    pairs, first = np.unique(np.concatenate(keys), return_index=True)
    held = {}
    for pair, both in zip(pairs.tolist(), np.concatenate(ends)[first], strict=True):
        x, y = _folded(rows["sketches"], rows["sketch"][both], _sketch_words(sizes[both]))
        different = int(np.bitwise_count(x ^ y).sum(dtype=np.int64))
        if 7 * different <= sizes[both].sum():
            held[pair] = different
    return held


def _other_groups(nearest_only: bool):
    """Pairs in different groups that share a subset which one of them looks up, with a bound of how much they differ.

    Pairs whose sketches prove too many differences are left out. With
    ``nearest_only``, each set keeps just the least different one of each subset,
    and every set of a pair, kept or not, is also listed without a partner.
    """

    def paired(table: pa.Table) -> pa.Table:
        rows = _unpack(table)
        distinct, place = np.unique(rows["set"], return_inverse=True)
        cuts = _runs(rows["subset"])
        low, high = np.minimum.reduceat(rows["group"], cuts[:-1]), np.maximum.reduceat(rows["group"], cuts[:-1])
        mixed = (low != high) & np.logical_or.reduceat(rows["wanted"], cuts[:-1])
        held = _in_short_runs(rows, place, cuts, mixed)
        paired_sets = np.zeros(len(distinct), bool)
        for r in np.flatnonzero(mixed & (np.diff(cuts) > SHORT_RUN)):
            span = slice(cuts[r], cuts[r + 1])
            sets, sizes, groups = place[span], rows["size"][span].astype(np.int64), rows["group"][span]
            sketches = _folded(rows["sketches"], rows["sketch"][span], _sketch_words(sizes))
            for i in np.flatnonzero(rows["wanted"][span]):
                other = np.flatnonzero((groups != groups[i]) & _alike(sizes, sizes[i]))
                different = np.bitwise_count(sketches[other] ^ sketches[i]).sum(axis=1, dtype=np.int64)
                possible = 7 * different <= sizes[other] + sizes[i]
                other, different = other[possible], different[possible]
                if nearest_only and len(other):
                    paired_sets[sets[other]] = True
                    best = different.argmin()
                    other, different = other[best : best + 1], different[best : best + 1]
                held.update(zip((sets[i] * len(distinct) + sets[other]).tolist(), different.tolist(), strict=True))
        pairs = np.fromiter(held, np.int64, len(held))
        left, right = pairs // max(len(distinct), 1), pairs % max(len(distinct), 1)
        a, b = distinct[left].view(np.int64), distinct[right].view(np.int64)
        found = pa.table({"a": a, "b": b, "different": np.fromiter(held.values(), np.int64, len(held))})
        if not nearest_only:
            return found
        paired_sets[left] = paired_sets[right] = True
        listed = distinct[paired_sets].view(np.int64)
        nothing = pa.nulls(len(listed), pa.int64())
        return pa.concat_tables([found, pa.table({"a": listed, "b": nothing, "different": nothing})])

    return paired


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch["left"], batch["right"], strict=True):
            left, right = np.frombuffer(x.as_buffer(), _U64), np.frombuffer(y.as_buffer(), _U64)
            if len(left) > len(right):
                left, right = right, left
            at = np.minimum(np.searchsorted(right, left), len(right) - 1)
            both = int((right[at] == left).sum())
            keep.append(100 * both >= 75 * (len(left) + len(right) - both))
        yield pa.record_batch({"a": batch["a"], "b": batch["b"]}).filter(pa.array(keep, pa.bool_()))


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(_linked, "a long, b long")


def components(links: DataFrame, store: TableStore) -> DataFrame:
    """node and group_id, the smallest node that can be reached over ``links`` (a, b).

    Each round hangs all neighbours of a node on the smallest of them, first the
    larger neighbours and then the smaller ones, until nothing changes. The
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = store.write(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = larger.where("a <> b").distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        smaller = hung.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = store.write(smaller.where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group_id"))
        before = now


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents`` (doc_id, text).

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of 0.75 or more, and the component is the smallest id reachable by
    links. A text of fewer than five words is one shingle; a null or wordless one
    has none and stays alone. Other columns are ignored and repeated rows stay.
    Shingles are compared by 64-bit hashes.
    """
    spark = documents.sparkSession
    store = TableStore.for_run(spark, f"near-duplicates-{uuid.uuid4().hex[:8]}")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hashed = texts.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kinds = "doc_id long, text_hash long, n_shingles long, set_id long, filled long, filled_below long"
    described = store.write(hashed.mapInArrow(_describe, kinds), "documents")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(max(size / BUCKET_BYTES, 1)).bit_length()

    company = texts.select("text").mapInArrow(_index_all(bits), _PACKED).groupBy("bucket").applyInArrow(_count_company(COUNT_PARTS << bits), "part long, sets binary, counts binary")
    shared = company.groupBy("part").applyInArrow(_add_up, "set_id long, shared long")
    below = F.col("set_id").bitwiseAND(F.lit(1)) == 1
    shared = shared.groupBy(F.col("set_id").bitwiseAND(F.lit(-2)).alias("set_id")).agg(
        F.sum(F.when(~below, F.col("shared"))).alias("shared"), F.sum(F.when(below, F.col("shared"))).alias("shared_below")
    )
    sets = described.where("set_id is not null").groupBy("set_id").agg(
        F.min("text_hash").alias("text_hash"), F.first("n_shingles").alias("n"), F.first("filled").alias("filled"), F.first("filled_below").alias("filled_below")
    )
    # a partner leaves all but a third of the set's size of its filled segments alike
    enough = "coalesce(shared, 0) >= greatest(filled - n div 3, 1) or coalesce(shared_below, 0) >= greatest(filled_below - n div 3, 1) or filled <= n div 3 or (filled_below > 0 and filled_below <= n div 3)"
    left = store.write(sets.join(shared, "set_id", "left").where(enough).select("set_id", "text_hash"), "left")

    bloom = spark.sparkContext.broadcast(BlockedBloom(left, "text_hash", left.count()))

    @F.arrow_udf("boolean")
    def possible(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom.value.may_contain(hashes.to_numpy(zero_copy_only=False)))

    chosen = hashed.where(possible("text_hash")).select("text").mapInArrow(_sets_of, "set_id long, shingles binary")
    shingles = store.write(chosen.join(left.select("set_id"), "set_id", "left_semi").groupBy("set_id").agg(F.first("shingles").alias("shingles")), "shingles")
    bloom.destroy()  # what it served to find is stored

    frequency = np.zeros(CELLS, np.int64)
    cells = shingles.select("shingles").mapInArrow(_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    frequency[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    left_bytes = shingles.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0
    frequency, bits = spark.sparkContext.broadcast(frequency), int(max(2 * left_bytes / BUCKET_BYTES, 1)).bit_length()
    pairs = "a long, b long, shared long"

    alone = shingles.select("set_id", "shingles", F.col("set_id").alias("group_id"))
    near = alone.mapInArrow(_index_rest(frequency, bits, sketched=False), _PACKED).groupBy("bucket").applyInArrow(_one_neighbour, pairs)
    nearest = near.groupBy("a", "b").agg(F.sum("shared").alias("shared")).groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b"))
    links = store.write(_verify(nearest, shingles), "links")
    groups = components(links, store)

    compared = shingles
    for nearest_only in (True, True, False):
        grouped = compared.join(groups, compared["set_id"] == groups["node"], "left").select("set_id", "shingles", F.coalesce("group_id", "set_id").alias("group_id"))
        index = grouped.mapInArrow(_index_rest(frequency, bits, sketched=True), _PACKED)
        found = store.write(index.groupBy("bucket").applyInArrow(_other_groups(nearest_only), "a long, b long, different long"), "pairs")
        if nearest_only:
            # groups only merge, so a set without a possible partner in another group never gets one later
            compared = store.write(compared.join(found.select(F.col("a").alias("set_id")), "set_id", "left_semi"), "compared")
            found = found.where("b is not null").groupBy("a").agg(F.min_by("b", F.struct("different", "b")).alias("b"))
        found = found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        links = links.union(store.write(_verify(found, compared), "links"))
        groups = components(links, store)

    frequency.destroy()
    placed = described.join(groups, described["set_id"] == groups["node"], "left").withColumn("group_id", F.coalesce("group_id", "set_id"))
    smallest = placed.where("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    joined = placed.select("doc_id", "n_shingles", "group_id").join(smallest, "group_id", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
