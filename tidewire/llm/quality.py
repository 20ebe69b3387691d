"""Document quality from weak labels.

Several heuristics vote on every document and hand labels vote where there are
any. Expectation-maximisation estimates how often each votes for good and bad
documents, from the counts of vote patterns over the whole corpus, and gives
each pattern a probability of being good. These probabilities train a linear
scorer over hashed word features, which then judges every document by its text
alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.words import _LOWER, _SPACE, mix, slices, text_bytes, word_hashes, word_spans

#: Common English insults; a document that contains one gets a vote against it.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

BAD, SILENT, GOOD = 0, 1, 2
FORM = ("shouting", "symbols", "tables", "repetition")
HEURISTICS = (*FORM, "insults", "prose")

FEATURE_BITS = 20
#: At most about this many labelled documents, chosen by a hash of their id, train the scorer,
#: and at most as many without a label that a heuristic rejects.
TRAINING_DOCUMENTS = 8_000
STEPS = 150
BAD_WEIGHT = 2.0
SPARSITY = 1e-3


def _per_text(flags: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The share of each text's words for which a flag is set; 0 without words."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return (sums[firsts[1:]] - sums[firsts[:-1]]) / np.maximum(np.diff(firsts), 1)


class Signals:
    """Votes and hashed features of a batch of texts."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        starts, ends = word_spans(data, offsets)
        self.words, self.firsts = word_hashes(texts)
        lengths = ends - starts
        lower = _LOWER[data]
        letters = np.concatenate([data, np.zeros(8, np.uint8)])
        small = np.concatenate([lower, np.zeros(8, np.uint8)])
        upper = (letters >= 65) & (letters <= 90)
        mark = ~(_SPACE[letters] | (letters >= 128) | (letters == 0) | np.isin(small, np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789", np.uint8)))
        last = ends - 1
        doubled = mark[last] & (letters[last] == letters[np.maximum(last - 1, 0)]) & (lengths > 1)
        again = np.zeros(len(starts), bool)
        again[1:] = self.words[1:] == self.words[:-1]
        self.shares = {
            "shouting": _per_text(upper[starts] & upper[starts + 1] & (lengths > 1), self.firsts),
            "symbols": _per_text(doubled, self.firsts),
            "tables": _per_text((lengths == 1) & (letters[starts] == ord("|")), self.firsts),
            "repetition": _per_text(again, self.firsts),
        }
        self.beginnings = {}
        for width in (4, 5):
            code = np.full(len(starts), width, np.uint64)
            for k in range(width):
                code = code << np.uint64(8) | np.where(lengths > k, small[starts + k], 0).astype(np.uint64)
            self.beginnings[width] = code
        tail = np.full(len(starts), 99, np.uint64)
        for k in range(3):
            tail = tail << np.uint64(8) | np.where(lengths > k, small[np.maximum(ends - 1 - k, 0)], 0).astype(np.uint64)
        self.endings = tail

    def votes(self) -> np.ndarray:
        """One row per text, one column per heuristic."""
        worst = np.max(list(self.shares.values()), axis=0) if len(self.firsts) > 1 else np.empty(0)
        out = np.full((len(self.firsts) - 1, len(HEURISTICS)), SILENT, np.int8)
        for j, name in enumerate(FORM):
            out[self.shares[name] > 0.1, j] = BAD
        listed, _ = word_hashes(pa.array([w + end for w in INSULTS for end in ("", ".", ",")]))
        out[_per_text(np.isin(self.words, listed), self.firsts) > 0, 4] = BAD
        out[(worst < 0.02) & (np.diff(self.firsts) >= 5), 5] = GOOD
        return out

    def features(self, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, feature) pairs in order; only features that are set in ``wanted``, if it is given."""
        text = np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))
        keep = np.uint64(64 - FEATURE_BITS)
        pairs = []
        for code in (*self.beginnings.values(), self.endings):
            feature = (mix(code) >> keep).astype(np.int64)
            there = slice(None) if wanted is None else wanted[feature]
            pairs.append(text[there] << FEATURE_BITS | feature[there])
        for j, share in enumerate(self.shares.values()):
            level = np.ceil(np.minimum(share, 1) * 8).astype(np.uint64) + np.uint64(1000 + 100 * j)
            feature = (mix(level) >> keep).astype(np.int64)
            there = slice(None) if wanted is None else wanted[feature]
            pairs.append((np.arange(len(share)) << FEATURE_BITS | feature)[there])
        pairs = np.unique(np.concatenate(pairs))
        return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = [v for part in slices(batch["text"]) for v in Signals(part).votes().tolist()]
        yield pa.record_batch({"doc_id": batch["doc_id"], "votes": pa.array(votes, pa.list_(pa.int8()))})


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for part in slices(batch["text"]):
            signals = Signals(part)
            text, feature = signals.features()
            offsets = pa.array(np.searchsorted(text, np.arange(len(part) + 1)), pa.int32())
            features = pa.ListArray.from_arrays(offsets, pa.array(feature.astype(np.int32)))
            ids, places = (batch[name].slice(start, len(part)) for name in ("doc_id", "place"))
            yield pa.record_batch({"doc_id": ids, "place": places, "votes": pa.array(signals.votes().tolist(), pa.list_(pa.int8())), "features": features})
            start += len(part)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that documents with each vote pattern are good.

    Documents are good, spoiled in form, or harmful in content, and each voter
    has its own rates of voting good, bad or not at all for each kind. Two kinds
    of bad documents are needed because votes on form say nothing about content.
    The first guess calls a document bad if anyone does, and spoiled if a vote on
    its form does.
    """
    bad = patterns == BAD
    form = bad[:, : len(FORM)].any(axis=1)
    kinds = np.column_stack([~bad.any(axis=1), form, bad.any(axis=1) & ~form]) * 0.9 + 1 / 30
    for _ in range(rounds):
        odds = np.log(counts @ kinds + 1) * np.ones((len(patterns), 1))
        for votes in patterns.T:
            rates = np.array([np.bincount(votes, counts * part, 3) + 0.1 for part in kinds.T])
            odds += np.log(rates / rates.sum(axis=1, keepdims=True))[:, votes].T
        kinds = np.exp(odds - odds.max(axis=1, keepdims=True))
        kinds /= kinds.sum(axis=1, keepdims=True)
    return kinds[:, 0]


def fit_weights(firsts: np.ndarray, features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logistic regression with soft targets and sparse weights; the last weight is the constant.

    Bad documents are rarer and weigh more, so that few of them pass.
    """
    size = 1 << FEATURE_BITS
    used = np.flatnonzero(np.bincount(features, minlength=size) >= 3)
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    row = np.repeat(np.arange(len(target)), np.diff(firsts))
    there = place[features] >= 0
    row, column = row[there], place[features[there]]
    weights, constant = np.zeros(len(used)), 0.0
    seen, seen_constant = np.full(len(used), 1e-8), 1e-8
    importance = np.where(target < 0.5, BAD_WEIGHT, 1.0)
    for _ in range(STEPS):
        guess = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column], len(target)) + constant, -30, 30)))
        error = (guess - target) * importance / max(len(target), 1)
        slope = np.bincount(column, error[row], len(used))
        seen += slope**2
        seen_constant += error.sum() ** 2
        step = 0.3 / np.sqrt(seen)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * SPARSITY, 0)
        constant -= 0.3 / np.sqrt(seen_constant) * error.sum()
    out = np.zeros(size + 1, np.float32)
    out[used], out[-1] = weights, constant
    return out


class QualityModel:
    """A fitted scorer of texts."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame) -> QualityModel:
        """Learn from ``documents`` (doc_id, text) and hand ``labels`` (doc_id, quality, toxic).

        A label calls a document good if its quality is 1 and it isn't toxic;
        a null in both columns says nothing, and of several labels the worst
        counts. Without any label, the heuristics alone train the scorer.
        """
        texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        bad = (F.coalesce(F.col("quality"), F.lit(1)) == 0) | (F.coalesce(F.col("toxic"), F.lit(0)) == 1)
        vote = F.when(bad, BAD).when(F.col("quality").isNull() & F.col("toxic").isNull(), SILENT).otherwise(GOOD)
        hand = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(vote).cast("tinyint").alias("hand"))
        every = F.concat("votes", F.array(F.coalesce("hand", F.lit(SILENT).cast("tinyint")))).alias("votes")
        voted = texts.mapInArrow(_votes, "doc_id long, votes array<tinyint>").join(hand, "doc_id", "left").select(every)
        counted = voted.groupBy("votes").count().orderBy("votes").toArrow()
        patterns = np.array(counted["votes"].to_pylist(), np.int64).reshape(-1, len(HEURISTICS) + 1)
        good = dict(zip(map(tuple, patterns.tolist()), estimate(patterns, counted["count"].to_numpy().astype(float)), strict=True))

        documents_with = counted["count"].to_numpy()
        by_hand = patterns[:, -1] != SILENT
        rejected = ~by_hand & (patterns == BAD).any(axis=1)
        share = lambda which: min(1.0, TRAINING_DOCUMENTS / max(int(documents_with[which].sum()), 1))
        labelled = share(by_hand) if by_hand.any() else 0.0
        # without a label, a document that no heuristic rejects may still be harmful
        others = min(labelled, share(rejected)) if by_hand.any() else share(slice(None))
        place = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(1_000_000)) / 1_000_000
        chosen = texts.withColumn("place", place).where(F.col("place") < max(labelled, others))
        rows = chosen.mapInArrow(_training_rows, "doc_id long, place double, votes array<tinyint>, features array<int>").join(hand, "doc_id", "left")
        if by_hand.any():
            is_rejected = F.array_contains("votes", F.lit(BAD).cast("tinyint")) & (F.col("place") < others)
            rows = rows.where((F.coalesce("hand", F.lit(SILENT)) != SILENT) | is_rejected)
        rows = rows.select(every, "features").toArrow()
        target = np.array([good.get(tuple(v), 0.5) for v in rows["votes"].to_pylist()])
        lists = rows["features"].combine_chunks()
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False) if len(lists) else np.empty(0, np.int64)
        features = lists.flatten().to_numpy(zero_copy_only=False)
        return cls(fit_weights(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64), features, target))

    def score_batch(self, texts: pa.Array) -> np.ndarray:
        totals = [np.empty(0)]
        for part in slices(texts):
            text, feature = Signals(part).features(self.weights[:-1] != 0)
            totals.append(np.bincount(text, self.weights[feature], len(part)) + self.weights[-1])
        return 1 / (1 + np.exp(-np.clip(np.concatenate(totals), -30, 30)))

    def score(self, spark: SparkSession, text: Column) -> Column:
        """The probability that a text is good. Null and empty texts get that of a text without any feature."""
        shared = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return pa.array(shared.value.score_batch(texts), pa.float64())

        # else Spark scores again for each expression that uses the result
        return scored.asNondeterministic()(text)
