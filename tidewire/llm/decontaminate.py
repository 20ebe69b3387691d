"""Find benchmark items in training text.

The items form a BM25 inverted index whose postings are cut into blocks of
items, each with the largest score a word can add there. Every passage of every
document is a query. As in block-max WAND, the lightest words of an item, which
can't reach its threshold together, never open a block; a block is given up once
the sum of the other words' bounds is too low, and what is left is scored in full.
All items above the threshold are then verified by the shingles that passage and
item share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.words import shingle_hashes, word_hashes

K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
#: Size of the tables for the passages that are searched together, and blocks that are scored together.
CELLS, SCORED_BLOCKS = 1 << 22, 4096
#: Items in one index. More items take one pass over the documents for each such part.
INDEX_ITEMS = 50_000
#: Part of an item's own score that a passage must reach, and part of the shingles of question and answer that it must hold.
LEAST_SCORE, LEAST_OVERLAP = 0.5, 0.6
SHINGLE = 3


def _spread(firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of some runs, with the number of the run that each is in."""
    run = np.repeat(np.arange(len(firsts)), counts)
    return run, np.arange(len(run)) + np.repeat(firsts - np.cumsum(counts) + counts, counts)


class ItemIndex:
    """BM25 postings of benchmark items in blocks, with bounds."""

    def __init__(self, ids: np.ndarray, questions: pa.Array, answers: pa.Array):
        self.ids = ids
        self.parts = []
        self.runs = {SHINGLE}
        words_of = []
        for texts in (questions, answers):
            words, firsts = word_hashes(texts)
            shingles, shingle_firsts = shingle_hashes(words, firsts, SHINGLE)
            # a part of one or two words is a single run of that length
            self.runs.update(np.unique(np.diff(firsts)[np.isin(np.diff(firsts), range(1, SHINGLE))]).tolist())
            self.parts.append([np.unique(shingles[a:b]) for a, b in zip(shingle_firsts[:-1], shingle_firsts[1:], strict=True)])
            words_of.append([words[a:b] for a, b in zip(firsts[:-1], firsts[1:], strict=True)])
        words_of = [np.concatenate(both) for both in zip(*words_of, strict=True)]
        lengths = np.array([len(w) for w in words_of], np.int64)
        self.longest = int(lengths.max(initial=1))
        item = np.repeat(np.arange(len(ids)), lengths)
        self.vocabulary, term = np.unique(np.concatenate([np.empty(0, np.uint64), *words_of]), return_inverse=True)
        pairs, often = np.unique(term.astype(np.int64) * max(len(ids), 1) + item, return_counts=True)
        term, item = pairs // max(len(ids), 1), pairs % max(len(ids), 1)
        holders = np.bincount(term, minlength=len(self.vocabulary))
        rarity = np.log(1 + (len(ids) - holders + 0.5) / (holders + 0.5))
        weight = rarity[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[item] / max(lengths.mean() if len(lengths) else 1, 1)))
        self.own = np.bincount(item, weight, len(ids))
        self.needed = np.where(lengths > 0, LEAST_SCORE * self.own, np.inf)
        by_block = np.lexsort((term, item // BLOCK_ITEMS))
        term, item, weight = term[by_block], item[by_block], weight[by_block]
        self.term, self.item, self.weight = term, item, weight
        blocks = -(-len(ids) // BLOCK_ITEMS)
        self.block_firsts = np.searchsorted(item // BLOCK_ITEMS, np.arange(blocks + 1))
        self.most = np.zeros(len(self.vocabulary))
        np.maximum.at(self.most, term, weight)
        # the lightest words of an item that can't reach its threshold together; a match needs one of the others
        light = np.zeros(len(term), bool)
        rest = np.zeros(len(ids))
        for k in np.lexsort((weight, item)):
            if rest[item[k]] + weight[k] < self.needed[item[k]] - 1e-6:
                rest[item[k]] += weight[k]
                light[k] = True
        gap = self.needed - rest
        self.block_gap = np.array([gap[b * BLOCK_ITEMS : (b + 1) * BLOCK_ITEMS].min() for b in range(blocks)])
        # most that each of the other words can add in each block where it occurs, by word
        key, at = np.unique(term[~light] * max(blocks, 1) + item[~light] // BLOCK_ITEMS, return_inverse=True)
        self.bound = np.zeros(len(key))
        np.maximum.at(self.bound, at, weight[~light])
        self.bound_block = key % max(blocks, 1)
        self.bound_firsts = np.searchsorted(key // max(blocks, 1), np.arange(len(self.vocabulary) + 1))

    def terms(self, words: np.ndarray) -> np.ndarray:
        """The place of each word in the vocabulary, or its size for other words."""
        place = np.searchsorted(self.vocabulary, words)
        place[place == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[place] == words, place, len(self.vocabulary))

    def search(self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """All items that passages of ``terms`` score above their thresholds: passage, item, part of the item's own score."""
        blocks, width = len(self.block_gap), len(self.vocabulary) + 1
        step = max(1, CELLS // max(width, blocks))
        for first in range(0, len(starts), step):
            start, length = starts[first : first + step], (ends - starts)[first : first + step]
            there = np.zeros((len(start), width), bool)
            passage, at = _spread(start, length)
            there[passage, terms[at]] = True
            there[:, -1] = False
            passage, term = np.divmod(np.flatnonzero(there), width)
            pair, entry = _spread(self.bound_firsts[term], np.diff(self.bound_firsts)[term])
            sums = np.bincount(passage[pair] * blocks + self.bound_block[entry], self.bound[entry], len(start) * blocks)
            passage, block = np.divmod(np.flatnonzero(sums.reshape(-1, blocks) >= self.block_gap - 1e-9), blocks)
            for part in range(0, len(block), SCORED_BLOCKS):
                yield from self._score(there, passage[part : part + SCORED_BLOCKS], block[part : part + SCORED_BLOCKS], first)

    def _score(self, there: np.ndarray, passage: np.ndarray, block: np.ndarray, first: int) -> Iterator[tuple[int, int, float]]:
        """Full scores of the items of some blocks, each for one passage."""
        pair, posting = _spread(self.block_firsts[block], np.diff(self.block_firsts)[block])
        hit = there[passage[pair], self.term[posting]]
        pair, posting = pair[hit], posting[hit]
        scores = np.bincount(pair * BLOCK_ITEMS + self.item[posting] % BLOCK_ITEMS, self.weight[posting], len(block) * BLOCK_ITEMS)
        pair, place = np.divmod(np.flatnonzero(scores), BLOCK_ITEMS)
        item, score = block[pair] * BLOCK_ITEMS + place, scores[scores > 0]
        enough = score >= self.needed[item] - 1e-9
        yield from zip((passage[pair[enough]] + first).tolist(), item[enough].tolist(), (score / self.own[item])[enough].tolist(), strict=True)

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """The verified items of each text, best passage first counted."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        words, firsts = word_hashes(texts)
        if not len(words) or not len(self.vocabulary):
            return out
        terms = self.terms(words)
        bounds = np.concatenate([[0], np.cumsum(np.append(self.most, 0)[terms])])
        # passages of twice the longest item, half overlapping, hold every item whole
        starts = [np.arange(a, max(b - self.longest, a + 1), self.longest) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        text = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
        start = np.concatenate(starts)
        end = np.minimum(start + 2 * self.longest, firsts[text + 1])
        alive = (end > start) & (bounds[end] - bounds[np.minimum(start, len(words))] >= self.needed.min() - 1e-9)
        text, start, end = text[alive], start[alive], end[alive]
        best: dict[tuple[int, int], dict] = {}
        last, shingles = -1, np.empty(0, np.uint64)
        for passage, item, score in self.search(terms, start, end):
            if passage != last:
                a, b = start[passage], end[passage]
                last, shingles = passage, np.concatenate([shingle_hashes(words[a:b], np.array([0, b - a]), length)[0] for length in self.runs])
            found = [float(np.isin(part[item], shingles).mean()) if len(part[item]) else 1.0 for part in self.parts]
            t = int(text[passage])
            if min(found) >= LEAST_OVERLAP and score > best.get((t, item), {"score": -1})["score"]:
                best[t, item] = {"item_id": int(self.ids[item]), "score": score, "question_overlap": found[0], "answer_overlap": found[1]}
        for (t, _), leak in sorted(best.items()):
            out[t].append(leak)
        return out


LEAK = "struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>"


def halves(text: Column) -> tuple[Column, Column]:
    """Question and answer of items that come as one text: the first and the second half of its words."""
    words = F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")
    middle = F.ceil(F.size(words) / 2).cast("int")
    return F.array_join(F.slice(words, F.lit(1), middle), " "), F.array_join(F.slice(words, middle + 1, F.size(words)), " ")


def find_leaks(text: Column, items: DataFrame) -> Column:
    """The benchmark items that a text contains: item_id, score (part of the item's own), and shares of shingles found.

    ``items`` has item_id, question and answer. A leak scores half of the item's
    own score in one passage, and holds six tenths of the three-word shingles of
    the question and of the answer. Of a part of one or two words, it must hold these
    words in a row; an empty answer is taken as found. Null and
    empty texts have no leaks, null and empty items are never found, and repeated
    items are found each time. Items are indexed in parts of bounded size.
    """
    spark = items.sparkSession
    rows = items.select(F.col("item_id").cast("long"), "question", "answer").where("item_id is not null")
    parts = max(1, -(-rows.count() // INDEX_ITEMS))
    found = []
    for part in range(parts):
        table = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id", "question", "answer").toArrow()
        index = ItemIndex(table["item_id"].to_numpy(), table["question"].combine_chunks(), table["answer"].combine_chunks())
        found.append(_leaks_in(spark.sparkContext.broadcast(index))(text))
    return F.concat(*found)


def _leaks_in(shared):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))

    @F.arrow_udf(f"array<{LEAK}>")
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.leaks(texts), kind)

    # else Spark searches again for each expression that uses the leaks
    return leaks.asNondeterministic()
