"""Approximate nearest neighbours with a hash-prefix forest.

Each tree hashes every vector to a long string of sign bits and keeps the
strings in a sorted array, in which all vectors that share a prefix lie side by
side. A query starts at its longest matching prefix in each tree and ascends in
all trees at once, one bit at a time, until enough candidates lie below it. The
candidates are scored exactly by inner product.

Rows are dealt over blocks of bounded size. One task builds a block's forest once
and passes all queries through it, a batch at a time, so memory does not depend on
the table's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS, BATCH_QUERIES = 16_384, 1_024
TREES, BITS = 40, 24
#: A query ascends until its prefixes hold this many candidates per row of the block, counted
#: once for each tree. Vectors without any structure need about one for a recall above 0.95.
EFFORT = 1.0

_PAIRS = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only and isn't zero or null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted arrays of hash strings over one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int):
        self.vectors = vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        # one more component gives all vectors one length, so that the angle to a query orders them by inner product
        level = np.sqrt(np.maximum(norms.max(initial=0) - norms, 0))
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, TREES * BITS))
        codes = self._codes(np.column_stack([vectors, level]))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        signs = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return (signs @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T

    def _ranges(self, tree: int, codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        shift = BITS - depth
        low = codes >> shift << shift
        return np.searchsorted(self.sorted[tree], low), np.searchsorted(self.sorted[tree], low + (1 << shift))

    def scores(self, queries: np.ndarray, wanted: int) -> np.ndarray:
        """Inner products of each query with its candidates; minus infinity for all other rows."""
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        out = np.full((len(queries), len(self.vectors)), -np.inf)
        open_ = np.arange(len(queries))
        for depth in range(BITS, -1, -1):
            ranges = [self._ranges(t, codes[t, open_], depth) for t in range(TREES)]
            enough = sum(high - low for low, high in ranges) >= (wanted if depth else 0)
            for t, (low, high) in enumerate(ranges):
                for start in np.unique(low[enough]):
                    same = enough & (low == start)
                    rows = self.order[t, start : high[same][0]]
                    if len(rows):
                        out[np.ix_(open_[same], rows)] = queries[open_[same]] @ self.vectors[rows].T
            open_ = open_[~enough]
            if not len(open_):
                break
        return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, forest: Forest, k: int) -> pa.Table:
    scores = forest.scores(queries, max((k + 1) * TREES, math.ceil(EFFORT * len(ids))))
    by_id = np.argsort(ids)
    place = np.minimum(np.searchsorted(ids[by_id], query_ids), len(ids) - 1)
    own = ids[by_id[place]] == query_ids
    scores[np.flatnonzero(own), by_id[place[own]]] = -np.inf
    kth = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    # equal vectors must get equal scores, so all near the k-th are scored again in one fixed order
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for q in range(len(queries)):
        rows = np.flatnonzero((scores[q] >= kth[q] - 1e-9 * (1 + abs(kth[q]))) & (scores[q] > -np.inf)) if kth[q] > -np.inf else np.flatnonzero(scores[q] > -np.inf)
        exact = (forest.vectors[rows] * queries[q]).sum(axis=1)
        top = np.lexsort((ids[rows], -exact))[:k]
        found.append((np.full(len(top), query_ids[q]), ids[rows[top]], exact[top]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def _search(k: int, seed: int):
    """Search one block: its own rows come first and make the forest, then come the queries."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, forest = [], [], None
        for batch in batches:
            own = len(batch) - batch["asked"].true_count
            if own:
                ids.append(batch["vec_id"][:own].to_numpy())
                vectors.append(_matrix(batch["vector"][:own]))
            for start in range(own, len(batch), BATCH_QUERIES):
                if forest is None:
                    if not ids:
                        return
                    ids = np.concatenate(ids)
                    forest = Forest(np.concatenate(vectors), seed)
                    vectors.clear()
                queries = batch.slice(start, BATCH_QUERIES)
                yield from _best(queries["vec_id"].to_numpy(), _matrix(queries["vector"]), ids, forest, k).to_batches()

    return searched


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, seed: int = 7, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for every row that meets ``is_query``: query_id, rank, vec_id, score.

    The score is the inner product in double precision; ties go to the smaller
    id, and a query never finds itself. Null, zero and non-finite vectors and
    those of another width than most take no part. Of rows with one id the
    smallest vector counts. With fewer candidates than ``k``, all are returned.
    """
    usable_rows = vectors.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull())
    rows = usable_rows.groupBy(F.col(id_column).cast("long").alias("vec_id")).agg(F.min(vector_column).alias("vector"))
    marked = rows.withColumnRenamed("vec_id", id_column).withColumn("query", is_query).withColumnRenamed(id_column, "vec_id")
    width = F.size("vector")
    sizes = marked.groupBy(width.alias("width")).agg(F.count("*").alias("n"), F.count_if("query").alias("q")).orderBy(F.desc("n"), "width").first()
    blocks = math.ceil((sizes["n"] if sizes else 0) / BLOCK_ROWS) or 1
    marked = marked.where(width == (sizes["width"] if sizes else 0))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    index = marked.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asked"), "vec_id", "vector")
    asked = marked.where("query").select(every_block.alias("block"), F.lit(True).alias("asked"), "vec_id", "vector")
    dealt = index.union(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("asked")
    pairs = dealt.select("asked", "vec_id", "vector").mapInArrow(_search(k, seed), _PAIRS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
