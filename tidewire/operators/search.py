"""Headline search: tokens, the hashed encoder, the search table, its text
index, exact and approximate nearest-neighbour search, BM25 and rank fusion."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.functions.text import tokens
from tidewire.sources.store import NamedTables, TableStore

# Ship this module's batch functions to executors by value, so tasks run them
# without the package being installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASHED_ENCODER = "hashed"
MAX_TOKENS = 32
WIDTH = 32
BM25_K1 = 1.2
BM25_B = 0.75
RRF_CONSTANT = 60
# Queries handled per pass over the table; larger query sets run in several passes.
QUERY_BATCH = 4096
# Queries compared at once inside a task, which bounds the distance block held in memory.
QUERY_BLOCK = 256
# Pairs of a query and a headline that BM25 scores at once inside a task.
SCORED_PAIRS = 1 << 20
# Lists of the inverted-file index, whatever the size of the table.
IVF_LISTS = 64

# The built-in hashed encoder as a SQL expression over a text column named {col}.
# Each of the first 32 lower-cased tokens votes +1 or -1 on component j by bit j
# of the first 15 hex digits of its MD5; the vector is the mean vote. Tokens are
# extracted and hashed once, and one pass adds each token's 32 votes. The same
# text defines the SQL function embed(text), so both give identical vectors.
HASHED_EMBEDDING_SQL = (
    "CASE WHEN {col} IS NULL THEN NULL ELSE aggregate("
    "transform(slice(regexp_extract_all(lower({col}), '[\\\\p{{L}}\\\\p{{N}}]+', 0), 1, 32),"
    " t -> CAST(conv(substr(md5(t), 1, 15), 16, 10) AS BIGINT)),"
    " named_struct('v', array_repeat(0, 32), 'n', 0),"
    " (acc, h) -> named_struct('v', zip_with(acc.v, sequence(0, 31),"
    " (a, j) -> a + IF((shiftright(h, j) & 1) = 1, 1, -1)), 'n', acc.n + 1),"
    " acc -> transform(acc.v, s -> CAST(s / greatest(acc.n, 1) AS FLOAT))) END"
)


def hashed_embedding(col: str) -> F.Column:
    return F.expr(HASHED_EMBEDDING_SQL.format(col=f"`{col}`"))


def register_embed(spark) -> None:
    """Exposes the hashed encoder to SQL as ``embed(text)``.

    Its vectors can only be compared with vectors of the same encoder; for a saved
    search table, ``open_search_table`` registers the table's own."""
    body = HASHED_EMBEDDING_SQL.format(col="text")
    spark.sql("DROP TEMPORARY FUNCTION IF EXISTS embed")  # a supplied encoder can't be replaced in place
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION embed(text STRING) RETURNS ARRAY<FLOAT> RETURN {body}")


def supplied_encoder(make_predict_fn, batch_size: int = 1024):
    """A column function running the user's text encoder over Arrow batches.

    ``make_predict_fn`` is called once per Python worker and returns a function
    from a NumPy array of strings (one batch) to a (batch, width) array of
    floats, e.g. a transformer loaded from shared storage. Spark batches the
    rows; nothing is collected to the driver. Null texts give null vectors.
    """
    from pyspark.ml.functions import predict_batch_udf
    udf = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size)

    def encode(text: F.Column) -> F.Column:
        return F.when(text.isNotNull(), udf(F.coalesce(text, F.lit(""))))

    encode.udf = udf
    return encode


def register_supplied_embed(spark, make_predict_fn, batch_size: int = 1024, name: str = "embed") -> None:
    """Exposes a supplied encoder to SQL as ``name(text)``, in place of the hashed one.

    Use it when the search table holds that encoder's vectors, so queries
    embedded in SQL are comparable with the stored ones.
    """
    spark.udf.register(name, supplied_encoder(make_predict_fn, batch_size).udf)


def save_search_table(tables: NamedTables, name: str, rows: DataFrame, encoder: str) -> DataFrame:
    """Saves search rows under ``name`` with the name of the encoder that made their vectors."""
    return tables.write(rows, name, notes={"encoder": encoder})


def open_search_table(tables: NamedTables, name: str, encoders: dict | None = None) -> DataFrame:
    """Opens a saved search table and makes ``embed(text)`` in SQL its encoder.

    The hashed encoder is built in. ``encoders`` maps the names of others to the
    functions that load them (see ``supplied_encoder``). Without the table's encoder
    ``embed`` is dropped, as vectors of another one would find arbitrary headlines.
    """
    spark, encoder = tables.spark, tables.latest(name) and tables.latest(name).notes.get("encoder")
    table = tables.open(name)
    if encoder == HASHED_ENCODER:
        register_embed(spark)
    elif encoder in (encoders or {}):
        register_supplied_embed(spark, encoders[encoder])
    else:
        spark.sql("DROP TEMPORARY FUNCTION IF EXISTS embed")
    return table


def tokenize(headlines: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    all_tokens = tokens(F.col("title"))
    return headlines.select("title", F.slice(all_tokens, 1, max_tokens).alias("tokens"),
                            F.size(all_tokens).alias("n_tokens"))


def title_vectors(valid_titled_lines: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per title, the vector of the smallest article_id that carries it."""
    joined = valid_titled_lines.select("article_id", "title").join(vectors, "article_id")
    return joined.groupBy("title").agg(F.min_by("vector", "article_id").alias("vector"))


def search_rows(headlines_with_ids: DataFrame) -> DataFrame:
    return headlines_with_ids.select("id", F.date_format("date", "yyyy-MM-dd").alias("date"),
                                     F.col("title").alias("headline"), "vector")


def text_index(search_table: DataFrame):
    """(postings, stats): one row per term and id with tf, doc_len and df; and
    the collection size and mean length. Document frequency is aggregated
    map-side per term and joined back; a very common term is split by the
    adaptive skew-join handling rather than landing on one task. (Counting the
    vocabulary first to decide on a broadcast would tokenise the table twice.)"""
    docs = search_table.select("id", tokens(F.col("headline")).alias("toks"))
    docs = docs.withColumn("doc_len", F.size("toks"))
    stats = docs.agg(F.count("*").alias("n_docs"), F.avg("doc_len").alias("avg_len"))
    postings = (docs.select("id", "doc_len", F.explode("toks").alias("term"))
                .groupBy("term", "id").agg(F.count("*").cast("int").alias("tf"),
                                           F.first("doc_len").cast("int").alias("doc_len")))
    dfs = postings.groupBy("term").agg(F.count("*").alias("df"))
    index = postings.join(dfs, "term").select("term", "id", "tf", "doc_len", "df")
    return index, stats


def _bm25_mapper(qids: list[int], terms: list[list], n_docs: float, mean_length: float, k: int):
    """Scores a task's headlines for one batch of queries, each given by its (term, df) pairs."""
    vocabulary = sorted({t["term"] for own in terms for t in own})
    code = {t: i for i, t in enumerate(vocabulary)}
    df = np.zeros(len(vocabulary))
    asked: list[list[int]] = [[] for _ in vocabulary]
    for q, own in enumerate(terms):
        for t in own:
            df[code[t["term"]]] = t["df"]
            asked[code[t["term"]]].append(q)
    idf = np.log(1 + (n_docs - df + 0.5) / (df + 0.5))
    owners = np.array([q for qs in asked for q in qs], dtype=np.int64)
    counts = np.array([len(qs) for qs in asked], dtype=np.int64)
    starts = np.cumsum(counts) - counts
    step = max(1, SCORED_PAIRS // len(qids))

    def offer(best: _RunningTopK, batch: pa.RecordBatch) -> None:
        ids, lists = batch.column(0).to_numpy(), batch.column(1)
        lengths = lists.value_lengths().to_numpy()
        codes = pc.index_in(lists.flatten(), value_set=pa.array(vocabulary, pa.string())).fill_null(-1).to_numpy()
        rows = np.repeat(np.arange(len(ids)), lengths)[codes >= 0]
        pairs, tf = np.unique(rows * len(vocabulary) + codes[codes >= 0], return_counts=True)
        rows, found = np.divmod(pairs, len(vocabulary))
        norm = tf + BM25_K1 * (1 - BM25_B + BM25_B * lengths[rows] / mean_length)
        part = idf[found] * tf * (BM25_K1 + 1) / norm
        # one entry for each query that asks for the term
        times = counts[found]
        at = np.arange(times.sum()) + np.repeat(starts[found] - (np.cumsum(times) - times), times)
        query, rows, part = owners[at], np.repeat(rows, times), np.repeat(part, times)
        # Parts are added from the smallest, so headlines with equal parts tie exactly.
        order = np.lexsort((part, rows, query))
        query, rows, part = query[order], rows[order], part[order]
        cuts = np.flatnonzero(np.diff(query * len(ids) + rows, prepend=-1))
        if not len(cuts):
            return
        score, query, rows = np.add.reduceat(part, cuts), query[cuts], rows[cuts]
        bounds = np.append(np.flatnonzero(np.diff(query, prepend=-1)), len(query))
        for a, b in zip(bounds[:-1], bounds[1:]):
            best.offer(int(query[a]), -score[a:b], ids[rows[a:b]], rows[a:b])

    def run(batches):
        best = _RunningTopK(len(qids), k)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                offer(best, batch.slice(start, step))
        yield pa.RecordBatch.from_pandas(best.frame(qids), preserve_index=False)

    return run


def bm25(table: DataFrame, index: DataFrame, stats_row, queries: DataFrame, k: int = 10,
         query_batch: int = QUERY_BATCH, store: TableStore | None = None) -> DataFrame:
    """Top-k headlines of ``table`` per query text by BM25; ties go to the smaller id.

    The term index gives the document frequencies of the queries' terms. Each task
    then adds up the scores of its own headlines and sends its k best for each query,
    so no row for a query and matching headline is shuffled. Queries are taken in
    passes, as in ``nearest_rows``.
    """
    qterms = queries.select("query_id", F.explode(F.array_distinct(tokens(F.col("query_text")))).alias("term"))
    df = index.join(qterms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.first("df").alias("df"))
    asked = qterms.join(df, "term").groupBy("query_id").agg(F.collect_list(F.struct("term", "df")).alias("terms"))
    rows = table.select("id", tokens(F.col("headline")).alias("toks"))
    w = Window.partitionBy("query_id").orderBy("distance", "id")
    out = table.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    for i, chunk in enumerate(query_batches(asked, query_batch)):
        mapper = _bm25_mapper([r["query_id"] for r in chunk], [r["terms"] for r in chunk],
                              float(stats_row["n_docs"]), float(stats_row["avg_len"]), k)
        ranked = (rows.mapInArrow(mapper, _CANDIDATES).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                  .select("query_id", "rank", "id", (-F.col("distance")).alias("score")))
        ranked = store.write(ranked, f"bm25_{i}") if store is not None else ranked
        out = ranked if i == 0 else out.unionByName(ranked)
    return out


def _epoch_day(d) -> int:
    return int((pd.Timestamp(d) - pd.Timestamp("1970-01-01")).days)


_CANDIDATES = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("id", T.LongType()),
                            T.StructField("distance", T.DoubleType()), T.StructField("day", T.LongType())])


def _squared_distances(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Squared distances of each query to each row, summed over components in order."""
    acc = np.zeros((q.shape[0], x.shape[0]), dtype=np.float64)
    for j in range(q.shape[1]):
        d = q[:, j:j + 1] - x[None, :, j]
        acc += d * d
    return acc


def _keep_top(dist: np.ndarray, ids: np.ndarray, k: int):
    """Per query row of ``dist``: indices of the k smallest (distance, id)."""
    out = []
    m = dist.shape[1]
    for r in range(dist.shape[0]):
        row = dist[r]
        finite = np.isfinite(row)
        if not finite.any():
            out.append(np.empty(0, dtype=np.int64))
            continue
        if m > k:
            kth = np.partition(row, k - 1)[k - 1]
            cand = np.nonzero(row <= kth)[0]
        else:
            cand = np.nonzero(finite)[0]
        cand = cand[np.isfinite(row[cand])]
        order = np.lexsort((ids[cand], row[cand]))
        out.append(cand[order[:k]])
    return out


class _RunningTopK:
    """The k smallest (distance, id) pairs a task has seen so far, per query.

    Each Arrow batch offers its own best k per query and they are merged here,
    so a task emits k rows per query once, however many batches it reads.
    """

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.dist = [np.empty(0, dtype=np.float64) for _ in range(n_queries)]
        self.ids = [np.empty(0, dtype=np.int64) for _ in range(n_queries)]
        self.days = [np.empty(0, dtype=np.int64) for _ in range(n_queries)]

    def offer(self, q: int, dist: np.ndarray, ids: np.ndarray, days: np.ndarray) -> None:
        d = np.concatenate([self.dist[q], dist])
        i = np.concatenate([self.ids[q], ids])
        order = np.lexsort((i, d))[:self.k]
        self.dist[q], self.ids[q] = d[order], i[order]
        self.days[q] = np.concatenate([self.days[q], days])[order]

    def frame(self, qids) -> pd.DataFrame:
        counts = [len(x) for x in self.ids]
        return pd.DataFrame({"query_id": np.repeat(np.asarray(qids, dtype=np.int64), counts),
                             "id": np.concatenate(self.ids), "distance": np.concatenate(self.dist),
                             "day": np.concatenate(self.days)})


def _topk_mapper(qids, qvecs, qlimits, k, decimals=None):
    def run(batches):
        best = _RunningTopK(len(qids), k)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["vector"].to_numpy()).astype(np.float64)
            ids = pdf["id"].to_numpy(dtype=np.int64)
            days = pdf["_day"].to_numpy(dtype=np.int64)
            for s in range(0, len(qids), QUERY_BLOCK):
                qb, lim = qvecs[s:s + QUERY_BLOCK], qlimits[s:s + QUERY_BLOCK]
                dist = _squared_distances(qb, x)
                if decimals is not None:
                    dist = dist.round(decimals)
                dist[days[None, :] >= lim[:, None]] = np.inf
                for r, p in enumerate(_keep_top(dist, ids, k)):
                    best.offer(s + r, dist[r, p], ids[p], days[p])
        out = best.frame(qids)
        if len(out):
            yield out
    return run


def query_batches(queries: DataFrame, size: int = QUERY_BATCH):
    """Query rows in lists of at most ``size``, streamed one partition at a time.

    Only one batch of query vectors is held on the driver at once; each batch
    becomes one pass over the table, so the rows shipped to a task stay bounded
    however many queries there are.
    """
    batch = []
    for r in queries.toLocalIterator():
        batch.append(r)
        if len(batch) == size:
            yield batch
            batch = []
    if batch:
        yield batch


def nearest_rows(table: DataFrame, queries: DataFrame, k: int = 5, before_col: str | None = None,
                 query_batch: int = QUERY_BATCH, decimals: int | None = None, store: TableStore | None = None) -> DataFrame:
    """Exact k nearest rows per query by squared distance, with each row's ``date``;
    ties go to the smaller id.

    The query vectors, taken in passes of at most ``query_batch``, are shipped
    to every task; each task scans its share of the table in Arrow batches,
    computes a distance block per query block and keeps one running top k per
    query. One small window then merges the per-task candidates. With
    ``before_col``, only rows dated strictly before the query's date (if it
    has one) are ranked. With ``decimals``, distances are rounded before they
    are compared. With a ``store``, the result of each pass is stored before the
    next queries are read, so the driver holds one pass of query vectors however
    many there are; without one, all passes stay in the plan until it runs.
    """
    spark = table.sparkSession
    qcols = ["query_id", "vector"] + ([before_col] if before_col else [])
    rows = table.select("id", "vector", F.datediff(F.to_date("date"), F.lit("1970-01-01")).alias("_day"))
    w = Window.partitionBy("query_id").orderBy("distance", "id")
    parts = []
    for i, chunk in enumerate(query_batches(queries.select(*qcols), query_batch)):
        qids = [int(r["query_id"]) for r in chunk]
        qvecs = np.array([list(r["vector"]) for r in chunk], dtype=np.float64)
        big = np.iinfo(np.int64).max
        qlimits = np.array([(_epoch_day(r[before_col]) if before_col and r[before_col] is not None else big)
                            for r in chunk], dtype=np.int64)
        found = rows.mapInPandas(_topk_mapper(qids, qvecs, qlimits, k, decimals), _CANDIDATES)
        ranked = (found.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                  .select("query_id", "rank", "id", "distance", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("date")))
        parts.append(store.write(ranked, f"nearest_{i}") if store is not None else ranked)
    if not parts:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, distance double, date date")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vector_topk(table: DataFrame, queries: DataFrame, k: int = 5, before_col: str | None = None,
                query_batch: int = QUERY_BATCH, store: TableStore | None = None) -> DataFrame:
    """``nearest_rows`` without the dates."""
    return nearest_rows(table, queries, k, before_col, query_batch, store=store).drop("date")


def reciprocal_rank_fusion(*rankings: DataFrame, k: int = 10, constant: int = RRF_CONSTANT) -> DataFrame:
    parts = [r.select("query_id", "id", (1.0 / (constant + F.col("rank"))).alias("_s")) for r in rankings]
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    fused = allr.groupBy("query_id", "id").agg(F.sum("_s").alias("fused"))
    w = Window.partitionBy("query_id").orderBy(F.col("fused").desc(), "id")
    return (fused.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "fused"))


class IvfIndex:
    """An inverted-file index: rows grouped by their nearest k-means centroid.

    A query visits only the ``nprobe`` lists whose centroids are nearest, so it
    compares against a fraction of the table; distances it returns are exact.
    The number of lists is fixed, so the centroids can be fitted on all rows at
    a cost in proportion to the table, whatever its size.
    """

    def __init__(self, rows: DataFrame, centroids: np.ndarray, nprobe: int):
        self.rows = rows
        self.centroids = centroids
        self.nprobe = nprobe

    @classmethod
    def build(cls, table: DataFrame, store, lists: int = IVF_LISTS, nprobe: int | None = None,
              seed: int = 17) -> "IvfIndex":
        from pyspark.ml.clustering import KMeans
        from pyspark.ml.functions import array_to_vector
        feats = table.select("id", "vector", array_to_vector(F.col("vector").cast("array<double>")).alias("f"))
        model = KMeans(k=lists, seed=seed, maxIter=25, featuresCol="f", predictionCol="list").fit(feats)
        centroids = np.array([c for c in model.clusterCenters()], dtype=np.float64)
        # Each row is assigned to its list once and stored; range partitioning
        # samples its input, which would otherwise repeat the assignment.
        assigned = store.write(model.transform(feats).select("id", "vector", "list"), "ivf_assigned")
        # One folder per list, so a search reads only the lists it probes.
        # Range partitioning on (list, id) keeps each list in few tasks (and
        # few files) but lets a list holding a large share of the rows span
        # several tasks.
        stored = store.write(assigned.repartitionByRange("list", "id").sortWithinPartitions("list", "id"),
                             "ivf_index", partition_by=["list"])
        probes = nprobe or max(1, int(np.ceil(len(centroids) * 0.25)))
        return cls(stored, centroids, probes)

    def search(self, queries: DataFrame, k: int = 5, query_batch: int = QUERY_BATCH) -> DataFrame:
        spark = self.rows.sparkSession
        parts = []
        for chunk in query_batches(queries.select("query_id", "vector"), query_batch):
            mapper, probed = self._probe_mapper(chunk, k)
            # A filter on the partition column: only the probed lists' folders are read.
            rows = self.rows.filter(F.col("list").isin(probed))
            parts.append(rows.mapInPandas(mapper, _CANDIDATES))
        if not parts:
            return spark.createDataFrame([], "query_id bigint, rank int, id bigint, distance double")
        cands = parts[0]
        for p in parts[1:]:
            cands = cands.unionByName(p)
        w = Window.partitionBy("query_id").orderBy("distance", "id")
        return (cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                .select("query_id", "rank", "id", "distance"))

    def _probe_mapper(self, qrows, k: int):
        """(task function, probed lists) for one batch of queries: the function
        compares the queries with the lists each of them probes."""
        qids = np.array([int(r["query_id"]) for r in qrows], dtype=np.int64)
        qvecs = np.array([list(r["vector"]) for r in qrows], dtype=np.float64)
        to_centroid = _squared_distances(qvecs, self.centroids)
        probe = np.argsort(to_centroid, axis=1)[:, :self.nprobe]
        visitors = {}
        for qi, lists in enumerate(probe):
            for c in lists:
                visitors.setdefault(int(c), []).append(qi)
        visitors = {c: np.array(v, dtype=np.int64) for c, v in visitors.items()}

        def run(batches):
            best = _RunningTopK(len(qids), k)
            for pdf in batches:
                if pdf.empty:
                    continue
                for c, grp in pdf.groupby("list"):
                    visiting = visitors.get(int(c))
                    if visiting is None:
                        continue
                    x = np.stack(grp["vector"].to_numpy()).astype(np.float64)
                    ids = grp["id"].to_numpy(dtype=np.int64)
                    for s in range(0, len(visiting), QUERY_BLOCK):
                        qs = visiting[s:s + QUERY_BLOCK]
                        dist = _squared_distances(qvecs[qs], x)
                        for r, p in enumerate(_keep_top(dist, ids, k)):
                            best.offer(int(qs[r]), dist[r, p], ids[p], ids[p])
            out = best.frame(qids)
            if len(out):
                yield out

        return run, sorted(visitors)
